"""Spark session settings the jobs are designed for."""

from pyspark.sql import SparkSession

# Settings that matter for these jobs on a cluster: adaptive execution (join
# strategy, partition coalescing, skew splitting), UTC for timestamps, and
# partition sizes that keep shuffles and scans near a few hundred megabytes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "riskledger", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them.

    Set ``spark.checkpoint.dir`` to a folder every executor can reach (for
    example on HDFS or object storage): published tables, streaming
    checkpoints and lineage checkpoints go there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
