"""Intermediate tables in the session's shared folder, so that lost executors cost no rework."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskledger.sources.workspace import shared_dir


class SharedTables:
    """Parquet tables one run writes for itself under the shared checkpoint folder.

    Writing cuts the lineage: later steps read files that every executor sees.
    ``drop`` removes a table that this object wrote and nothing else.  The
    tables behind a returned DataFrame stay, because it is read lazily.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/riskledger-llm/{job}-{uuid.uuid4().hex}"
        self.written: set[str] = set()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as table ``name`` and return it read back."""
        df.write.parquet(f"{self.folder}/{name}")
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables written by this object once nothing reads them any more."""
        for name in names:
            if name in self.written:
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self.written.discard(name)
