"""Building blocks for exactly-once streaming jobs.

* File-stream sources with an explicit schema.
* Per-micro-batch tables: ``foreachBatch`` writes each batch's output into
  its own ``batch_id=N`` partition, replacing that partition only, so a batch
  replayed after a restart rewrites the same rows instead of adding them
  again.  Older batches are merged from time to time.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.sources.workspace import latest_marker, list_names, switch_marker

#: Files that one micro-batch takes at most, so that a backlog is worked off in steps.
MAX_FILES_PER_TRIGGER = 1000

#: Micro-batches after which the output of earlier ones is merged.
COMPACT_EVERY = 100

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream_path(data_dir: str, name: str) -> str:
    """A file-stream path matching one table file of a data folder (a glob, as the source needs one)."""
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with an explicit schema (files are taken in modification order).

    Unless the session names a state store, its streams keep their state in
    RocksDB, on the executors' disks instead of in their memory.
    """
    if spark.conf.get(STATE_STORE_SETTING, None) is None:
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger or MAX_FILES_PER_TRIGGER).parquet(path)


def run_until_done(writer, checkpoint: str):
    """Start a query that processes everything available now, wait for it, and return it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


class BatchTable:
    """A Parquet table written one micro-batch partition at a time.

    ``merge`` is a function that shrinks many batches' rows into fewer that
    mean the same.  With it, every ``compact_every`` batches all earlier rows
    are merged into one table that readers use instead; only the newest batch
    can be replayed, so merged batches never change again.  Their partitions
    are left as they are and may be deleted by the storage's retention rule.
    """

    def __init__(self, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame] | None = None, compact_every: int = COMPACT_EVERY):
        self.path = path.rstrip("/")
        self.schema = schema
        self.merge, self.compact_every = merge, compact_every

    def _cast(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Replace partition ``batch_id`` with ``df`` and return it read back."""
        if self.merge and batch_id and batch_id % self.compact_every == 0:
            self._compact(df.sparkSession, batch_id)
        self._cast(df).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        return df.sparkSession.read.schema(self.schema).parquet(f"{self.path}/batch_id={batch_id}")

    def _merged(self, spark: SparkSession) -> tuple[int, str | None]:
        """The first batch that is not merged yet, and the folder of the merged ones."""
        marker = latest_marker(spark, f"{self.path}-merged/current")
        first, folder = marker.split(" ", 1) if marker else (0, None)
        return int(first), folder

    def _compact(self, spark: SparkSession, batch_id: int) -> None:
        if self._merged(spark)[0] >= batch_id:
            return  # this batch is being replayed
        folder = f"{self.path}-merged/{batch_id}-{uuid.uuid4().hex}"
        self._cast(self.merge(self.read(spark, batch_id))).write.parquet(folder)
        switch_marker(spark, f"{self.path}-merged/current", f"{batch_id} {folder}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows written so far, or those of batches earlier than ``before`` (empty when nothing was written)."""
        first, folder = self._merged(spark)
        ids = [int(name.removeprefix("batch_id=")) for name in list_names(spark, self.path) if name.startswith("batch_id=")]
        paths = [f"{self.path}/batch_id={i}" for i in sorted(ids) if i >= first and (before is None or i < before)]
        paths += [folder] if folder else []
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)
