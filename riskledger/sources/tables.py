"""Readers and writers for the register's tables, CSV exports and JSON records."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.schemas import RAW_CSV_SCHEMA, RAW_EXPORT_SCHEMA

#: Wide rows that a task sorts at most, so that sorting them fits in memory.
SORTED_ROWS = 100_000


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None, tasks: int | None = None) -> DataFrame:
    """Read one Parquet table of a data folder, optionally with an explicit schema.

    ``tasks`` deals the rows out to that many tasks, at the price of a shuffle;
    it helps only where a file has too few row groups for the work that follows.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    table = reader.parquet(table_path(data_dir, name))
    return table.repartition(tasks) if tasks else table


def read_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export table with its explicit all-text schema (plus _seq and exported_at)."""
    return read_table(spark, data_dir, "raw_incidents", RAW_EXPORT_SCHEMA)


def read_raw_csv(spark: SparkSession, path: str, seq_column: str = "_seq") -> DataFrame:
    """Read a headered CSV export with every column as text.

    Quotes are escaped by doubling, values may span lines, and no value is
    trimmed.  ``_seq`` is a sortable struct (file, block, row) recording file
    order, so "first row in the file" stays well defined after the scan is
    split, without numbering the rows through one task.
    """
    df = (
        spark.read.schema(RAW_CSV_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    order = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return df.withColumn(seq_column, order)


def sorting_tasks(df: DataFrame) -> int:
    """How many tasks should sort the rows of ``df``; counts them, which is cheap for a saved table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // SORTED_ROWS))


def in_order(df: DataFrame, *columns: str) -> DataFrame:
    """The rows of a saved table in order, as ``orderBy`` gives them, in ranges small enough to sort in memory."""
    return df.repartitionByRange(sorting_tasks(df), *columns).sortWithinPartitions(*columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as a headered CSV: quotes doubled, values untrimmed, replacing earlier output."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


@contextmanager
def _open_partitions(spark: SparkSession, files: int = 50) -> Iterator[None]:
    """Writers inside keep a file open for each partition value instead of sorting whole rows by it first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(files))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table read back.

    The write commits only when every task has finished, so a stopped run
    leaves no committed partial output; rerunning replaces it.  With
    ``partition_by`` the rows are rebalanced on those columns first: adaptive
    execution splits a large partition value over several tasks and merges
    small ones, so files come out near the advisory size, and readers that
    filter on the partition columns skip the other folders.  The table is
    read back with the original column order and types.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode("overwrite").format(fmt)
    if partition_by:
        with _open_partitions(df.sparkSession):
            writer.partitionBy(*partition_by).save(path)
    else:
        writer.save(path)
    back = df.sparkSession.read.format(fmt).schema(df.schema).load(path)
    return back.select(*df.columns)


def write_json_records(df: DataFrame, path: str) -> None:
    """Write one JSON object per line and record, null fields written out, replacing earlier output."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_reports_json(spark: SparkSession, path: str) -> DataFrame:
    """Read report texts from a JSON file holding one array of strings.

    Returns (report_id, incident_text) with ids from the array position.
    """
    whole = spark.read.text(path, wholetext=True)
    texts = whole.select(F.posexplode(F.from_json("value", "array<string>")).alias("pos", "incident_text"))
    return texts.select(F.col("pos").cast("long").alias("report_id"), "incident_text")


def reports_from_texts(spark: SparkSession, texts: list[str]) -> DataFrame:
    """A few given report texts as (report_id, incident_text), numbered from 0."""
    return spark.createDataFrame(list(enumerate(texts)), "report_id long, incident_text string")


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Make a published table queryable by name from SQL (an external catalog table over ``path``).

    Re-registering replaces only the catalog entry; the files stay as written.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt)
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)


def preview_layer(table: DataFrame, k: int = 10, order: str | None = "_seq") -> DataFrame:
    """The first ``k`` rows of a layer (by ``order`` when the table has that column)."""
    if order and order in table.columns:
        table = table.orderBy(order)
    return table.limit(k)
