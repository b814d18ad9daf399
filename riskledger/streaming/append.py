"""Append-only streaming jobs: landing raw exports and classifying submitted reports.

Both are stateless projections written by the file sink, whose commit log in
the checkpoint makes every row land exactly once across stops and restarts.
"""

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators.classification import classify_records
from riskledger.schemas import RAW_EXPORT_SCHEMA, REPORT_SCHEMA
from riskledger.streaming.batches import read_stream, run_until_done


def land_raw_exports(spark: SparkSession, source: str, bronze_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every arriving raw export row, unchanged and as text, to the bronze table.

    The all-text schema is enforced on read; nothing is trimmed, converted or
    rejected, and copies and redeliveries are kept.  Returns the bronze table.
    """
    rows = read_stream(spark, source, RAW_EXPORT_SCHEMA, max_files_per_trigger)
    writer = rows.writeStream.format("parquet").option("path", bronze_path).outputMode("append")
    run_until_done(writer, checkpoint)
    return spark.read.schema(RAW_EXPORT_SCHEMA).parquet(bronze_path)


def stream_classify_reports(spark: SparkSession, source: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Classify reports with the keyword rules as they are submitted and append the records."""
    reports = read_stream(spark, source, REPORT_SCHEMA, max_files_per_trigger)
    writer = classify_records(reports).writeStream.format("parquet").option("path", out_path).outputMode("append")
    run_until_done(writer, checkpoint)
    return spark.read.parquet(out_path)
