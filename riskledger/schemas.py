"""Explicit schemas of the register's tables and records."""

from pyspark.sql import types as T

from riskledger.vocab import RAW_TEXT_COLUMNS

# Raw export as landed: 14 text columns, arrival sequence and export time.
RAW_EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("_seq", T.LongType()), T.StructField("exported_at", T.TimestampType())]
)

# The 14 text columns only, as in a CSV export.
RAW_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS])

# Typed source records of the layered flow.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.StringType()),
        T.StructField("date_occurred", T.StringType()),
        T.StructField("business_unit", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("risk_category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("financial_impact_eur", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("_seq", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Free-text reports awaiting classification.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("incident_text", T.StringType()),
    ]
)

# One structured classification record per report.
CLASSIFIED_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("incident_text", T.StringType()),
        T.StructField("risk_category", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("estimated_financial_impact_eur", T.DoubleType()),
        T.StructField("recommended_action", T.StringType()),
        T.StructField("key_entities", T.ArrayType(T.StringType())),
        T.StructField("rationale", T.StringType()),
        T.StructField("mode", T.StringType()),
    ]
)

# Log of calls to a hosted model.
REPLY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("provider", T.StringType()),
        T.StructField("latency_ms", T.LongType()),
        T.StructField("reply_text", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
