"""Export cleaning job: raw export -> fact table, gold summary, clean CSV and audit."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.functions.money import exact_sum_or_zero
from riskledger.operators.cleaning import drop_undated, first_of_wide_rows, impute_median_exact, standardize_export_rows
from riskledger.operators.enrich import DERIVED_COLUMNS, derive_incident_fields
from riskledger.operators.reports import gold_monthly_summary
from riskledger.schemas import RAW_CSV_SCHEMA
from riskledger.sources.csv_blocks import land_csv
from riskledger.sources.tables import in_order, register_table, sorting_tasks, write_csv, write_table
from riskledger.vocab import RAW_TEXT_COLUMNS

log = logging.getLogger(__name__)

FACT_COLUMNS = RAW_TEXT_COLUMNS + DERIVED_COLUMNS

# Types of the fact table's columns, in order.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.StringType()),
        T.StructField("date_occurred", T.DateType()),
        T.StructField("date_reported", T.DateType()),
        T.StructField("business_unit", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("risk_category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("financial_impact_eur", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("resolution_days", T.DoubleType()),
        T.StructField("reported_by_role", T.StringType()),
        T.StructField("control_failure", T.BooleanType()),
        T.StructField("severity_score", T.IntegerType()),
        T.StructField("reporting_lag_days", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("age_days", T.DoubleType()),
        T.StructField("aging_bucket", T.StringType()),
    ]
)


def build_fact(raw: DataFrame, as_of: str) -> DataFrame:
    """Fact rows: standardise, drop undated rows, keep the lowest-_seq row of each
    incident, fill amounts with exact medians over all dated rows (copies
    included), then derive scores, lags, periods and age."""
    return fact_from_standardized(standardize_export_rows(raw), as_of)


def fact_from_standardized(standardized: DataFrame, as_of: str) -> DataFrame:
    """The fact rows of already standardised export rows (see :func:`build_fact`)."""
    dated = drop_undated(standardized)
    first = first_of_wide_rows(dated, sorting_tasks(standardized))
    filled = impute_median_exact(first, medians_of=dated)
    return derive_incident_fields(filled, as_of).select(*FACT_COLUMNS)


def run_etl_clean_export(raw: DataFrame, out_dir: str, as_of: str, fmt: str = "parquet", register: bool = False) -> dict:
    """Publish fact_incidents and gold_monthly_summary under ``out_dir``, write a clean
    CSV ordered by date_occurred then incident_id, and return the tables and audit.
    The fact table is partitioned by month, so month-sliced reports read only
    their months.
    With ``register`` the fact and gold tables are also made queryable by name
    from SQL in the session catalog.

    Each output is committed whole by Spark's commit protocol; a rerun
    replaces every output, so a stopped run leaves nothing half-written.
    """
    standardized = standardize_export_rows(raw)
    fact = write_table(fact_from_standardized(standardized, as_of), f"{out_dir}/fact_incidents", fmt, partition_by=["month"])
    gold = write_table(gold_monthly_summary(fact), f"{out_dir}/gold_monthly_summary", fmt)
    write_csv(in_order(fact, "date_occurred", "incident_id"), f"{out_dir}/clean_csv")
    report = write_table(_audit_report(standardized, fact), f"{out_dir}/cleaning_report", fmt)
    audit = report.collect()[0]
    log.info(
        "export cleaned: %d rows loaded, %d dropped for an unusable date, %d repeated incidents dropped, %d kept; total impact EUR %s",
        audit.rows_loaded,
        audit.dropped_bad_date,
        audit.dropped_duplicates,
        audit.rows_kept,
        f"{audit.total_impact_eur:,.0f}",
    )
    if register:
        register_table(raw.sparkSession, "fact_incidents", f"{out_dir}/fact_incidents", fmt)
        register_table(raw.sparkSession, "gold_monthly_summary", f"{out_dir}/gold_monthly_summary", fmt)
    return {"fact": fact, "gold": gold, "report": report}


def run_clean_csv(spark: SparkSession, path: str, out_dir: str, as_of: str, fmt: str = "parquet") -> dict:
    """Publish the fact table and all that goes with it from CSV export files.

    ``path`` is one file or a folder of files; rows follow each other by file
    name, then by line, and the first dated row of an incident is kept.  The
    files are read once, into a table that the cleaning steps then share.
    """
    raw = land_csv(spark, path, RAW_CSV_SCHEMA, f"{out_dir}/landed_csv", fmt=fmt)
    return run_etl_clean_export(raw, out_dir, as_of, fmt)


AUDIT_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("dropped_bad_date", T.LongType()),
        T.StructField("dropped_duplicates", T.LongType()),
        T.StructField("rows_kept", T.LongType()),
        T.StructField("total_impact_eur", T.DoubleType()),
    ]
)


def _audit_report(standardized: DataFrame, fact: DataFrame) -> DataFrame:
    """The cleaning audit, counted over the export's occurrence dates and the published fact table.

    Every dated row that is not in the fact table was a repeat of an incident.
    The counts come from a scan of their own that reads one column, so tasks
    that run twice cannot add to them.
    """
    totals = fact.agg(F.count(F.lit(1)).alias("rows_kept"), exact_sum_or_zero("financial_impact_eur").alias("total")).collect()[0]
    loaded, undated = standardized.agg(F.count(F.lit(1)), F.count_if(F.col("date_occurred").isNull())).first()
    row = (loaded, undated, loaded - undated - totals.rows_kept, totals.rows_kept, totals.total)
    return fact.sparkSession.createDataFrame([row], AUDIT_REPORT_SCHEMA)
