"""Appending incidents that only free-text reports know to the published fact table.

The extended table is a list of folders: the cleaned export first, then one
folder for each append.  A small marker names these folders and the gold
summary that belongs to them.  It is switched last and as a whole, so a run
that stops earlier changes neither table, and readers never see one without
the other.
"""

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.functions.text import null_if_missing, title_case, trim_unicode, utc_date
from riskledger.operators.classification import classify_records
from riskledger.operators.cleaning import first_per_key
from riskledger.operators.enrich import derive_incident_fields
from riskledger.operators.reports import gold_monthly_summary
from riskledger.plans.etl import FACT_COLUMNS, FACT_SCHEMA
from riskledger.sources.tables import write_table
from riskledger.sources.workspace import latest_marker, switch_marker

log = logging.getLogger(__name__)

EXTENDED_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("report_id", T.LongType())])

#: Appends after which their folders are merged into one.
MERGE_EVERY = 50


def incidents_from_reports(reports: DataFrame, links: DataFrame, known: DataFrame, as_of: str) -> DataFrame:
    """Fact rows of the incidents that reports describe and ``known`` (a column incident_id) lacks.

    An incident's row comes from its earliest submitted report whose link
    states a date, ties by lowest report_id.  Links to absent reports do not
    count.  Reports are chosen by their keys alone; only the texts of chosen
    ones are read and classified.
    """
    dated = links.where(F.col("date_occurred").isNotNull() & F.col("incident_id").isNotNull())
    sent = dated.join(reports.select("report_id", "submitted_at"), "report_id")
    first = first_per_key(sent.withColumn("_order", F.struct("submitted_at", "report_id")), "incident_id", "_order").drop("_order", "submitted_at")
    new = first.join(known.select("incident_id"), "incident_id", "left_anti")
    records = classify_records(reports.join(new.select("report_id"), "report_id", "left_semi"), carry=("submitted_at",))

    def standard(column: str):
        return trim_unicode(null_if_missing(column))

    values = {
        "date_reported": utc_date("submitted_at"),
        "business_unit": title_case(standard("business_unit")),
        "region": standard("region"),
        "description": F.col("incident_text"),
        "financial_impact_eur": F.col("estimated_financial_impact_eur"),
        "control_failure": F.lit(False),
    }
    missing = {f.name: F.lit(None).cast(f.dataType) for f in FACT_SCHEMA.fields if f.name in ("sub_category", "status", "resolution_days", "reported_by_role")}
    rows = new.join(records, "report_id").withColumns(values | missing)
    return derive_incident_fields(rows, as_of).select(*FACT_COLUMNS, "report_id")


def _read_parts(spark: SparkSession, parts: list[str], fmt: str) -> DataFrame:
    """The cleaned export and the appended folders; the export has no reports and is partitioned by month."""
    first, *appended = (spark.read.format(fmt).schema(EXTENDED_SCHEMA).load(p).select(*EXTENDED_SCHEMA.names) for p in (parts[:1], parts[1:]) if p)
    return first.union(appended[0]) if appended else first


def append_reported_incidents(reports: DataFrame, links: DataFrame, fact_path: str, gold_path: str, out_dir: str, as_of: str, fmt: str = "parquet") -> dict:
    """Append the incidents that the fact table lacks and bring the gold summary up to date with them.

    ``fact_path`` and ``gold_path`` are the published tables that the first run
    extends; they are read, never changed.  Later runs extend what ``out_dir``
    holds, so reports that come again add nothing.  Only the months of new
    incidents are summarised again.  Returns the tables ``fact`` (with the
    column report_id, null for exported incidents) and ``gold``, and ``added``.
    """
    spark, marker = reports.sparkSession, f"{out_dir}/_version"
    version = json.loads(latest_marker(spark, marker) or "null") or {"parts": [fact_path], "gold": gold_path}
    fact = _read_parts(spark, version["parts"], fmt)
    run = f"{out_dir}/append-{uuid.uuid4().hex}"
    new = write_table(incidents_from_reports(reports, links, fact, as_of), f"{run}/incidents", fmt)
    months = {r["month"]: r["n"] for r in new.groupBy("month").agg(F.count("*").alias("n")).collect()}  # calendar months
    if months:
        parts = [*version["parts"], f"{run}/incidents"]
        if len(parts) > MERGE_EVERY:
            write_table(spark.read.format(fmt).schema(EXTENDED_SCHEMA).load(parts[1:]), f"{run}/merged", fmt)
            parts = [parts[0], f"{run}/merged"]
        fact = _read_parts(spark, parts, fmt)
        old = spark.read.format(fmt).load(version["gold"])
        touched = F.col("month").isin(*months)
        gold = old.where(~touched).unionByName(gold_monthly_summary(fact.where(touched)))
        write_table(gold.orderBy("month", "risk_category"), f"{run}/gold_monthly_summary", fmt)
        version = {"parts": parts, "gold": f"{run}/gold_monthly_summary"}
        switch_marker(spark, marker, json.dumps(version))
    log.info("incidents added from reports: %d", sum(months.values()))
    return {"fact": fact, "gold": spark.read.format(fmt).load(version["gold"]), "added": new}
