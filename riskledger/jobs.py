"""One function per report or job: ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the register's Parquet tables
(``raw_incidents.parquet``, ``incident_records.parquet``,
``incident_reports.parquet``, ``model_replies.parquet``,
``report_labels.parquet``, ``risk_taxonomy.parquet``).  Jobs that publish
tables or keep streaming state write under the session's shared checkpoint
folder (see :mod:`riskledger.sources.workspace`).
"""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.operators import classification as cls
from riskledger.operators import measures, model_replies, outliers, reports
from riskledger.operators.cleaning import first_of_wide_rows, first_per_key, impute_median_approx, impute_median_exact, median_table
from riskledger.operators.cleaning import drop_undated, standardize_export_rows
from riskledger.operators.enrich import derive_incident_fields
from riskledger.plans import etl, medallion
from riskledger.schemas import RECORD_SCHEMA, REPLY_LOG_SCHEMA, REPORT_SCHEMA
from riskledger.sources.tables import read_raw_export, read_table, sorting_tasks, table_path
from riskledger.sources.workspace import input_signature, job_dir, read_marker, write_marker

# Reporting date that fixes the age of open incidents in the published reports.
AS_OF = "2026-12-31"


# ---------------------------------------------------------------- inputs

def raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_export(spark, data_dir)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_records", RECORD_SCHEMA)


def incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_reports", REPORT_SCHEMA)


def replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_replies", REPLY_LOG_SCHEMA)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_labels")


def taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_taxonomy")


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published fact table of the export; the cleaning job runs first when it is missing or stale.

    Reports read the saved table (pruned to their columns) instead of
    re-cleaning the whole export each time.
    """
    return _published(spark, data_dir, "etl_clean_export", "fact_incidents")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved silver table of the layered flow; the refresh runs first when it is missing or stale."""
    return _published(spark, data_dir, "medallion_refresh", "silver")


def _signature(spark: SparkSession, data_dir: str, job: str) -> str:
    if job == "etl_clean_export":
        return input_signature(spark, [table_path(data_dir, "raw_incidents")], f"as_of={AS_OF}")
    return input_signature(spark, [table_path(data_dir, "incident_records")])


_PUBLISH_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock_for(folder: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _PUBLISH_LOCKS.setdefault(folder, threading.Lock())


def _run_publishing_job(spark: SparkSession, data_dir: str, job: str) -> dict:
    out = job_dir(spark, job, data_dir)
    with _lock_for(out):
        return _publish(spark, data_dir, job, out)


def _publish(spark: SparkSession, data_dir: str, job: str, out: str) -> dict:
    signature = _signature(spark, data_dir, job)
    # Invalidate first: a run stopped half-way leaves the tables marked stale.
    write_marker(spark, f"{out}/_inputs", "building")
    if job == "etl_clean_export":
        tables = etl.run_etl_clean_export(raw_export(spark, data_dir), out, AS_OF)
    else:
        tables = medallion.run_medallion_refresh(records(spark, data_dir), out)
    write_marker(spark, f"{out}/_inputs", signature)
    return tables


def _published(spark: SparkSession, data_dir: str, job: str, table: str) -> DataFrame:
    """A table of a publishing job, rebuilt first when the job's marker does not match its inputs.

    Rebuilds are serialised per output folder, so concurrent reports in one
    session do not publish the same tables twice at once.
    """
    out = job_dir(spark, job, data_dir)
    with _lock_for(out):
        if read_marker(spark, f"{out}/_inputs") != _signature(spark, data_dir, job):
            _publish(spark, data_dir, job, out)
    if table == "fact_incidents":
        return spark.read.schema(etl.FACT_SCHEMA).parquet(f"{out}/{table}").select(*etl.FACT_COLUMNS)
    return spark.read.parquet(f"{out}/{table}")


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return cls.classify_records(incident_reports(spark, data_dir))


def table_state_dir(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    """The state folder of a job that follows one table file; a replaced file starts a new state.

    Streams over a real landing folder keep one folder of their own instead,
    so that arriving files continue the state.
    """
    return job_dir(spark, job, data_dir, f"inputs://{input_signature(spark, [table_path(data_dir, table)])}")


# ---------------------------------------------------------------- export cleaning

def standardize_export_rows_job(spark, data_dir):
    return standardize_export_rows(raw_export(spark, data_dir))


def dedup_first_export(spark, data_dir):
    raw = raw_export(spark, data_dir)
    return first_of_wide_rows(raw, sorting_tasks(raw))


def impute_impact_exact_job(spark, data_dir):
    dated = drop_undated(standardize_export_rows(raw_export(spark, data_dir)))
    return impute_median_exact(dated).select("_seq", "incident_id", "risk_category", "severity", "financial_impact_eur", "imputed")


def impute_medians_table(spark, data_dir):
    dated = drop_undated(standardize_export_rows(raw_export(spark, data_dir)))
    return median_table(dated).orderBy("risk_category", "severity")


def derive_incident_fields_job(spark, data_dir):
    dated = drop_undated(standardize_export_rows(raw_export(spark, data_dir)))
    return derive_incident_fields(dated, AS_OF).select(
        "_seq", "severity_score", "reporting_lag_days", "month", "quarter", "age_days", "aging_bucket"
    )


def cleaning_audit(spark, data_dir):
    return reports.cleaning_audit(standardize_export_rows(raw_export(spark, data_dir)))


def etl_clean_export(spark, data_dir):
    """Publish the fact table, the monthly gold summary, a clean CSV and the audit; return the fact table."""
    return _run_publishing_job(spark, data_dir, "etl_clean_export")["fact"]


# ---------------------------------------------------------------- fact reports

def gold_monthly_summary(spark, data_dir):
    """The published monthly gold summary of the cleaning job."""
    return _published(spark, data_dir, "etl_clean_export", "gold_monthly_summary").orderBy("month", "risk_category")


def impact_by_category(spark, data_dir):
    return reports.impact_by_category(fact_rows(spark, data_dir))


def high_severity_trend(spark, data_dir):
    return reports.high_severity_trend(fact_rows(spark, data_dir))


def unit_severity_counts(spark, data_dir):
    return reports.unit_severity_counts(fact_rows(spark, data_dir))


def aging_watchlist(spark, data_dir):
    return reports.aging_watchlist(fact_rows(spark, data_dir))


def resolution_by_category(spark, data_dir):
    return reports.resolution_by_category(fact_rows(spark, data_dir))


def category_counts(spark, data_dir):
    return reports.category_counts(fact_rows(spark, data_dir))


def aging_bucket_counts(spark, data_dir):
    return reports.aging_bucket_counts(fact_rows(spark, data_dir))


def reporting_lag_by_unit(spark, data_dir):
    return reports.reporting_lag_by_unit(fact_rows(spark, data_dir))


def quarterly_impact_by_category(spark, data_dir):
    return reports.quarterly_impact_by_category(fact_rows(spark, data_dir))


def resolution_quantiles_approx(spark, data_dir):
    return reports.resolution_quantiles_approx(fact_rows(spark, data_dir))


# ---------------------------------------------------------------- dashboard

def dashboard_kpis_by_month(spark, data_dir):
    return measures.dashboard_kpis_by_month(fact_rows(spark, data_dir))


def kpi_grand_totals(spark, data_dir):
    return measures.kpi_grand_totals(fact_rows(spark, data_dir))


def sliced_unit_kpis(spark, data_dir):
    return measures.sliced_unit_kpis(fact_rows(spark, data_dir))


def category_severity_matrix(spark, data_dir):
    return measures.category_severity_matrix(fact_rows(spark, data_dir))


def monthly_incident_change(spark, data_dir):
    return measures.monthly_incident_change(fact_rows(spark, data_dir))


def sliced_mom_change(spark, data_dir):
    return measures.sliced_mom_change(fact_rows(spark, data_dir))


def calendar_dimension(spark, data_dir):
    return measures.calendar_dimension(fact_rows(spark, data_dir))


# ---------------------------------------------------------------- layered flow

def medallion_refresh(spark, data_dir):
    """Write bronze, silver, both gold tables and the layer counts; return the saved silver."""
    return _run_publishing_job(spark, data_dir, "medallion_refresh")["silver"]


def impute_impact_approx(spark, data_dir):
    return impute_median_approx(records(spark, data_dir)).select(
        "_seq", "incident_id", "risk_category", "severity", "financial_impact_eur", "imputed"
    )


def category_impact_stats(spark, data_dir):
    return outliers.category_impact_stats(silver(spark, data_dir))


def flag_impact_outliers(spark, data_dir):
    return outliers.flag_impact_outliers(silver(spark, data_dir))


def top_outliers(spark, data_dir):
    return outliers.top_outliers(outliers.flag_impact_outliers(silver(spark, data_dir)))


def outlier_counts_by_category(spark, data_dir):
    return outliers.outlier_counts_by_category(outliers.flag_impact_outliers(silver(spark, data_dir)))


def gold_monthly_risk_summary(spark, data_dir):
    """The published monthly category gold table of the layered refresh."""
    return _published(spark, data_dir, "medallion_refresh", "gold_monthly_risk_summary").orderBy("month", "risk_category")


def gold_business_unit_summary(spark, data_dir):
    """The published business-unit gold table of the layered refresh."""
    table = _published(spark, data_dir, "medallion_refresh", "gold_business_unit_summary")
    return table.orderBy(F.col("total_impact_eur").desc_nulls_last(), F.col("business_unit").asc_nulls_last())


def layer_counts(spark, data_dir):
    """Layer row counts reported by the layered refresh."""
    return _published(spark, data_dir, "medallion_refresh", "layer_counts")


def silver_audit(spark, data_dir):
    return medallion.silver_audit(records(spark, data_dir))


def impact_quantiles_approx(spark, data_dir):
    first = first_per_key(records(spark, data_dir), "incident_id", "_seq")
    return (
        first.where(F.col("financial_impact_eur").isNotNull() & F.col("risk_category").isNotNull())
        .groupBy("risk_category")
        .agg(
            F.count(F.lit(1)).alias("n_amounts"),
            F.percentile_approx("financial_impact_eur", [0.5, 0.9, 0.99], 10000).alias("_q"),
        )
        .select("risk_category", "n_amounts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
        .orderBy("risk_category")
    )


# ---------------------------------------------------------------- classification

def classify_rules(spark, data_dir):
    return cls.classify_rules(incident_reports(spark, data_dir))


def extract_key_entities(spark, data_dir):
    return cls.extract_key_entities(incident_reports(spark, data_dir))


def report_digest_lines(spark, data_dir):
    return cls.report_digest_lines(classified(spark, data_dir))


def report_batch_summary(spark, data_dir):
    return cls.report_batch_summary(classified(spark, data_dir))


def report_exposure_by_category(spark, data_dir):
    return cls.report_exposure_by_category(classified(spark, data_dir))


def priority_review_queue(spark, data_dir):
    return cls.priority_review_queue(cls.classify_records(incident_reports(spark, data_dir), carry=("submitted_at", "channel")))


def monthly_report_categories(spark, data_dir):
    return cls.monthly_report_categories(cls.classify_records(incident_reports(spark, data_dir), carry=("submitted_at",)))


def top_key_entities(spark, data_dir):
    return cls.top_key_entities(classified(spark, data_dir))


def rule_accuracy_by_category(spark, data_dir):
    return cls.rule_accuracy_by_category(cls.classify_rules(incident_reports(spark, data_dir)), labels(spark, data_dir))


def parse_model_reply(spark, data_dir):
    return model_replies.parse_model_replies(replies(spark, data_dir))


def classify_reports_with_model(spark, data_dir):
    from riskledger.plans.classifier import run_classify_with_model

    out = job_dir(spark, "classify_reports_with_model", data_dir)
    return run_classify_with_model(incident_reports(spark, data_dir), replies(spark, data_dir), out)


def model_reply_outcomes(spark, data_dir):
    return model_replies.model_reply_outcomes(replies(spark, data_dir))


def model_rule_agreement(spark, data_dir):
    return model_replies.model_rule_agreement(incident_reports(spark, data_dir), replies(spark, data_dir))


def classify_report_batch(spark, data_dir):
    from riskledger.plans.classifier import run_classify_report_batch

    out = job_dir(spark, "classify_report_batch", data_dir)
    return run_classify_report_batch(incident_reports(spark, data_dir), out)["classified"]


# ---------------------------------------------------------------- learned classifier and model calls

def train_report_classifier(spark, data_dir):
    """Fit on labels of reports whose id mod 5 is not 0 (the rest are held out); predict every report.

    The model, its held-out accuracy and the predictions are saved.
    """
    from riskledger.plans.classifier import run_train_report_classifier

    out = job_dir(spark, "train_report_classifier", data_dir)
    return run_train_report_classifier(incident_reports(spark, data_dir), labels(spark, data_dir), out)


def call_hosted_model(spark, data_dir):
    """Send every report to the configured hosted model and save the call log (no model is configured
    here, so every call is logged as an error)."""
    from riskledger.plans.classifier import run_model_calls

    out = job_dir(spark, "call_hosted_model", data_dir)
    return run_model_calls(incident_reports(spark, data_dir), out)


# ---------------------------------------------------------------- data quality and export history

def column_quality_profile(spark, data_dir):
    from riskledger.operators.quality import column_quality_profile as profile

    return profile(raw_export(spark, data_dir))


def quarantine_invalid_rows(spark, data_dir):
    """Write accepted and quarantined rows apart, with counts per reason; return the quarantined rows."""
    from riskledger.plans.curation import run_quarantine

    out = job_dir(spark, "quarantine_invalid_rows", data_dir)
    return run_quarantine(raw_export(spark, data_dir), out)["quarantine"].select("_seq", "incident_id", "reasons")


def taxonomy_conformance(spark, data_dir):
    from riskledger.operators.quality import taxonomy_conformance as conformance

    return conformance(raw_export(spark, data_dir), taxonomy(spark, data_dir))


def repeated_incident_ids(spark, data_dir):
    from riskledger.operators.history import repeated_incident_ids as repeated

    return repeated(raw_export(spark, data_dir))


def approx_distinct_incidents_by_month(spark, data_dir):
    from riskledger.operators.history import approx_distinct_incidents_by_month as approx

    return approx(raw_export(spark, data_dir))


def late_export_rows(spark, data_dir):
    from riskledger.operators.history import late_export_rows as late

    return late(raw_export(spark, data_dir))


def incident_current_state(spark, data_dir):
    """Upsert the export into the current-state table (later export wins) and return the table."""
    from riskledger.plans.curation import run_current_state_upsert

    out = table_state_dir(spark, "incident_current_state", data_dir, "raw_incidents")
    return run_current_state_upsert(raw_export(spark, data_dir), out)


def inject_export_defects(spark, data_dir):
    """A messy stand-in export made from the typed records."""
    from riskledger.operators.synth import inject_export_defects as inject

    return inject(records(spark, data_dir))


def export_version_changes(spark, data_dir):
    """What changed between consecutive exported versions of each incident."""
    from riskledger.plans.lineage import export_version_changes as changes

    return changes(raw_export(spark, data_dir), job_dir(spark, "export_version_changes", data_dir))


def trace_records_to_gold(spark, data_dir):
    """Where each landed record counts in the monthly gold table, and what cleaning changed."""
    from riskledger.plans.lineage import trace_records_to_gold as trace

    return trace(records(spark, data_dir), job_dir(spark, "trace_records_to_gold", data_dir))


def month_end_backlog(spark, data_dir):
    """Open incidents and their worth per business unit as the register stood at each month end."""
    from riskledger.operators.month_ends import month_end_backlog as backlog

    return backlog(raw_export(spark, data_dir))


def restated_monthly_figures(spark, data_dir):
    """Figures of past months that later exports changed."""
    from riskledger.operators.month_ends import restated_monthly_figures as restated

    return restated(raw_export(spark, data_dir))


def classified_reports_to_fact(spark, data_dir):
    """Append the incidents that only reports know to the fact table; return the extended table."""
    from riskledger.plans.fact_append import append_reported_incidents

    fact_rows(spark, data_dir)  # publishes the cleaned export first where that is due
    published = job_dir(spark, "etl_clean_export", data_dir)
    out = table_state_dir(spark, "classified_reports_to_fact", data_dir, "raw_incidents")
    links = read_table(spark, data_dir, "report_incidents")
    tables = append_reported_incidents(incident_reports(spark, data_dir), links, f"{published}/fact_incidents", f"{published}/gold_monthly_summary", out, AS_OF)
    return tables["fact"]


# ---------------------------------------------------------------- streaming

def land_raw_exports(spark, data_dir):
    from riskledger.streaming.append import land_raw_exports as land
    from riskledger.streaming.batches import table_stream_path

    out = table_state_dir(spark, "land_raw_exports", data_dir, "raw_incidents")
    return land(spark, table_stream_path(data_dir, "raw_incidents"), f"{out}/bronze", f"{out}/checkpoint")


def stream_classify_reports(spark, data_dir):
    from riskledger.streaming.append import stream_classify_reports as classify
    from riskledger.streaming.batches import table_stream_path

    out = table_state_dir(spark, "stream_classify_reports", data_dir, "incident_reports")
    return classify(spark, table_stream_path(data_dir, "incident_reports"), f"{out}/classified", f"{out}/checkpoint")


def stream_silver_upsert(spark, data_dir):
    from riskledger.streaming.batches import table_stream_path
    from riskledger.streaming.incremental import stream_silver_upsert as upsert

    return upsert(spark, table_stream_path(data_dir, "incident_records"), table_state_dir(spark, "stream_silver_upsert", data_dir, "incident_records"))


def stream_gold_monthly(spark, data_dir):
    from riskledger.streaming.batches import table_stream_path
    from riskledger.streaming.incremental import stream_gold_monthly as gold

    return gold(spark, table_stream_path(data_dir, "incident_records"), table_state_dir(spark, "stream_gold_monthly", data_dir, "incident_records"))


def stream_daily_export_counts(spark, data_dir):
    from riskledger.streaming.batches import table_stream_path
    from riskledger.streaming.incremental import stream_daily_export_counts as counts

    return counts(spark, table_stream_path(data_dir, "raw_incidents"), table_state_dir(spark, "stream_daily_export_counts", data_dir, "raw_incidents"))


# ---------------------------------------------------------------- further reports

def label_confusion_matrix(spark, data_dir):
    """Reviewer label category against keyword-rule category, label rows per pair."""
    return cls.label_confusion_matrix(cls.classify_rules(incident_reports(spark, data_dir)), labels(spark, data_dir))


def reviewer_disagreement(spark, data_dir):
    """Reports whose reviewers disagree, with the categories and severities they gave."""
    return cls.reviewer_disagreement(labels(spark, data_dir))


def quarantine_reason_counts(spark, data_dir):
    """Export rows failing each validation check."""
    from riskledger.operators.quality import quarantine_invalid_rows as quarantined, reason_counts

    return reason_counts(quarantined(raw_export(spark, data_dir)))


def model_label_confusion_matrix(spark, data_dir):
    """Reviewer label category against the parsed model category, label rows per pair."""
    return model_replies.model_label_confusion_matrix(replies(spark, data_dir), labels(spark, data_dir))
