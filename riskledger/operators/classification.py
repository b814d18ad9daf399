"""Report classification with keyword rules, and the reports built on it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.functions.classify import (
    digest_line,
    impact_for_severity,
    key_entities,
    recommended_action,
    rule_match,
    rule_rationale,
)
from riskledger.functions.text import utc_date
from riskledger.vocab import HIGH_SEVERITIES, KEYWORD_RULES

CLASSIFIED_COLUMNS = [
    "report_id",
    "incident_text",
    "risk_category",
    "severity",
    "estimated_financial_impact_eur",
    "recommended_action",
    "key_entities",
    "rationale",
    "mode",
]


def classify_rules(reports: DataFrame, rules=KEYWORD_RULES) -> DataFrame:
    """(report_id, risk_category, severity) from the first matching keyword rule."""
    m = rule_match("incident_text", rules)
    return reports.select("report_id", m["risk_category"].alias("risk_category"), m["severity"].alias("severity"))


def extract_key_entities(reports: DataFrame) -> DataFrame:
    """(report_id, key_entities): capitalised words then euro amounts, no repeats, at most five."""
    return reports.select("report_id", key_entities("incident_text").alias("key_entities"))


def classify_records(reports: DataFrame, rules=KEYWORD_RULES, carry: tuple[str, ...] = ()) -> DataFrame:
    """The structured rule-based record of every report (mode 'mock').

    ``carry`` names further columns of ``reports`` to pass through.
    """
    m = rule_match("incident_text", rules)
    return (
        reports.select("report_id", "incident_text", m.alias("_m"), *carry)
        .select(
            *carry,
            "report_id",
            "incident_text",
            F.col("_m.risk_category").alias("risk_category"),
            F.col("_m.severity").alias("severity"),
        )
        .select(
            *carry,
            "report_id",
            "incident_text",
            "risk_category",
            "severity",
            impact_for_severity("severity").alias("estimated_financial_impact_eur"),
            recommended_action("risk_category", "severity").alias("recommended_action"),
            key_entities("incident_text").alias("key_entities"),
            rule_rationale("risk_category").alias("rationale"),
            F.lit("mock").alias("mode"),
        )
    )


def report_digest_lines(classified: DataFrame) -> DataFrame:
    """(report_id, line): one console digest line per classified report."""
    return classified.select("report_id", digest_line("severity", "risk_category", "incident_text").alias("line"))


def report_batch_summary(classified: DataFrame) -> DataFrame:
    """One row: count, top category (ties to the earliest report), High/Critical count,
    total exposure and the four-line summary text.

    Two small aggregates: per category (partial aggregation map-side), then global.
    """
    per_category = classified.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("report_id").alias("first_id"),
        F.count_if(F.col("severity").isin(*HIGH_SEVERITIES)).alias("high"),
        F.sum("estimated_financial_impact_eur").alias("exposure"),
    )
    totals = per_category.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("report_count"),
        F.max_by("risk_category", F.struct(F.col("n"), -F.col("first_id"))).alias("_top"),
        F.max_by("n", F.struct(F.col("n"), -F.col("first_id"))).alias("_top_n"),
        F.coalesce(F.sum("high"), F.lit(0)).cast("long").alias("high_critical_count"),
        F.coalesce(F.sum("exposure"), F.lit(0.0)).cast("double").alias("total_exposure_eur"),
    )
    empty = F.col("report_count") == 0
    top = F.when(empty, F.lit("n/a")).otherwise(F.col("_top"))
    top_n = F.when(empty, F.lit(0)).otherwise(F.col("_top_n")).cast("long")
    summary = F.concat_ws(
        "\n",
        F.format_string("Processed %d incident report(s).", F.col("report_count")),
        F.format_string("Most common risk category: %s (%d incident(s)).", top, top_n),
        F.format_string(
            "%d of %d flagged High/Critical severity — recommend prioritized review.",
            F.col("high_critical_count"),
            F.col("report_count"),
        ),
        F.concat(
            F.lit("Estimated total financial exposure across the batch: EUR "),
            F.format_number(F.col("total_exposure_eur"), 0),
            F.lit("."),
        ),
    )
    return totals.select(
        "report_count",
        top.alias("top_category"),
        top_n.alias("top_category_count"),
        "high_critical_count",
        "total_exposure_eur",
        summary.alias("summary_text"),
    )


def report_exposure_by_category(classified: DataFrame) -> DataFrame:
    """Reports, High or Critical reports and total estimated exposure per category, largest first."""
    return (
        classified.groupBy("risk_category")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_if(F.col("severity").isin(*HIGH_SEVERITIES)).alias("high_critical_reports"),
            F.sum("estimated_financial_impact_eur").cast("double").alias("total_exposure_eur"),
        )
        .orderBy(F.col("total_exposure_eur").desc(), F.col("risk_category").asc())
    )


def priority_review_queue(classified: DataFrame) -> DataFrame:
    """Every High or Critical report in submission order (no cap).

    ``classified`` carries ``submitted_at`` and ``channel`` of the reports.
    """
    return (
        classified.where(F.col("severity").isin(*HIGH_SEVERITIES))
        .select("report_id", "submitted_at", "channel", "risk_category", "severity", "estimated_financial_impact_eur")
        .orderBy("submitted_at", "report_id")
    )


def monthly_report_categories(classified: DataFrame) -> DataFrame:
    """Reports per submission month (UTC) and classified category; ``classified`` carries ``submitted_at``."""
    return (
        classified.groupBy(F.date_format(utc_date("submitted_at"), "yyyy-MM").alias("month"), "risk_category")
        .agg(F.count(F.lit(1)).alias("reports"))
        .orderBy("month", "risk_category")
    )


def top_key_entities(classified: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` entities found in the most reports (a top-k report), ties by entity."""
    return (
        classified.select(F.explode(F.array_distinct("key_entities")).alias("entity"))
        .groupBy("entity")
        .agg(F.count(F.lit(1)).alias("reports"))
        .orderBy(F.col("reports").desc(), F.col("entity").asc())
        .limit(k)
    )


def rule_accuracy_by_category(rule_labels: DataFrame, labels: DataFrame) -> DataFrame:
    """How often rule output agrees with reviewer labels, per labelled category.

    ``rule_labels`` is (report_id, risk_category, severity) from the rules;
    each label row is one judgement.
    """
    rules = rule_labels.select("report_id", F.col("risk_category").alias("_rc"), F.col("severity").alias("_rs"))
    joined = labels.join(rules, "report_id")
    return (
        joined.groupBy("risk_category")
        .agg(
            F.count(F.lit(1)).alias("labels"),
            F.count_if(F.col("risk_category") == F.col("_rc")).alias("category_correct"),
            F.count_if(F.col("severity") == F.col("_rs")).alias("severity_correct"),
        )
        .withColumn("accuracy", (F.col("category_correct") / F.col("labels")).cast("double"))
        .orderBy("risk_category")
    )


def label_confusion_matrix(rule_labels: DataFrame, labels: DataFrame) -> DataFrame:
    """Label rows per (reviewer category, rule category) pair: where the keyword rules go wrong."""
    rules = rule_labels.select("report_id", F.col("risk_category").alias("rule_category"))
    return (
        labels.select("report_id", F.col("risk_category").alias("label_category"))
        .join(rules, "report_id")
        .groupBy("label_category", "rule_category")
        .agg(F.count(F.lit(1)).alias("labels"))
        .orderBy("label_category", "rule_category")
    )


def reviewer_disagreement(labels: DataFrame) -> DataFrame:
    """Reports whose reviewers disagree on category or severity, with the labels given, for adjudication.

    Repeated rows of one reviewer's label count once.
    """
    per_reviewer = labels.dropDuplicates(["report_id", "reviewer"])
    return (
        per_reviewer.groupBy("report_id")
        .agg(
            F.count(F.lit(1)).alias("reviewers"),
            F.array_sort(F.collect_set("risk_category")).alias("categories"),
            F.array_sort(F.collect_set("severity")).alias("severities"),
        )
        .where((F.size("categories") > 1) | (F.size("severities") > 1))
        .orderBy("report_id")
    )
