"""Recorded model replies: parsing, outcome counts, and rule fallback per report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.functions.replies import reply_fields, reply_variant
from riskledger.operators.classification import CLASSIFIED_COLUMNS, classify_records, classify_rules
from riskledger.operators.cleaning import last_per_key
from riskledger.vocab import BASEL_CATEGORIES

REPLY_FIELDS = [
    "risk_category",
    "severity",
    "estimated_financial_impact_eur",
    "recommended_action",
    "key_entities",
    "rationale",
]


def distinct_calls(replies: DataFrame) -> DataFrame:
    """One row per (report_id, attempt); repeated log rows of a call are identical copies."""
    return replies.dropDuplicates(["report_id", "attempt"])


def parse_model_replies(replies: DataFrame) -> DataFrame:
    """(report_id, attempt, ok, six fields) for every distinct call; fields are null when not ok."""
    return _parsed(distinct_calls(replies))


def _parsed(calls: DataFrame) -> DataFrame:
    variants = calls.select("report_id", "attempt", reply_variant("reply_text").alias("_v"))
    parsed = variants.select("report_id", "attempt", reply_fields("_v").alias("_p"))
    return parsed.select("report_id", "attempt", F.col("_p.ok").alias("ok"), *[F.col(f"_p.{f}").alias(f) for f in REPLY_FIELDS])


def latest_parsed_reply(replies: DataFrame) -> DataFrame:
    """The parsed reply with the highest attempt of each report; earlier attempts are dropped unparsed."""
    latest = last_per_key(replies.select("report_id", "attempt", "reply_text"), "report_id", ["attempt"])
    return _parsed(latest)


def classify_reports_with_model(reports: DataFrame, replies: DataFrame) -> DataFrame:
    """Per report: the parsed model reply when usable (mode 'live'), else the rule record (mode 'mock').

    The fallback is decided per report.  Categories from a usable reply pass
    through unchecked.
    """
    rules = classify_records(reports)
    latest = latest_parsed_reply(replies).select(
        "report_id", "ok", *[F.col(f).alias(f"_live_{f}") for f in REPLY_FIELDS]
    )
    joined = rules.join(latest, "report_id", "left")
    live = F.coalesce(F.col("ok"), F.lit(False))
    cols = []
    for c in CLASSIFIED_COLUMNS:
        if c in REPLY_FIELDS:
            cols.append(F.when(live, F.col(f"_live_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "mode":
            cols.append(F.when(live, F.lit("live")).otherwise(F.lit("mock")).alias("mode"))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def model_reply_outcomes(replies: DataFrame) -> DataFrame:
    """Per provider: calls, failed calls, unusable and usable replies, answers outside the taxonomy,
    retried reports and mean latency."""
    calls = distinct_calls(replies)
    parsed = calls.select(
        "provider", "report_id", "attempt", "latency_ms", "reply_text", reply_variant("reply_text").alias("_v")
    ).select("provider", "report_id", "attempt", "latency_ms", "reply_text", reply_fields("_v").alias("_p"))
    ok = F.col("_p.ok")
    cat = F.col("_p.risk_category")
    return (
        parsed.groupBy("provider")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("reply_text").isNull()).alias("failed_calls"),
            F.count_if(F.col("reply_text").isNotNull() & ~ok).alias("not_ok"),
            F.count_if(ok).alias("ok"),
            F.count_if(ok & (cat.isNull() | ~cat.isin(*BASEL_CATEGORIES))).alias("outside_taxonomy"),
            F.count_if(F.col("attempt") == 2).alias("retried_reports"),
            F.avg("latency_ms").alias("avg_latency_ms"),
        )
        .orderBy("provider")
    )


def model_rule_agreement(reports: DataFrame, replies: DataFrame) -> DataFrame:
    """Per rule category, usable-reply reports and how many the model's category agrees with."""
    latest = latest_parsed_reply(replies).where(F.col("ok")).select("report_id", F.col("risk_category").alias("_model"))
    rules = classify_rules(reports).select("report_id", F.col("risk_category").alias("rule_category"))
    joined = rules.join(latest, "report_id")
    return (
        joined.groupBy("rule_category")
        .agg(F.count(F.lit(1)).alias("reports"), F.count_if(F.col("_model") == F.col("rule_category")).alias("agree"))
        .withColumn("agree_rate", (F.col("agree") / F.col("reports")).cast("double"))
        .orderBy("rule_category")
    )


def model_label_confusion_matrix(replies: DataFrame, labels: DataFrame) -> DataFrame:
    """Label rows per (reviewer category, parsed model category) pair, over reports with a usable reply.

    The model category is that of each report's highest-attempt reply, null
    categories included; reports without a usable reply are left out.
    """
    latest = latest_parsed_reply(replies).where(F.col("ok")).select("report_id", F.col("risk_category").alias("model_category"))
    return (
        labels.select("report_id", F.col("risk_category").alias("label_category"))
        .join(latest, "report_id")
        .groupBy("label_category", "model_category")
        .agg(F.count(F.lit(1)).alias("labels"))
        .orderBy("label_category", F.col("model_category").asc_nulls_first())
    )
