"""Data-quality checks of the raw export: column profile, validation, taxonomy conformance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.functions.parsing import decimal_number, lenient_date
from riskledger.functions.text import canonical_category, null_if_missing, title_case, trim_unicode
from riskledger.operators.cleaning import standardize_export_rows
from riskledger.operators.lookup import attach_stats
from riskledger.vocab import BASEL_CATEGORIES, RAW_TEXT_COLUMNS, SEVERITIES, STATUSES, TRIMMED_COLUMNS

PARSED_COLUMNS = {
    "date_occurred": lenient_date,
    "date_reported": lenient_date,
    "financial_impact_eur": decimal_number,
    "resolution_days": decimal_number,
}


def _standard_text(name: str, value):
    """The standardised text of a dimension column (trimmed, plus category or unit casing)."""
    t = trim_unicode(value)
    if name == "risk_category":
        return canonical_category(t)
    if name == "business_unit":
        return title_case(t)
    return t


def column_quality_profile(raw: DataFrame) -> DataFrame:
    """Per source text column: rows, missing values, values standardisation alters,
    values that fail to parse, and distinct non-missing values.

    Equal values of a column are counted together before they are shuffled,
    and each distinct value is then checked once.  Long values that need no
    check move as their digests.
    """
    entries = []
    for c in RAW_TEXT_COLUMNS:
        value = F.when(null_if_missing(F.col(c)).isNotNull(), F.col(c))
        if c not in TRIMMED_COLUMNS and c not in PARSED_COLUMNS:
            value = F.when(F.length(value) >= 64, F.sha2(value, 256)).otherwise(value)
        entries.append(F.struct(F.lit(c).alias("column_name"), value.alias("value")))
    values = raw.select(F.inline(F.array(*entries))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))

    def where_true(checks: dict):
        """The rows whose value fails the check of its column."""
        found = F.lit(False)
        for c, check in checks.items():
            found = F.when(F.col("column_name") == c, check).otherwise(found)
        return F.coalesce(F.sum(F.when(found, F.col("n"))), F.lit(0)).cast("long")

    value = F.col("value")
    return (
        values.groupBy("column_name")
        .agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("missing"),
            where_true({c: _standard_text(c, value) != value for c in TRIMMED_COLUMNS}).alias("changed"),
            where_true({c: value.isNotNull() & parse(value).isNull() for c, parse in PARSED_COLUMNS.items()}).alias("invalid"),
            F.count("value").alias("distinct_values"),
        )
        .orderBy("column_name")
    )


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """All raw rows with ``reasons``, the ordered codes of every failed check (empty when accepted)."""
    v = {c: null_if_missing(c) for c in RAW_TEXT_COLUMNS}

    def trimmed(c):
        return trim_unicode(v[c])

    checks = [
        ("date_occurred_missing", v["date_occurred"].isNull()),
        ("date_occurred_invalid", v["date_occurred"].isNotNull() & lenient_date(v["date_occurred"]).isNull()),
        ("date_reported_invalid", v["date_reported"].isNotNull() & lenient_date(v["date_reported"]).isNull()),
        ("amount_invalid", v["financial_impact_eur"].isNotNull() & decimal_number(v["financial_impact_eur"]).isNull()),
        ("resolution_days_invalid", v["resolution_days"].isNotNull() & decimal_number(v["resolution_days"]).isNull()),
        ("unknown_category", v["risk_category"].isNotNull() & ~canonical_category(trimmed("risk_category")).isin(*BASEL_CATEGORIES)),
        ("unknown_severity", v["severity"].isNotNull() & ~trimmed("severity").isin(*SEVERITIES)),
        ("unknown_status", v["status"].isNotNull() & ~trimmed("status").isin(*STATUSES)),
    ]
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    return raw.withColumn("reasons", F.filter(codes, lambda x: x.isNotNull()))


def quarantine_invalid_rows(raw: DataFrame) -> DataFrame:
    """(_seq, incident_id, reasons) of every row failing at least one check."""
    return quarantine_reasons(raw).where(F.size("reasons") > 0).select("_seq", "incident_id", "reasons")


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Rows per reason code among quarantined rows."""
    return quarantined.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).orderBy("reason")


def taxonomy_conformance(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Rows per standardised (category, sub-category) pair and whether the pair is in the taxonomy."""
    pairs = standardize_export_rows(raw).groupBy("risk_category", "sub_category").agg(F.count(F.lit(1)).alias("rows"))
    codes = taxonomy.select("risk_category", "sub_category", "sub_code")
    joined = attach_stats(pairs, codes, ["risk_category", "sub_category"])
    return joined.select(
        "risk_category", "sub_category", "rows", F.col("sub_code").isNotNull().alias("conforms"), "sub_code"
    ).orderBy(F.col("risk_category").asc_nulls_last(), F.col("sub_category").asc_nulls_last())
