"""Cleaning operators: standardisation, imputation and de-duplication.

Two profiles share these steps.  The export profile (text CSV of the
incident register) standardises every column, drops undated rows, fills
amounts with the exact median and keeps the first exported row.  The record
profile (typed records of the layered flow) normalises only the region and
date, fills amounts with an approximate median, and keeps the lowest-_seq
record.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions.parsing import control_flag, decimal_number, iso_date, lenient_date
from riskledger.functions.text import canonical_category, null_if_missing, title_case, trim_unicode
from riskledger.operators.lookup import attach_stats, bounded_broadcast
from riskledger.operators.median import group_medians
from riskledger.vocab import RAW_TEXT_COLUMNS, TRIMMED_COLUMNS

IMPUTE_KEYS = ["risk_category", "severity"]

# The most frequent keys that first_of_wide_rows cuts ahead of its shuffle, and how many it tracks to find them.
FREQUENT_KEYS, TRACKED_KEYS = 1_000, 10_000


def standardize_export_rows(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Type and standardise raw export rows; one output row per input row.

    Missing tokens become null; seven dimension columns lose surrounding
    white space; the category takes its canonical spelling ignoring case; the
    unit is title-cased per run of letters; dates must be real yyyy-M-d dates;
    a missing report date takes the occurrence date; amount and resolution
    days must be decimal text; the control flag is true only for 'true' (any
    case) or '1'.  ``_seq`` and the columns named in ``carry`` pass unchanged.
    """
    v = {c: null_if_missing(c) for c in RAW_TEXT_COLUMNS}
    for c in TRIMMED_COLUMNS:
        v[c] = trim_unicode(v[c])
    occurred = lenient_date(v["date_occurred"])
    return raw.select(
        v["incident_id"].alias("incident_id"),
        occurred.alias("date_occurred"),
        F.coalesce(lenient_date(v["date_reported"]), occurred).alias("date_reported"),
        title_case(v["business_unit"]).alias("business_unit"),
        v["region"].alias("region"),
        canonical_category(v["risk_category"]).alias("risk_category"),
        v["sub_category"].alias("sub_category"),
        v["description"].alias("description"),
        v["severity"].alias("severity"),
        decimal_number(v["financial_impact_eur"]).alias("financial_impact_eur"),
        v["status"].alias("status"),
        decimal_number(v["resolution_days"]).alias("resolution_days"),
        v["reported_by_role"].alias("reported_by_role"),
        control_flag(v["control_failure"]).alias("control_failure"),
        F.col("_seq"),
        *carry,
    )


def drop_undated(df: DataFrame) -> DataFrame:
    """Keep rows with a usable occurrence date."""
    return df.where(F.col("date_occurred").isNotNull())


def median_table(df: DataFrame, value: str = "financial_impact_eur", keys: list[str] = IMPUTE_KEYS) -> DataFrame:
    """Per group with all keys non-null: known and missing counts and the exact median.

    The median is found by selection (see :mod:`riskledger.operators.median`),
    so no task holds a whole group's values however large the group.
    """
    counts = (
        df.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
        .groupBy(*keys)
        .agg(F.count(value).alias("known_count"), F.count_if(F.col(value).isNull()).alias("missing_count"))
    )
    medians = group_medians(df, value, keys).select(*keys, F.col("median").alias("median_impact"))
    return counts.join(bounded_broadcast(medians), keys, "left")


def impute_median_exact(
    df: DataFrame, value: str = "financial_impact_eur", keys: list[str] = IMPUTE_KEYS, medians_of: DataFrame | None = None
) -> DataFrame:
    """Fill null ``value`` with the exact median of its group, then round all to cents, ties to even.

    Adds ``imputed``: true exactly when a null was filled.  Rows whose keys
    are null, or whose group has no known value, keep null.  ``medians_of``
    gives the rows that the medians are taken over (default: ``df`` itself).
    """
    stats = group_medians(df if medians_of is None else medians_of, value, keys).select(*keys, F.col("median").alias("_fill"))
    joined = attach_stats(df, stats, keys)
    filled = F.coalesce(F.col(value), F.col("_fill"))
    return (
        joined.withColumn("imputed", F.col(value).isNull() & F.col("_fill").isNotNull())
        .withColumn(value, F.rint(filled * 100) / 100)
        .drop("_fill")
        .select(*df.columns, "imputed")
    )


def impute_median_approx(
    df: DataFrame, value: str = "financial_impact_eur", keys: list[str] = IMPUTE_KEYS, accuracy: int = 10000
) -> DataFrame:
    """Fill null ``value`` with an approximate median of its group; no rounding.

    ``percentile_approx`` is a mergeable sketch: map-side partial aggregation
    keeps per-group state bounded however large the group.  The fill is
    always an observed value within rank error n/accuracy of the median.
    """
    stats = (
        df.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.percentile_approx(value, 0.5, accuracy).alias("_fill"))
    )
    joined = attach_stats(df, stats, keys)
    return (
        joined.withColumn("imputed", F.col(value).isNull() & F.col("_fill").isNotNull())
        .withColumn(value, F.coalesce(F.col(value), F.col("_fill")))
        .drop("_fill")
        .select(*df.columns, "imputed")
    )


def first_per_key(df: DataFrame, key: str = "incident_id", order: str = "_seq") -> DataFrame:
    """Keep the row with the lowest ``order`` per ``key``.

    Written as ``row_number() == 1`` so Spark plans a WindowGroupLimit on the
    map side of the shuffle: a key holding a large share of all rows is cut
    to one row per input partition before it is exchanged.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_of_wide_rows(df: DataFrame, tasks: int, key: str = "incident_id", order: str = "_seq") -> DataFrame:
    """The rows of :func:`first_per_key`, for wide rows of which a task may read more than fits in memory.

    Rows are sorted only after the shuffle, by ``tasks`` tasks, so those that
    read the input spill nothing.  The most frequent keys are found
    with a sketch, and of their rows only the lowest are shuffled: no task gets
    all copies of a key that holds a large share of the rows.
    """
    top = df.agg(F.expr(f"approx_top_k({key}, {FREQUENT_KEYS}, {TRACKED_KEYS})").alias("_top")).select(F.explode("_top").alias("_top"))
    frequent = top.where("_top.count > 1").select(F.col("_top.item").alias("_key"))
    same = F.col(key).eqNullSafe(F.col("_key"))
    lowest = df.select(key, order).join(F.broadcast(frequent), same).groupBy("_key").agg(F.min(order).alias("_lowest"))
    cut = df.join(F.broadcast(lowest), same, "left").where(F.coalesce(F.col(order) <= F.col("_lowest"), F.lit(True)))
    return first_per_key(cut.select(*df.columns).repartition(tasks, key), key, order)


def last_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep the row with the highest ``order`` tuple per ``key`` (same plan shape as first_per_key)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def normalize_records(records: DataFrame) -> DataFrame:
    """Record-profile rules: trimmed upper-case region and strict yyyy-MM-dd dates (bad dates become null)."""
    return records.withColumn("region", F.upper(F.trim(F.col("region")))).withColumn(
        "date_occurred", iso_date(F.col("date_occurred"))
    )
