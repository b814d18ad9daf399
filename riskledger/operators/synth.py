"""Messy stand-in exports of any size, made from clean typed records.

Every random draw is a hash of (seed, source _seq, replica, field), so the
output is the same however the input is partitioned and needs no driver-side
random state.  The output has the raw export's 16 columns, all text except
``_seq`` and ``exported_at``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.schemas import RAW_EXPORT_SCHEMA

# Roles that file incident reports, drawn uniformly.
REPORTER_ROLES = ["Payments Analyst", "Fraud Investigator", "Treasury Dealer", "Teller"]

# Default defect rates of a stand-in export.
DEFAULT_RATES = {
    "impossible_date": 0.025,
    "blank_amount": 0.1,
    "blank_report_date": 0.05,
    "control_failure": 0.25,
    "duplicate": 0.04,
}

# How often each slip changes a unit or category; one value can have several.
TYPING_SLIPS = {"no_capitals": 0.12, "caps_lock": 0.08, "trailing_tab": 0.05, "leading_spaces": 0.04}

IMPOSSIBLE_DATE = "2025-11-31"

# Spread of the log-normal factor applied to replica amounts.
AMOUNT_SIGMA = 0.25

# Most days that a report comes after its incident, and that closing one takes.
LONGEST_LAG, LONGEST_RESOLUTION = 30, 90


def uniform(seed: int, field: str) -> Column:
    """A deterministic uniform draw in [0, 1) per source row, replica and field (copies share it)."""
    h = F.xxhash64(F.lit(seed), F.col("_src_seq"), F.col("_replica"), F.lit(field))
    return F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)


def weighted_choice(u: Column, choices: list[tuple[str, float]]) -> Column:
    """Pick a value by cumulative weight for a uniform draw ``u``."""
    total = sum(w for _, w in choices)
    expr, acc = None, 0.0
    for value, w in choices[:-1]:
        acc += w / total
        expr = F.when(u < acc, F.lit(value)) if expr is None else expr.when(u < acc, F.lit(value))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)


def lognormal_factor(seed: int, field: str, sigma: float) -> Column:
    """exp(sigma * z) for a standard normal z from two uniform draws (Box-Muller)."""
    u1 = F.greatest(uniform(seed, f"{field}:1"), F.lit(1e-12))
    u2 = uniform(seed, f"{field}:2")
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * 3.141592653589793) * u2)
    return F.exp(F.lit(sigma) * z)


def typed_by_hand(c: Column, seed: int, field: str) -> Column:
    """A text value as careless typing leaves it: each slip of ``TYPING_SLIPS`` happens on its own."""
    slips = {
        "caps_lock": F.upper,
        "no_capitals": F.lower,
        "trailing_tab": lambda v: F.concat(v, F.lit("\t")),
        "leading_spaces": lambda v: F.concat(F.lit("   "), v),
    }
    for slip, rate in TYPING_SLIPS.items():
        c = F.when(uniform(seed, f"{slip}:{field}") < rate, slips[slip](c)).otherwise(c)
    return c


def _status_weights(records: DataFrame) -> list[tuple[str, float]]:
    """The records' most frequent states of work with their counts, ten at most."""
    counts = records.where(F.col("status").isNotNull()).groupBy("status").count().orderBy(F.desc("count"), "status").limit(10)
    return [(r["status"], float(r["count"])) for r in counts.collect()] or [("Open", 1.0)]


def inject_export_defects(records: DataFrame, seed: int = 42, replicas: int = 1, rates: dict | None = None) -> DataFrame:
    """Turn typed incident records into a messy raw export.

    ``replicas`` multiplies the size: replica 0 keeps each record's values,
    further replicas get their own incident ids, a status drawn as often as the
    records have it, and the amount times a log-normal factor.  A ``duplicate`` share of rows is
    exported again with a new ``_seq`` and a later export time.  Typing slips
    hit unit and category, impossible dates the occurrence date, blanks the
    amount and report date.
    """
    r = dict(DEFAULT_RATES, **(rates or {}))
    base = records.select(
        F.col("_seq").alias("_src_seq"),
        F.explode(F.sequence(F.lit(0), F.lit(replicas - 1))).alias("_replica"),
        "*",
    )
    dup = uniform(seed, "duplicate") < r["duplicate"]
    rows = base.withColumn("_copies", F.when(dup, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).withColumn(
        "_copy", F.explode("_copies")
    )
    occurred = F.when(uniform(seed, "impossible_date") < r["impossible_date"], F.lit(IMPOSSIBLE_DATE)).otherwise(F.col("date_occurred"))
    lag = F.floor(uniform(seed, "lag") * (LONGEST_LAG + 1)).cast("int")
    reported_date = F.date_format(F.date_add(F.try_to_date(F.col("date_occurred"), "yyyy-MM-dd"), lag), "yyyy-MM-dd")
    reported = F.when(uniform(seed, "blank_report_date") < r["blank_report_date"], F.lit("")).otherwise(F.coalesce(reported_date, F.lit("")))
    replica = F.col("_replica") > 0
    base_amount = F.when(replica, F.round(F.col("financial_impact_eur") * lognormal_factor(seed, "amount", AMOUNT_SIGMA), 2)).otherwise(
        F.col("financial_impact_eur")
    )
    amount = F.when(
        (uniform(seed, "blank_amount") < r["blank_amount"]) | base_amount.isNull(), F.lit("")
    ).otherwise(F.format_string("%.2f", base_amount))
    status = F.when(replica, weighted_choice(uniform(seed, "status"), _status_weights(records))).otherwise(F.col("status")) if replicas > 1 else F.col("status")
    closed = status == "Closed"
    resolution = F.when(closed, (F.floor(uniform(seed, "resolution") * LONGEST_RESOLUTION) + 1).cast("int").cast("string")).otherwise(F.lit(""))
    role = weighted_choice(uniform(seed, "role"), [(x, 1.0) for x in REPORTER_ROLES])
    control = F.when(uniform(seed, "control") < r["control_failure"], F.lit("True")).otherwise(F.lit("False"))
    incident_id = F.when(F.col("_replica") == 0, F.col("incident_id")).otherwise(
        F.concat(F.col("incident_id"), F.lit("-"), F.col("_replica").cast("string"))
    )
    description = F.format_string(
        "%s reported by %s at %s (%s).", F.col("sub_category"), role, F.col("business_unit"), F.col("region")
    )
    seq = ((F.col("_src_seq") * F.lit(replicas) + F.col("_replica")) * 2 + F.col("_copy")).cast("long")
    exported = F.col("ingested_at") + F.make_dt_interval(days=F.col("_copy") * 7)
    out = rows.select(
        incident_id.alias("incident_id"),
        occurred.alias("date_occurred"),
        reported.alias("date_reported"),
        typed_by_hand(F.col("business_unit"), seed, "business_unit").alias("business_unit"),
        F.col("region"),
        typed_by_hand(F.col("risk_category"), seed, "risk_category").alias("risk_category"),
        F.col("sub_category"),
        description.alias("description"),
        F.col("severity"),
        amount.alias("financial_impact_eur"),
        status.alias("status"),
        resolution.alias("resolution_days"),
        role.alias("reported_by_role"),
        control.alias("control_failure"),
        seq.alias("_seq"),
        exported.alias("exported_at"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_EXPORT_SCHEMA.fields])
