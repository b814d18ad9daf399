"""Layered refresh: typed records -> bronze -> silver -> gold, plus outlier flags."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.functions.money import half_up, rounded_avg, rounded_sum
from riskledger.operators.cleaning import first_per_key, impute_median_approx, normalize_records
from riskledger.operators.enrich import month_label, severity_score
from riskledger.operators.outliers import flag_impact_outliers
from riskledger.sources.tables import write_table
from riskledger.vocab import HIGH_SEVERITIES

log = logging.getLogger(__name__)

SILVER_COLUMNS = [
    "risk_category",
    "severity",
    "incident_id",
    "date_occurred",
    "business_unit",
    "region",
    "sub_category",
    "financial_impact_eur",
    "status",
    "severity_score",
    "month",
]


def silver_rows(bronze: DataFrame, with_audit: bool = False) -> DataFrame:
    """Silver: fill amounts over all bronze rows (copies included), normalise region
    and date, keep the lowest-_seq record per incident, add score and month.

    With ``with_audit`` the kept record's raw region and date and its
    ``imputed`` flag are carried as ``_raw_region``, ``_raw_date``, ``imputed``.
    """
    raw = bronze.withColumn("_raw_region", F.col("region")).withColumn("_raw_date", F.col("date_occurred"))
    filled = impute_median_approx(raw)
    kept = first_per_key(normalize_records(filled), "incident_id", "_seq")
    silver = kept.withColumn("severity_score", severity_score("severity", default=4)).withColumn(
        "month", month_label("date_occurred")
    )
    extra = ["_raw_region", "_raw_date", "imputed"] if with_audit else []
    return silver.select(*SILVER_COLUMNS, *extra)


def gold_monthly_risk_summary(silver: DataFrame) -> DataFrame:
    """Count, total impact and mean severity score (2 places) per month and category."""
    return (
        silver.groupBy("month", "risk_category")
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            rounded_sum("financial_impact_eur", 2).alias("total_impact_eur"),
            rounded_avg("severity_score", 2).alias("avg_severity_score"),
        )
        .orderBy("month", "risk_category")
    )


def gold_business_unit_summary(silver: DataFrame) -> DataFrame:
    """Count, total impact and High or Critical percentage (1 place) per unit, largest impact first."""
    high = F.count_if(F.col("severity").isin(*HIGH_SEVERITIES))
    pct = (high * 100).cast("decimal(38,6)") / F.count(F.lit(1)).cast("decimal(38,6)")
    return (
        silver.groupBy("business_unit")
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            rounded_sum("financial_impact_eur", 2).alias("total_impact_eur"),
            half_up(pct, 1).alias("pct_high_or_critical"),
        )
        .orderBy(F.col("total_impact_eur").desc_nulls_last(), F.col("business_unit").asc_nulls_last())
    )


def silver_audit(bronze: DataFrame) -> DataFrame:
    """Rows in, copies removed, dates nulled, amounts filled, regions changed, rows out (one row)."""
    silver = silver_rows(bronze, with_audit=True)
    counts = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("date_occurred").isNull()).alias("dates_nulled"),
        F.count_if(F.col("imputed")).alias("amounts_filled"),
        F.count_if(F.col("financial_impact_eur").isNull()).alias("amounts_still_null"),
        F.count_if(~F.col("region").eqNullSafe(F.col("_raw_region"))).alias("regions_changed"),
    )
    bronze_rows = bronze.agg(F.count(F.lit(1))).collect()[0][0]
    return counts.select(
        F.lit(bronze_rows).cast("long").alias("bronze_rows"),
        "*",
    ).select(
        "bronze_rows",
        (F.col("bronze_rows") - F.col("silver_rows")).alias("duplicates_removed"),
        "silver_rows",
        "dates_nulled",
        "amounts_filled",
        "amounts_still_null",
        "regions_changed",
    )


def layer_counts(bronze: DataFrame, silver: DataFrame, gold_monthly: DataFrame, gold_units: DataFrame, flagged: DataFrame) -> DataFrame:
    """Row counts of each layer and of the flagged outliers, one row per layer."""
    parts = [
        bronze.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("bronze").alias("layer"), "row_count"),
        silver.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("silver").alias("layer"), "row_count"),
        gold_monthly.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("gold_monthly").alias("layer"), "row_count"),
        gold_units.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("gold_business_unit").alias("layer"), "row_count"),
        flagged.agg(F.count_if(F.col("is_outlier_impact")).alias("row_count")).select(F.lit("outliers").alias("layer"), "row_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_medallion_refresh(records: DataFrame, out_dir: str, fmt: str = "parquet") -> dict:
    """Write bronze, then silver (read back for gold), both gold tables and the layer counts.

    The outlier flags are computed from the saved silver and not saved.
    """
    bronze = write_table(records, f"{out_dir}/bronze", fmt)
    silver = write_table(silver_rows(bronze), f"{out_dir}/silver", fmt)
    gold_monthly = write_table(gold_monthly_risk_summary(silver), f"{out_dir}/gold_monthly_risk_summary", fmt)
    gold_units = write_table(gold_business_unit_summary(silver), f"{out_dir}/gold_business_unit_summary", fmt)
    flagged = flag_impact_outliers(silver)
    counts = write_table(layer_counts(bronze, silver, gold_monthly, gold_units, flagged), f"{out_dir}/layer_counts", fmt)
    log.info("layer counts: %s", ", ".join(f"{r.layer}={r.row_count}" for r in counts.collect()))
    return {"bronze": bronze, "silver": silver, "gold_monthly": gold_monthly, "gold_units": gold_units, "flagged": flagged, "counts": counts}
