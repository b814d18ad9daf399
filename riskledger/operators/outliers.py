"""Loss outliers: category statistics and a two-sigma flag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.operators.lookup import attach_stats


def category_impact_stats(silver: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of amounts per category (null category its own row)."""
    return silver.groupBy("risk_category").agg(
        F.avg("financial_impact_eur").alias("cat_mean"),
        F.stddev_samp("financial_impact_eur").alias("cat_std"),
    )


def flag_impact_outliers(silver: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Flag rows whose amount is more than ``sigmas`` sample deviations from the category mean.

    The test is two-sided and strict; it is null when the amount, mean or
    deviation is null (one-value categories, rows with a null category).
    """
    stats = category_impact_stats(silver).where(F.col("risk_category").isNotNull())
    joined = attach_stats(silver, stats, ["risk_category"])
    flag = F.abs(F.col("financial_impact_eur") - F.col("cat_mean")) > F.lit(sigmas) * F.col("cat_std")
    return joined.select(
        "incident_id", "risk_category", "severity", "financial_impact_eur", "cat_mean", "cat_std", flag.alias("is_outlier_impact")
    )


def top_outliers(flagged: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` flagged incidents with the largest amounts (a top-k report), ties by incident_id."""
    return (
        flagged.where(F.col("is_outlier_impact"))
        .select("incident_id", "risk_category", "severity", "financial_impact_eur", "cat_mean")
        .orderBy(F.col("financial_impact_eur").desc(), F.col("incident_id").asc())
        .limit(k)
    )


def outlier_counts_by_category(flagged: DataFrame) -> DataFrame:
    """Incidents, flagged, unflaggable rows and the flagged share per category."""
    return (
        flagged.groupBy("risk_category")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(F.col("is_outlier_impact")).alias("flagged"),
            F.count_if(F.col("is_outlier_impact").isNull()).alias("unflaggable"),
        )
        .withColumn("flagged_share", (F.col("flagged") / F.col("incidents")).cast("double"))
        .orderBy(F.col("risk_category").asc_nulls_last())
    )
