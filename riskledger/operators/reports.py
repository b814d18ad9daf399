"""Reports over the cleaned fact table.

Each report is a grouped aggregate that Spark runs as a map-side partial
aggregate plus a final aggregate, so the shuffle carries one row per group
and input partition whatever the skew of the grouping keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.functions.money import exact_sum, exact_sum_or_zero, rounded_avg, rounded_sum
from riskledger.vocab import CLOSED, HIGH_SEVERITIES



def is_high_or_critical():
    """Severity exactly 'High' or 'Critical'."""
    return F.col("severity").isin(*HIGH_SEVERITIES)


def is_closed():
    """Status exactly 'Closed'; a null status is neither closed nor not closed."""
    return F.col("status") == CLOSED


def is_open_with_control_failure():
    """A failed control on an incident whose status is known and not exactly 'Closed'."""
    return F.col("control_failure") & F.col("status").isNotNull() & (F.col("status") != CLOSED)


def filter_incidents(fact: DataFrame, predicate) -> DataFrame:
    """Keep fact rows matching one of the shared predicates above (or any boolean Column)."""
    return fact.where(predicate() if callable(predicate) else predicate)


def gold_monthly_summary(fact: DataFrame) -> DataFrame:
    """Incidents, total impact, mean severity score and control failures per month and category, unrounded."""
    return (
        fact.where(F.col("month").isNotNull() & F.col("risk_category").isNotNull())
        .groupBy("month", "risk_category")
        .agg(
            F.count("incident_id").alias("incident_count"),
            exact_sum_or_zero("financial_impact_eur").alias("total_financial_impact_eur"),
            F.avg("severity_score").alias("avg_severity_score"),
            F.count_if(F.col("control_failure")).alias("control_failure_count"),
        )
        .orderBy("month", "risk_category")
    )


def impact_by_category(fact: DataFrame) -> DataFrame:
    """Count, total and mean impact (2 places, halves away from zero) per category, largest total first."""
    return (
        fact.groupBy("risk_category")
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            rounded_sum("financial_impact_eur", 2).alias("total_impact_eur"),
            rounded_avg("financial_impact_eur", 2).alias("avg_impact_eur"),
        )
        .orderBy(F.col("total_impact_eur").desc_nulls_last(), F.col("risk_category").asc_nulls_last())
    )


def high_severity_trend(fact: DataFrame) -> DataFrame:
    """Monthly count of High and Critical incidents; months without any are absent."""
    return (
        fact.where(is_high_or_critical())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("high_severity_incidents"))
        .orderBy("month")
    )


def unit_severity_counts(fact: DataFrame) -> DataFrame:
    """Incident counts per business unit and severity, ordered by plain text order."""
    return (
        fact.groupBy("business_unit", "severity")
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy(F.col("business_unit").asc_nulls_first(), F.col("severity").asc_nulls_first())
    )


def aging_watchlist(fact: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` oldest incidents that are not closed and have a failed control (a top-k report)."""
    return (
        filter_incidents(fact, is_open_with_control_failure)
        .select("incident_id", "region", "business_unit", "risk_category", "severity", "status", "age_days", "control_failure")
        .orderBy(F.col("age_days").desc_nulls_last(), F.col("incident_id").asc())
        .limit(k)
    )


def resolution_by_category(fact: DataFrame) -> DataFrame:
    """Mean resolution days of closed incidents (1 place) per category, slowest first, with the closed count."""
    return (
        fact.where(is_closed())
        .groupBy("risk_category")
        .agg(
            rounded_avg("resolution_days", 1).alias("avg_resolution_days"),
            F.count(F.lit(1)).alias("closed_incidents"),
        )
        .orderBy(F.col("avg_resolution_days").desc_nulls_last(), F.col("risk_category").asc_nulls_last())
    )


def category_counts(fact: DataFrame) -> DataFrame:
    """Frequency of each non-null category, most frequent first."""
    return (
        fact.where(F.col("risk_category").isNotNull())
        .groupBy("risk_category")
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy(F.col("incident_count").desc(), F.col("risk_category").asc())
    )


def aging_bucket_counts(fact: DataFrame) -> DataFrame:
    """Incidents per aging bucket, split into closed and not closed, with their total impact."""
    return (
        fact.groupBy("aging_bucket")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(is_closed()).alias("closed"),
            F.count_if(F.col("status").isNotNull() & (F.col("status") != CLOSED)).alias("not_closed"),
            exact_sum("financial_impact_eur").alias("total_impact_eur"),
        )
        .orderBy(F.col("aging_bucket").asc_nulls_last())
    )


def reporting_lag_by_unit(fact: DataFrame) -> DataFrame:
    """Mean and maximum reporting lag, late (> 7 days) and back-dated reports per business unit."""
    lag = F.col("reporting_lag_days")
    return (
        fact.groupBy("business_unit")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.avg(lag).alias("avg_lag_days"),
            F.max(lag).alias("max_lag_days"),
            F.count_if(lag > 7).alias("late_reports"),
            F.count_if(lag < 0).alias("backdated_reports"),
        )
        .orderBy(F.col("business_unit").asc_nulls_last())
    )


def quarterly_impact_by_category(fact: DataFrame) -> DataFrame:
    """Quarterly incident count, total impact and High or Critical count per non-null category."""
    return (
        fact.where(F.col("risk_category").isNotNull())
        .groupBy("quarter", "risk_category")
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            exact_sum_or_zero("financial_impact_eur").alias("total_impact_eur"),
            F.count_if(is_high_or_critical()).alias("high_critical_count"),
        )
        .orderBy("quarter", "risk_category")
    )


def resolution_quantiles_approx(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of resolution days of closed incidents per category.

    ``percentile_approx`` returns observed values within rank error n/accuracy.
    """
    return (
        fact.where(is_closed() & F.col("resolution_days").isNotNull() & F.col("risk_category").isNotNull())
        .groupBy("risk_category")
        .agg(
            F.count(F.lit(1)).alias("n_closed"),
            F.percentile_approx("resolution_days", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("risk_category", "n_closed", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
        .orderBy("risk_category")
    )


def cleaning_audit(standardized: DataFrame) -> DataFrame:
    """Rows loaded, dropped for an unusable date, dropped as repeated incidents, and kept (one row).

    One grouped pass per incident (partially aggregated map-side, so a hot
    incident costs one row per partition) followed by a global aggregate.
    """
    dated = F.col("date_occurred").isNotNull()
    per_incident = standardized.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~dated).alias("undated"),
    )
    kept_rows = F.col("n") - F.col("undated")
    return per_incident.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.coalesce(F.sum("undated"), F.lit(0)).cast("long").alias("dropped_bad_date"),
        F.coalesce(F.sum(F.greatest(kept_rows - 1, F.lit(0))), F.lit(0)).cast("long").alias("dropped_duplicates"),
        F.count_if(kept_rows > 0).alias("rows_kept"),
    )
