"""Dashboard measures: headline KPIs, slicers, a calendar and month-on-month change.

The measures share one aggregate pass.  Slicers are plain filters applied
before the measures, except the month slicer of the month-on-month change,
which is applied after it so the prior month stays visible.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions.money import exact_sum_or_zero
from riskledger.operators.enrich import month_label, quarter_label
from riskledger.vocab import CLOSED, HIGH_SEVERITIES, SEVERITIES


def kpi_columns():
    """The five headline measures as aggregate expressions."""
    closed_days = F.when(F.col("status") == CLOSED, F.col("resolution_days"))
    return [
        F.count(F.lit(1)).alias("total_incidents"),
        exact_sum_or_zero("financial_impact_eur").alias("total_impact_eur"),
        F.count_if(F.col("severity").isin(*HIGH_SEVERITIES)).alias("high_critical_incidents"),
        F.try_divide(F.count_if(F.col("control_failure")), F.count(F.lit(1))).cast("double").alias("control_failure_rate"),
        F.avg(closed_days).alias("avg_resolution_days"),
    ]


def slice_incidents(fact: DataFrame, regions=None, statuses=None, months=None) -> DataFrame:
    """Dashboard slicers: exact matches on region and status, and an inclusive (first, last) month range."""
    cond = F.lit(True)
    if regions is not None:
        cond = cond & F.col("region").isin(*regions)
    if statuses is not None:
        cond = cond & F.col("status").isin(*statuses)
    if months is not None:
        first, last = months
        cond = cond & (F.col("month") >= first) & (F.col("month") <= last)
    return fact.where(cond)


def kpis(fact: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The five measures per group of ``by`` (all rows at once when empty)."""
    if by:
        return fact.groupBy(*by).agg(*kpi_columns()).orderBy(*[F.col(c).asc_nulls_last() for c in by])
    return fact.agg(*kpi_columns())


def dashboard_kpis_by_month(fact: DataFrame) -> DataFrame:
    return kpis(fact, ["month"])


def kpi_grand_totals(fact: DataFrame) -> DataFrame:
    return kpis(fact)


def sliced_unit_kpis(fact: DataFrame, regions=("AT", "CZ", "HU"), statuses=("Open", "Closed"), months=("2025-01", "2025-12")) -> DataFrame:
    """Measures per business unit under region, status and month slicers."""
    return kpis(slice_incidents(fact, regions, statuses, months), ["business_unit"])


def category_severity_matrix(fact: DataFrame, severities=SEVERITIES) -> DataFrame:
    """Per category, count and total impact of each severity, one column pair per severity.

    Written as conditional aggregates rather than ``pivot`` so the levels are
    fixed and no extra pass is needed to find them.
    """
    aggs = []
    for s in severities:
        hit = F.col("severity") == s
        aggs.append(F.count_if(hit).alias(f"{s.lower()}_count"))
        aggs.append(exact_sum_or_zero(F.when(hit, F.col("financial_impact_eur"))).alias(f"{s.lower()}_impact"))
    return fact.groupBy("risk_category").agg(*aggs).orderBy(F.col("risk_category").asc_nulls_last())


def month_calendar(fact: DataFrame) -> DataFrame:
    """Every calendar month from the earliest to the latest incident month, as (month, month_start)."""
    bounds = fact.where(F.col("date_occurred").isNotNull()).agg(
        F.trunc(F.min("date_occurred"), "month").alias("lo"), F.trunc(F.max("date_occurred"), "month").alias("hi")
    )
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month_start"))
    return months.select(month_label("month_start").alias("month"), "month_start")


def monthly_incident_change(fact: DataFrame, calendar_from: DataFrame | None = None) -> DataFrame:
    """Incidents per calendar month, the previous month's count and the change in percent.

    Empty months count 0, so ``lag`` never skips a gap; the change is null
    when the previous count is null or 0.  ``calendar_from`` gives the rows
    whose months span the calendar (default: ``fact`` itself).  The window
    runs over one row per month.
    """
    calendar = month_calendar(calendar_from if calendar_from is not None else fact)
    counts = fact.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    monthly = calendar.join(counts, "month", "left").select("month", F.coalesce("n", F.lit(0)).cast("long").alias("incident_count"))
    prev = F.lag("incident_count", 1).over(Window.orderBy("month"))
    change = F.when(F.col("previous_count").isNull() | (F.col("previous_count") == 0), F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * (F.col("incident_count") - F.col("previous_count")) / F.col("previous_count")
    )
    return monthly.withColumn("previous_count", prev).withColumn("mom_change_pct", change).orderBy("month")


def sliced_mom_change(fact: DataFrame, regions=("AT",), statuses=("Open", "In Progress"), months=("2025-01", "2025-06")) -> DataFrame:
    """Month-on-month change under region and status slicers, with the month slicer applied afterwards."""
    sliced = slice_incidents(fact, regions, statuses)
    change = monthly_incident_change(sliced, calendar_from=fact)
    return change.where((F.col("month") >= months[0]) & (F.col("month") <= months[1])).orderBy("month")


def calendar_dimension(fact: DataFrame) -> DataFrame:
    """Daily calendar over whole months of the occurrence range, with labels and incidents per day."""
    bounds = fact.where(F.col("date_occurred").isNotNull()).agg(
        F.trunc(F.min("date_occurred"), "month").alias("lo"), F.last_day(F.max("date_occurred")).alias("hi")
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    per_day = fact.groupBy(F.col("date_occurred").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    return (
        days.join(per_day, "date", "left")
        .select(
            "date",
            month_label("date").alias("month"),
            quarter_label("date").alias("quarter"),
            F.year("date").alias("year"),
            F.coalesce("n", F.lit(0)).cast("long").alias("incidents"),
        )
        .orderBy("date")
    )
