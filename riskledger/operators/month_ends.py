"""The register as it stood at each month end.

An incident's last row of each export month holds from that month until the
month of its next one.  Such a period adds its figures to the total where it
starts and takes them back where it ends, so totals at all month ends are
running sums over a few changes per group.  No table of incidents times months
is made, and later exports cannot change earlier month ends.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions.money import as_decimal
from riskledger.functions.text import utc_date
from riskledger.operators.cleaning import last_per_key, standardize_export_rows
from riskledger.operators.enrich import month_label
from riskledger.operators.reports import is_high_or_critical
from riskledger.vocab import CLOSED


def holding_periods(raw: DataFrame) -> DataFrame:
    """Standardised rows that held at some month end, with ``since`` and ``until``.

    Both are first days of months; ``until`` is the month of the incident's
    next holding row, or null.  ``is_first`` marks the incident's first period.
    Copies within a month are cut before the shuffle, so an incident with very
    many rows costs one row a month.
    """
    rows = standardize_export_rows(raw, carry=("exported_at",)).withColumn("since", F.trunc(utc_date("exported_at"), "month"))
    rows = rows.withColumn("_key", F.struct("incident_id", "since"))
    last = last_per_key(rows, "_key", ["exported_at", "_seq"]).drop("_key")
    by_month = Window.partitionBy("incident_id").orderBy("since")
    return last.withColumns({"until": F.lead("since").over(by_month), "is_first": F.row_number().over(by_month) == 1})


def _changes(periods: DataFrame, groups: list[str], figures: dict[str, Column]) -> DataFrame:
    """What each group's figures gain (or lose) in each month: (groups, change_month, figures)."""
    held = periods.select(*groups, "since", "until", *[figure.alias(name) for name, figure in figures.items()])

    def side(month: str, sign: int) -> Column:
        return F.struct(F.col(month).alias("change_month"), *[(F.col(name) * sign).alias(name) for name in figures])

    both = held.select(*groups, F.explode(F.array(side("since", 1), side("until", -1))).alias("_c")).where("_c.change_month IS NOT NULL")
    return both.groupBy(*groups, F.col("_c.change_month").alias("change_month")).agg(*[F.sum(f"_c.{name}").alias(name) for name in figures])


def month_end_backlog(raw: DataFrame) -> DataFrame:
    """Known and open incidents per month end and business unit, with the open ones' worth.

    Month ends run from the first export month to the last without gaps;
    units without a known incident are absent, a null unit is a group.
    """
    is_open = F.col("status").isNotNull() & (F.col("status") != CLOSED)
    figures = {
        "known_incidents": F.lit(1),
        "open_incidents": is_open.cast("int"),
        "open_high_critical": F.coalesce(is_open & is_high_or_critical(), F.lit(False)).cast("int"),
        "open_impact_eur": F.coalesce(F.when(is_open, as_decimal("financial_impact_eur")), F.lit(0).cast("decimal(38,6)")),
    }
    changes = _changes(holding_periods(raw), ["business_unit"], figures)
    last_month = raw.agg(F.trunc(utc_date(F.max("exported_at")), "month")).first()[0]
    in_order = Window.partitionBy("business_unit").orderBy("change_month")
    totals = changes.select(
        "business_unit",
        "change_month",
        F.coalesce(F.add_months(F.lead("change_month").over(in_order), -1), F.lit(last_month)).alias("_last"),
        *[F.sum(name).over(in_order).alias(name) for name in figures],
    )
    months = F.explode(F.sequence("change_month", "_last", F.expr("INTERVAL 1 MONTH"))).alias("_month")
    return (
        totals.where("known_incidents > 0")
        .select("business_unit", months, *figures)
        .select(
            F.last_day("_month").alias("month_end"),
            "business_unit",
            *[F.col(name).cast("long").alias(name) for name in list(figures)[:3]],
            F.col("open_impact_eur").cast("double").alias("open_impact_eur"),
        )
        .orderBy("month_end", "business_unit")
    )


def restated_monthly_figures(raw: DataFrame) -> DataFrame:
    """Where incident counts or amounts of past months differ from the month end before, and by how much.

    Figures are per month of occurrence and risk category, over amounts
    rounded to cents.  ``late_incidents`` counts those that no earlier month
    end knew at all.
    """
    periods = holding_periods(raw).withColumn("month", month_label("date_occurred")).where("month IS NOT NULL AND risk_category IS NOT NULL")
    cents = F.coalesce(F.rint(F.col("financial_impact_eur") * 100).try_cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    groups = ["month", "risk_category"]
    changes = _changes(periods, groups, {"incident_count": F.lit(1), "cents": cents})
    late = periods.where("is_first").groupBy(*groups, F.col("since").alias("change_month")).agg(F.count("*").alias("late_incidents"))
    in_order = Window.partitionBy(*groups).orderBy("change_month")
    totals = changes.withColumns({"_count": F.sum("incident_count").over(in_order), "_cents": F.sum("cents").over(in_order)})
    first_month = raw.agg(F.trunc(utc_date(F.min("exported_at")), "month")).first()[0]
    restated = totals.where((F.col("incident_count") != 0) | (F.col("cents") != 0)).where((F.col("change_month") > F.lit(first_month)) & (F.col("month") < month_label("change_month")))
    return (
        restated.join(late, [*groups, "change_month"], "left")
        .select(
            F.last_day("change_month").alias("month_end"),
            *groups,
            (F.col("_count") - F.col("incident_count")).cast("long").alias("previous_count"),
            F.col("_count").cast("long").alias("incident_count"),
            ((F.col("_cents") - F.col("cents")).cast("double") / 100).alias("previous_impact_eur"),
            (F.col("_cents").cast("double") / 100).alias("impact_eur"),
            F.coalesce("late_incidents", F.lit(0)).cast("long").alias("late_incidents"),
        )
        .orderBy("month_end", *groups)
    )
