"""Derived incident fields: scores, lags, periods, age and aging bucket."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.functions.text import col_
from riskledger.vocab import AGING_BUCKETS, CLOSED, SEVERITY_SCORES

DERIVED_COLUMNS = ["severity_score", "reporting_lag_days", "month", "quarter", "age_days", "aging_bucket"]


def severity_score(severity, default=None) -> Column:
    """Case-sensitive score 1-4 of a severity label; ``default`` for anything else."""
    s = col_(severity)
    expr = None
    for label, score in SEVERITY_SCORES.items():
        expr = F.when(s == label, F.lit(score)) if expr is None else expr.when(s == label, F.lit(score))
    return expr.otherwise(F.lit(default).cast("int")).cast("int")


def month_label(d) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(col_(d), "yyyy-MM")


def quarter_label(d) -> Column:
    """'yyyyQn' of a date, such as '2025Q1'."""
    return F.date_format(col_(d), "yyyy'Q'q")


def age_days(status, resolution_days, occurred, as_of) -> Column:
    """Resolution days when closed, else days from occurrence to ``as_of``."""
    open_age = F.datediff(F.lit(as_of).cast("date"), col_(occurred)).cast("double")
    return F.when(col_(status) == CLOSED, col_(resolution_days)).otherwise(open_age)


def aging_bucket(age) -> Column:
    """Right-closed age bins over ``coalesce(age, 0)``; ages outside every bin give null."""
    a = F.coalesce(col_(age), F.lit(0.0))
    expr = None
    for label, low, high in AGING_BUCKETS:
        hit = (a > low) & (a <= high)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr


def derive_incident_fields(df: DataFrame, as_of: str) -> DataFrame:
    """Add severity_score, reporting_lag_days, month, quarter, age_days and aging_bucket.

    ``as_of`` (a 'yyyy-MM-dd' date) fixes the clock for the age of open incidents.
    """
    return (
        df.withColumn("severity_score", severity_score("severity"))
        .withColumn("reporting_lag_days", F.datediff("date_reported", "date_occurred").cast("int"))
        .withColumn("month", month_label("date_occurred"))
        .withColumn("quarter", quarter_label("date_occurred"))
        .withColumn("age_days", age_days("status", "resolution_days", "date_occurred", as_of))
        .withColumn("aging_bucket", aging_bucket("age_days"))
    )
