"""Exact money aggregates.

Amounts are summed as decimals, so totals do not depend on the order in
which partitions are combined, and averages are rounded half away from zero
on their exact decimal value rather than on a binary approximation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskledger.functions.text import col_

_DECIMAL = "decimal(38,6)"


def as_decimal(c) -> Column:
    return col_(c).try_cast(_DECIMAL)


def exact_sum(c) -> Column:
    """Sum of non-null values as a double, null when there are none."""
    return F.sum(as_decimal(c)).cast("double")


def exact_sum_or_zero(c) -> Column:
    """Sum of non-null values as a double, 0 when there are none."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def rounded_sum(c, places: int) -> Column:
    """Sum rounded to ``places`` decimals, halves away from zero; null when there are no values."""
    return F.round(F.sum(as_decimal(c)), places).cast("double")


def rounded_avg(c, places: int) -> Column:
    """Mean rounded to ``places`` decimals, halves away from zero; null when there are no values."""
    return F.round(F.avg(as_decimal(c)), places).cast("double")


def half_up(value: Column, places: int) -> Column:
    """Round an exact-valued expression half away from zero via decimals."""
    return F.round(value.try_cast(_DECIMAL), places).cast("double")
