"""Safe parsers from export text to typed values.

Every parser returns null for input it cannot read instead of raising, so the
jobs run unchanged under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskledger.functions.text import col_, trim_unicode

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Year-month-day with a four-digit year and one- or two-digit month and day.
LENIENT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Exactly yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def lenient_date(c) -> Column:
    """A real calendar date written yyyy-M-d (padded or not), else null."""
    c = col_(c)
    return F.when(c.rlike(LENIENT_DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def iso_date(c) -> Column:
    """A real calendar date written exactly yyyy-MM-dd, else null."""
    c = col_(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def decimal_number(c) -> Column:
    """Trimmed decimal text (sign, fraction and exponent allowed) as a double, else null.

    A guard pattern keeps out text that a plain cast would accept or mangle,
    such as 'NaN', 'Infinity' or '12d'.  A number too large for a double is null.
    """
    t = trim_unicode(col_(c))
    number = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def control_flag(c) -> Column:
    """True only for untrimmed 'true' in any case or '1'; null and anything else is false."""
    c = col_(c)
    return F.coalesce((F.lower(c) == "true") | (c == "1"), F.lit(False))
