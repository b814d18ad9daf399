"""Column functions that clean and normalise text values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskledger.vocab import BASEL_CATEGORIES, MISSING_TOKENS

# Unicode white space as Python's str.strip() sees it: tab to carriage return,
# the information separators U+001C..U+001F, space, U+0085, U+00A0, U+1680,
# U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c) -> Column:
    """Null for null, empty text or an exact missing-value token."""
    c = col_(c)
    return F.when(c.isNull() | (c == "") | c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def trim_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space, tabs and newlines included."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def canonical_category(c, vocabulary=BASEL_CATEGORIES) -> Column:
    """Map a category to its canonical spelling ignoring case; other values stay."""
    c = col_(c)
    lookup = F.create_map(*[x for v in vocabulary for x in (F.lit(v.lower()), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, F.lower(c)), c)


def title_case(c) -> Column:
    """Title-case every run of letters: first upper-case, rest lower-case.

    'IT Operations' gives 'It Operations' and 'back-office' 'Back-Office',
    unlike ``initcap``, which only splits on spaces.
    """
    c = col_(c)
    runs = F.regexp_extract_all(c, F.lit(r"(?U)(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    # Letters and single spaces only (the usual case): initcap gives the same result.
    simple = c.rlike(r"^\p{L}+( \p{L}+)*$")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(simple, F.initcap(c)).otherwise(F.array_join(cased, ""))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int"))
