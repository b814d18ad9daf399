"""Column functions: missing tokens, trimming, casing, strict parsing."""

import datetime as dt

from pyspark.sql import functions as F

from riskledger.functions.parsing import control_flag, decimal_number, iso_date, lenient_date
from riskledger.functions.text import canonical_category, null_if_missing, title_case, trim_unicode, utc_date


def one_col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_missing_tokens(spark):
    values = [None, "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", " NA", "na", "x"]
    assert one_col(spark, values, null_if_missing) == [None] * 10 + [" NA", "na", "x"]


def test_trim_unicode_removes_tabs_newlines_and_nbsp(spark):
    values = ["  a  ", "\tb\n", " c ", "d e", "\x1fz\x1c", "   "]
    assert one_col(spark, values, trim_unicode) == ["a", "b", "c", "d e", "z", ""]


def test_canonical_category_ignores_case_and_keeps_unknown(spark):
    values = ["EXTERNAL FRAUD", "clients, products & business practices", "Other", None]
    assert one_col(spark, values, canonical_category) == [
        "External Fraud",
        "Clients, Products & Business Practices",
        "Other",
        None,
    ]


def test_title_case_per_letter_run(spark):
    values = ["IT Operations", "HR", "back-office", "retail banking", "o'neil 2nd", "ŽIVOT", None, ""]
    assert one_col(spark, values, title_case) == ["It Operations", "Hr", "Back-Office", "Retail Banking", "O'Neil 2Nd", "Život", None, ""]


def test_lenient_date(spark):
    values = ["2024-01-05", "2024-1-5", "2025-02-30", "31/02/2025", "14.03.2025", "2024-13-01", " 2024-01-01", "12024-01-01", None]
    assert one_col(spark, values, lenient_date) == [dt.date(2024, 1, 5), dt.date(2024, 1, 5)] + [None] * 7


def test_iso_date_requires_two_digit_month_and_day(spark):
    values = ["2025-03-07", "2025-3-7", "2025-02-30", "07/03/2025", ""]
    assert one_col(spark, values, iso_date) == [dt.date(2025, 3, 7), None, None, None, None]


def test_decimal_number(spark):
    values = ["123.45", " 7.5 ", "-5", "+2", "1e3", ".5", "5.", "17.0", "1,240.00", "12d", "EUR 500", "NaN", "Infinity", "", None]
    assert one_col(spark, values, decimal_number) == [123.45, 7.5, -5.0, 2.0, 1000.0, 0.5, 5.0, 17.0] + [None] * 7


def test_control_flag(spark):
    values = ["True", "TRUE", "true", "1", "yes", " true", "False", "0", None]
    assert one_col(spark, values, control_flag) == [True, True, True, True, False, False, False, False, False]


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 31, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(utc_date("ts").alias("d")).collect()[0].d == dt.date(2025, 1, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
