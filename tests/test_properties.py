"""Property tests: Spark column functions against their plain-Python definitions on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskledger.functions.parsing import decimal_number, lenient_date
from riskledger.functions.text import title_case, trim_unicode

SPACES = " \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　"
ALPHABET = SPACES + "aZéŽß-'.,+e0123456789/"

texts = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


@SETTINGS
@given(values=texts)
def test_trim_matches_python_strip(spark, values):
    assert run(spark, values, trim_unicode) == [v.strip() for v in values]


def python_title(v):
    """Upper-case the first letter of every run of letters, lower-case the rest."""
    return "".join(run_.capitalize() if run_[0].isalpha() else run_ for run_ in re.findall(r"[^\W\d_]+|[\W\d_]+", v))


@SETTINGS
@given(values=st.lists(st.text(alphabet="aAbZéÉžŽ -'1/", max_size=12), min_size=1, max_size=40))
def test_title_case_matches_letter_runs(spark, values):
    assert run(spark, values, title_case) == [python_title(v) for v in values]


DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_decimal(v):
    t = v.strip()
    return float(t) if DECIMAL.fullmatch(t) else None


@SETTINGS
@given(values=st.lists(st.text(alphabet=" \t+-.eE0123456789,d", max_size=10), min_size=1, max_size=40))
def test_decimal_number_matches_python(spark, values):
    assert run(spark, values, decimal_number) == [python_decimal(v) for v in values]


def python_date(v):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", v):
        return None
    y, m, d = (int(x) for x in v.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


@SETTINGS
@given(
    values=st.lists(
        st.builds(lambda y, m, d, sep: f"{y}{sep}{m}{sep}{d}", st.sampled_from(["2024", "2025", "0999", "99"]),
                  st.sampled_from(["1", "01", "2", "02", "12", "13", "00"]), st.sampled_from(["1", "01", "28", "29", "30", "31", "32"]),
                  st.sampled_from(["-", "/", "."])),
        min_size=1,
        max_size=40,
    )
)
def test_lenient_date_matches_calendar(spark, values):
    assert run(spark, values, lenient_date) == [python_date(v) for v in values]


# Replies below are made up for the test: JSON-like texts around the six classification keys.
_KEYS = ["risk_category", "severity", "estimated_financial_impact_eur", "recommended_action", "key_entities", "rationale", "other"]
_SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-10**6, 10**6),
    st.text(alphabet="abc 12.,-eE€", max_size=8),
)
_VALUES = st.one_of(_SCALARS, st.lists(_SCALARS, max_size=3))
# Floats only where a number is read as a number: the text form of a float in
# a text field (0.0 or 0) is not part of the parse rules.
_IMPACTS = st.one_of(
    _VALUES,
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.dictionaries(st.sampled_from(["a", "b"]), _SCALARS, max_size=2),
)


@st.composite
def replies(draw):
    import json

    obj = draw(st.dictionaries(st.sampled_from([k for k in _KEYS if k != "key_entities"]), _VALUES, max_size=6))
    if draw(st.booleans()):
        obj["estimated_financial_impact_eur"] = draw(_IMPACTS)
    if draw(st.booleans()):
        # key_entities is a list of texts (or null); other shapes have no defined text form.
        obj["key_entities"] = draw(st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(alphabet="ab €1", max_size=5)), max_size=3)))
    body = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    shape = draw(st.sampled_from(["bare", "prose", "fence", "cut", "two", "single", "nan"]))
    if shape == "prose":
        return f"Here is the answer: {body} Thanks."
    if shape == "fence":
        return f"```json\n{body}\n```"
    if shape == "cut":
        return body[: max(1, len(body) // 2)]
    if shape == "two":
        return f"{body} {body}"
    if shape == "single":
        return body.replace('"', "'")
    if shape == "nan" and obj:
        return body[:-1] + ', "x": NaN}'
    return body


@SETTINGS
@given(texts=st.lists(replies(), min_size=1, max_size=30))
def test_reply_parsing_matches_python_json(spark, texts):
    from riskledger.operators.model_replies import parse_model_replies
    from test_replies import _compare

    rows = [(i, 1, "vendor_a", 1, t, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "report_id long, attempt int, provider string, latency_ms long, reply_text string, error string")
    _compare(parse_model_replies(df).collect(), {(i, 1): t for i, t in enumerate(texts)})
