"""Strict reply parsing compared with Python's json module on crafted and recorded replies.

The replies below are made up for the tests.
"""

import json
import math
import re

import pytest

from riskledger.operators.model_replies import REPLY_FIELDS, classify_reports_with_model, parse_model_replies

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _no_dup(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _no_constant(name):
    raise ValueError(name)


def python_parse(reply):
    """The parse rules written directly in Python."""
    if reply is None:
        return None
    m = re.search(r"\{.*\}", reply, re.DOTALL)
    text = m.group(0) if m else reply
    try:
        data = json.loads(text, object_pairs_hook=_no_dup, parse_constant=_no_constant)
    except ValueError:
        return None
    if not isinstance(data, dict):
        return None
    impact = data.get("estimated_financial_impact_eur", 0)
    if isinstance(impact, bool):
        impact = float(impact)
    elif isinstance(impact, (int, float)):
        impact = float(impact)
    elif impact is None or impact == "" or impact == [] or impact == {}:
        impact = 0.0
    elif isinstance(impact, str) and DECIMAL.match(impact.strip()):
        impact = float(impact.strip())
    else:
        return None

    def text_of(key, default):
        if key not in data:
            return default
        v = data[key]
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)

    entities = data.get("key_entities", [])
    return {
        "risk_category": text_of("risk_category", "Unknown"),
        "severity": text_of("severity", "Unknown"),
        "estimated_financial_impact_eur": impact,
        "recommended_action": text_of("recommended_action", ""),
        "key_entities": entities if entities is None or isinstance(entities, list) else "?",
        "rationale": text_of("rationale", ""),
    }


CRAFTED = [
    '{"risk_category": "Internal Fraud", "severity": "High", "estimated_financial_impact_eur": 5000, "recommended_action": "Act.", "key_entities": ["HR"], "rationale": "r"}',
    'Sure! Here it is:\n```json\n{"risk_category": "External Fraud", "severity": "Low"}\n```\nHope that helps.',
    "{}",
    '{"a": 1} {"b": 2}',
    "{'risk_category': 'Internal Fraud'}",
    '{"risk_category": "Internal Fraud", "severity": "Hi',
    "[1]",
    "I cannot classify this report.",
    '{"risk_category": "A", "risk_category": "B"}',
    '{"estimated_financial_impact_eur": NaN}',
    '{"estimated_financial_impact_eur": "1200.50"}',
    '{"estimated_financial_impact_eur": " 7 "}',
    '{"estimated_financial_impact_eur": "about 5k"}',
    '{"estimated_financial_impact_eur": null}',
    '{"estimated_financial_impact_eur": ""}',
    '{"estimated_financial_impact_eur": 1.5e3}',
    '{"risk_category": null, "key_entities": null, "rationale": null}',
    '{"a": 1}], [{"b": 2}',
    '{"a": 1}}, "x": {"b": 2}',
    None,
    "",
]


def _compare(rows, replies_by_key):
    for r in rows:
        expected = python_parse(replies_by_key[(r.report_id, r.attempt)])
        if expected is None:
            assert r.ok is False, r
            assert all(getattr(r, f) is None for f in REPLY_FIELDS)
            continue
        assert r.ok is True, r
        for f in REPLY_FIELDS:
            got, want = getattr(r, f), expected[f]
            if f == "estimated_financial_impact_eur":
                assert math.isclose(got, want, rel_tol=1e-12), (r, f)
            else:
                assert got == want, (r, f, got, want)


def test_crafted_replies(spark):
    rows = [(i, 1, "vendor_a", 10, t, None) for i, t in enumerate(CRAFTED)]
    df = spark.createDataFrame(rows, "report_id long, attempt int, provider string, latency_ms long, reply_text string, error string")
    parsed = parse_model_replies(df).collect()
    _compare(parsed, {(i, 1): t for i, t in enumerate(CRAFTED)})
    by_id = {r.report_id: r for r in parsed}
    assert by_id[1].ok and by_id[1].risk_category == "External Fraud" and by_id[1].rationale == ""
    assert by_id[2].ok and by_id[2].risk_category == "Unknown" and by_id[2].key_entities == []
    assert not by_id[17].ok and not by_id[18].ok


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recorded_replies_match_python(spark, data_root, folder):
    replies = spark.read.parquet(f"{data_root}/{folder}/model_replies.parquet")
    texts = {(r.report_id, r.attempt): r.reply_text for r in replies.collect()}
    parsed = parse_model_replies(replies).collect()
    assert len(parsed) == len(texts)
    _compare(parsed, texts)


def test_fallback_is_per_report(spark):
    reports = spark.createDataFrame(
        [(1, "Phishing wave."), (2, "Quiet day."), (3, "Server crash."), (4, "No reply for this one.")],
        "report_id long, incident_text string",
    )
    replies = spark.createDataFrame(
        [
            (1, 1, "vendor_a", 5, None, "timeout"),
            (1, 2, "vendor_a", 5, '{"risk_category": "Internal Fraud", "severity": "Critical"}', None),
            (2, 1, "vendor_b", 5, "not json", None),
            (3, 1, "vendor_a", 5, '{"risk_category": "Made Up", "estimated_financial_impact_eur": "12"}', None),
            (3, 1, "vendor_a", 5, '{"risk_category": "Made Up", "estimated_financial_impact_eur": "12"}', None),
        ],
        "report_id long, attempt int, provider string, latency_ms long, reply_text string, error string",
    )
    out = {r.report_id: r for r in classify_reports_with_model(reports, replies).collect()}
    assert len(out) == 4
    assert (out[1].mode, out[1].risk_category, out[1].severity, out[1].estimated_financial_impact_eur) == ("live", "Internal Fraud", "Critical", 0.0)
    assert (out[2].mode, out[2].risk_category) == ("mock", "Execution, Delivery & Process Management")
    assert (out[3].mode, out[3].risk_category, out[3].estimated_financial_impact_eur) == ("live", "Made Up", 12.0)
    assert (out[4].mode, out[4].risk_category, out[4].severity) == ("mock", "Execution, Delivery & Process Management", "Low")
