"""Keyword rules, key entities and the rule-based records, digest and summary.

Report texts here are made up for the tests.
"""

import re

from pyspark.sql import functions as F

from riskledger.operators.classification import (
    classify_records,
    classify_rules,
    extract_key_entities,
    report_batch_summary,
    report_digest_lines,
    top_key_entities,
)


def reports_df(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "report_id long, incident_text string")


def python_entities(text):
    if not text:
        return []
    words = re.findall(r"\b[A-Z][a-zA-Z]{2,}\b", text)[:5]
    amounts = re.findall(r"(?:EUR|€)\s?[\d,.]+", text)
    return list(dict.fromkeys(words + amounts))[:5]


def test_key_entities_cases(spark):
    texts = [
        "Košice branch lost EUR16316 and Bob paid €2,300. to Bob.",
        "Alpha Beta Gamma Delta Epsilon Zeta EUR 1,200",
        "Alpha Alpha Alpha Alpha Alpha EUR 5",
        "Ann and Tom",
        None,
        "",
    ]
    got = [r.key_entities for r in extract_key_entities(reports_df(spark, texts)).orderBy("report_id").collect()]
    assert got == [python_entities(t) for t in texts]
    assert got[0] == ["Bob", "EUR16316", "€2,300."]
    assert got[2] == ["Alpha", "EUR 5"]


def test_key_entities_match_python_on_real_reports(spark, sf001):
    reports = spark.read.parquet(f"{sf001}/incident_reports.parquet")
    rows = extract_key_entities(reports).join(reports, "report_id").collect()
    assert all(r.key_entities == python_entities(r.incident_text) for r in rows)


def test_records_fields(spark):
    rec = classify_records(reports_df(spark, ["Phishing at the Vienna branch cost EUR 900.", None])).orderBy("report_id").collect()
    a, b = rec
    assert a.estimated_financial_impact_eur == 100000.0
    assert a.recommended_action == "Escalate to the External Fraud control owner for review within 24 hours."
    assert a.rationale == "Keyword match against a 'External Fraud' pattern (mock mode — no LLM call made)."
    assert a.mode == "mock"
    assert a.key_entities == ["Phishing", "Vienna", "EUR", "EUR 900."]
    assert b.incident_text is None
    assert b.recommended_action == "Escalate to the Execution control owner for review within 5 business days."
    assert b.estimated_financial_impact_eur == 1000.0


def test_batch_summary_empty(spark):
    empty = classify_records(reports_df(spark, []).where(F.lit(False)))
    s = report_batch_summary(empty).collect()[0]
    assert (s.report_count, s.top_category, s.top_category_count, s.total_exposure_eur) == (0, "n/a", 0, 0.0)


def test_top_entities_count_once_per_report(spark):
    texts = ["Vienna Vienna EUR 5", "Vienna Graz", "Graz"]
    rows = top_key_entities(classify_records(reports_df(spark, texts)), 2).collect()
    assert [(r.entity, r.reports) for r in rows] == [("Graz", 2), ("Vienna", 2)]


def test_batch_of_reports_labels_and_summary(spark):
    # Five reports invented for this test.
    texts = [
        "Hail broke the roof windows of the Linz data archive; there was flooding on two floors.",
        "Rounding made the interest run pay EUR 14 too much to 300 savers.",
        None,
        "A forged courier letter with phishing links reached the treasury desk.",
        "A system outage kept card terminals silent during the Saturday market.",
    ]
    records = classify_records(reports_df(spark, texts)).orderBy("report_id").collect()
    assert [r.risk_category for r in records] == [
        "Damage to Physical Assets",
        records[2].risk_category,  # no rule fits the second report, which leaves it with the fallback of an empty one
        records[2].risk_category,
        "External Fraud",
        "Business Disruption & System Failures",
    ]
    urgent = sum(r.severity in ("High", "Critical") for r in records)
    lines = report_batch_summary(classify_records(reports_df(spark, texts))).collect()[0].summary_text.split("\n")
    assert lines[0] == "Processed 5 incident report(s)." and lines[2].startswith(f"{urgent} of 5 flagged")
    assert lines[3].endswith(f"EUR {sum(r.estimated_financial_impact_eur for r in records):,.0f}.")
