"""Export history, quarantine and profile checks against direct pandas versions."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskledger import jobs
from riskledger.operators.quality import column_quality_profile, quarantine_invalid_rows
from riskledger.operators.synth import inject_export_defects
from riskledger.plans.curation import run_quarantine
from riskledger.operators.cleaning import standardize_export_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    df = jobs.raw_export(spark, path)
    return path, df, df.toPandas()


def test_quarantine_reasons_on_made_up_rows(spark, scratch):
    cols = "incident_id string, date_occurred string, date_reported string, business_unit string, region string, risk_category string, sub_category string, description string, severity string, financial_impact_eur string, status string, resolution_days string, reported_by_role string, control_failure string, _seq long, exported_at timestamp"
    rows = [
        ("NFR-1", "2025-01-02", "2025-01-03", "Treasury", "AT", "External Fraud", "x", "d", "High", "10.00", "Open", "", "r", "True", 1, None),
        ("NFR-2", "NA", "bad", "Treasury", "AT", "other", "x", "d", "high", "12d", "closed", "1,0", "r", "True", 2, None),
        ("NFR-3", "31/02/2025", None, "Treasury", "AT", " internal fraud ", "x", "d", " Low ", "1e3", " Closed ", "7.0", "r", "1", 3, None),
        ("NFR-3", "31/02/2025", None, "Treasury", "AT", " internal fraud ", "x", "d", " Low ", "1e3", " Closed ", "7.0", "r", "1", 3, None),
    ]
    raw = spark.createDataFrame(rows, cols)
    got = {(r._seq, tuple(r.reasons)) for r in quarantine_invalid_rows(raw).collect()}
    assert got == {
        (2, ("date_occurred_missing", "date_reported_invalid", "amount_invalid", "resolution_days_invalid", "unknown_category", "unknown_severity", "unknown_status")),
        (3, ("date_occurred_invalid",)),
    }
    assert quarantine_invalid_rows(raw).count() == 3
    written = run_quarantine(raw, scratch)
    assert written["accepted"].count() == 1
    assert {r.reason: r.rows for r in written["counts"].collect()}["date_occurred_invalid"] == 2


def test_column_profile_against_pandas(raw):
    _, df, pdf = raw
    tokens = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}
    prof = {r.column_name: r for r in column_quality_profile(df).collect()}
    assert len(prof) == 14
    for c in ["incident_id", "region", "description", "financial_impact_eur", "date_occurred"]:
        s = pdf[c]
        missing = s.isna() | s.isin(tokens)
        assert prof[c].rows == len(s)
        assert prof[c].missing == missing.sum()
        assert prof[c].distinct_values == s[~missing].nunique()
    region = pdf["region"][~(pdf["region"].isna() | pdf["region"].isin(tokens))]
    assert prof["region"].changed == (region.str.strip() != region).sum()


def test_synthetic_export_defects(spark, sf001):
    records = jobs.records(spark, sf001)
    messy = inject_export_defects(records, seed=11, replicas=2).cache()
    n = records.count()
    total = messy.count()
    assert 2 * n <= total <= 2 * n * 1.05
    assert messy.select("_seq").distinct().count() == messy.dropDuplicates().count()
    std = standardize_export_rows(messy)
    bad_dates = std.where(F.col("date_occurred").isNull()).count() / total
    assert 0.015 < bad_dates < 0.06
    cats = {r.risk_category for r in std.select("risk_category").distinct().collect()}
    assert cats <= {r.risk_category for r in records.select("risk_category").distinct().collect()}
    again = inject_export_defects(records.repartition(3), seed=11, replicas=2)
    assert messy.exceptAll(again).count() == 0


def test_synthetic_replicas_draw_status_and_amounts(spark, sf001):
    records = jobs.records(spark, sf001)
    messy = inject_export_defects(records, seed=3, replicas=3).where(F.col("incident_id").endswith("-2")).cache()
    shares = {r.status: r["count"] / messy.count() for r in messy.groupBy("status").count().collect()}
    given = {r.status: r["count"] / records.count() for r in records.groupBy("status").count().collect()}
    assert shares.keys() == given.keys() and all(abs(shares[s] - given[s]) < 0.03 for s in given)
    amounts = standardize_export_rows(messy).where(F.col("financial_impact_eur") > 0)
    assert amounts.count() > 0.8 * messy.count()
