"""Layered flow checked against brute-force pandas recomputation."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from riskledger import jobs
from riskledger.operators.outliers import flag_impact_outliers, outlier_counts_by_category, top_outliers
from riskledger.plans import medallion


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def layered(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    bronze = jobs.records(spark, path)
    silver = medallion.silver_rows(bronze).cache()
    return path, bronze, silver, bronze.toPandas(), silver.toPandas()


def _rank_ok(values, fill, tol=0.01):
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    target = math.ceil(n / 2)
    positions = np.nonzero(v == fill)[0] + 1
    return len(positions) > 0 and np.min(np.abs(positions - target)) <= tol * n + 1e-9


def test_approximate_fill_is_an_observed_value_near_the_median(spark, layered):
    path, bronze, _, bronze_pd, _ = layered
    filled = jobs.impute_impact_approx(spark, path).toPandas()
    assert len(filled) == len(bronze_pd)
    known = bronze_pd.dropna(subset=["risk_category", "severity", "financial_impact_eur"])
    groups = {k: g["financial_impact_eur"].values for k, g in known.groupby(["risk_category", "severity"])}
    merged = filled.merge(bronze_pd[["_seq", "financial_impact_eur"]].drop_duplicates("_seq"), on="_seq", suffixes=("", "_raw"))
    assert (merged.loc[merged["financial_impact_eur_raw"].notna(), "financial_impact_eur"] == merged.loc[merged["financial_impact_eur_raw"].notna(), "financial_impact_eur_raw"]).all()
    assert (merged["imputed"] == (merged["financial_impact_eur_raw"].isna() & merged["financial_impact_eur"].notna())).all()
    fills = merged[merged["imputed"]].groupby(["risk_category", "severity"])["financial_impact_eur"].unique()
    for key, vals in fills.items():
        assert len(vals) == 1
        assert _rank_ok(groups[key], vals[0])
    unfilled = merged[merged["financial_impact_eur_raw"].isna() & ~merged["imputed"]]
    assert all(pd.isna(r.risk_category) or pd.isna(r.severity) or (r.risk_category, r.severity) not in groups for r in unfilled.itertuples())


def test_silver_rules(layered):
    _, _, _, bronze_pd, silver_pd = layered
    assert silver_pd["incident_id"].is_unique
    assert set(silver_pd["incident_id"]) == set(bronze_pd["incident_id"])
    first = bronze_pd.sort_values("_seq").drop_duplicates("incident_id").set_index("incident_id")
    s = silver_pd.set_index("incident_id").loc[first.index]
    assert (s["region"] == first["region"].str.strip(" ").str.upper()).all()
    for col in ["business_unit", "risk_category", "severity", "sub_category", "status"]:
        assert s[col].fillna("<null>").equals(first[col].fillna("<null>"))
    iso = first["date_occurred"].str.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}").fillna(False)
    parsed = pd.to_datetime(first["date_occurred"].where(iso), format="%Y-%m-%d", errors="coerce").dt.date
    assert [a if pd.notna(a) else None for a in s["date_occurred"]] == [b if pd.notna(b) else None for b in parsed]
    scores = first["severity"].map({"Low": 1, "Medium": 2, "High": 3}).fillna(4).astype(int)
    assert (s["severity_score"] == scores).all()
    known = first["financial_impact_eur"].notna()
    assert (s.loc[known, "financial_impact_eur"] == first.loc[known, "financial_impact_eur"]).all()


def _half_up(x, places):
    from decimal import ROUND_HALF_UP, Decimal

    return None if x is None or (isinstance(x, float) and math.isnan(x)) else float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def test_gold_tables_from_the_same_silver(layered):
    _, _, silver, _, silver_pd = layered
    gold = {(r.month, r.risk_category): r for r in medallion.gold_monthly_risk_summary(silver).collect()}
    groups = silver_pd.groupby(["month", "risk_category"], dropna=False)
    assert len(gold) == len(groups)
    for (m, c), g in groups:
        r = gold[(m if pd.notna(m) else None, c if pd.notna(c) else None)]
        amounts = g["financial_impact_eur"].dropna()
        total = None if amounts.empty else _half_up(sum(round(a * 100) for a in amounts) / 100, 2)
        assert r.incident_count == len(g)
        assert r.total_impact_eur == total
        assert r.avg_severity_score == _half_up(g["severity_score"].sum() / len(g), 2)

    units = medallion.gold_business_unit_summary(silver).collect()
    totals = [r.total_impact_eur for r in units]
    assert totals == sorted(totals, reverse=True)
    for r in units:
        g = silver_pd[silver_pd["business_unit"] == r.business_unit]
        assert r.incident_count == len(g)
        assert r.pct_high_or_critical == _half_up(100 * g["severity"].isin(["High", "Critical"]).sum() / len(g), 1)


def test_outlier_flags_from_the_same_silver(layered):
    _, _, silver, _, silver_pd = layered
    flagged = flag_impact_outliers(silver).toPandas().set_index("incident_id")
    assert len(flagged) == len(silver_pd)
    stats = silver_pd.dropna(subset=["risk_category"]).groupby("risk_category")["financial_impact_eur"].agg(["mean", "std", "count"])
    for row in silver_pd.itertuples():
        f = flagged.loc[row.incident_id]
        if pd.isna(row.risk_category) or row.risk_category not in stats.index:
            assert pd.isna(f["cat_mean"]) and pd.isna(f["is_outlier_impact"])
            continue
        mean, std = stats.loc[row.risk_category, "mean"], stats.loc[row.risk_category, "std"]
        assert math.isclose(f["cat_mean"], mean, rel_tol=1e-9)
        if pd.isna(std) or pd.isna(row.financial_impact_eur):
            assert pd.isna(f["is_outlier_impact"])
            continue
        distance, bound = abs(row.financial_impact_eur - mean), 2 * std
        if abs(distance - bound) > 1e-6 * bound:
            assert bool(f["is_outlier_impact"]) == (distance > bound)
    top = top_outliers(flag_impact_outliers(silver)).collect()
    assert len(top) <= 15
    assert [r.financial_impact_eur for r in top] == sorted((r.financial_impact_eur for r in top), reverse=True)
    counts = outlier_counts_by_category(flag_impact_outliers(silver)).collect()
    assert sum(r.incidents for r in counts) == len(silver_pd)


def test_layer_counts_and_audit_laws(spark, layered):
    path, _, _, bronze_pd, silver_pd = layered
    counts = {r.layer: r.row_count for r in jobs.layer_counts(spark, path).collect()}
    assert counts["bronze"] == len(bronze_pd)
    assert counts["silver"] == bronze_pd["incident_id"].nunique()
    audit = jobs.silver_audit(spark, path).collect()[0]
    assert audit.bronze_rows == audit.duplicates_removed + audit.silver_rows
    assert audit.silver_rows == len(silver_pd)
    assert audit.amounts_still_null == silver_pd["financial_impact_eur"].isna().sum()


def test_refresh_writes_layers_and_rerun_changes_nothing(spark, sf0001, scratch):
    records = jobs.records(spark, sf0001)
    first = medallion.run_medallion_refresh(records, scratch)
    a = sorted(first["silver"].collect(), key=str)
    counts_a = sorted(first["counts"].collect(), key=str)
    second = medallion.run_medallion_refresh(records, scratch)
    assert sorted(second["silver"].collect(), key=str) == a
    assert sorted(second["counts"].collect(), key=str) == counts_a
    assert spark.read.parquet(f"{scratch}/bronze").count() == records.count()
