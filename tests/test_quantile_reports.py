"""The approximate quantile reports: every estimate is an observed value close to the rank asked for."""

import pytest

from riskledger import jobs
from riskledger.operators.cleaning import first_per_key


def assert_close_in_rank(values, share, estimate):
    slack = len(values) / 10000 + 1
    assert estimate in set(values)
    assert (values < estimate).sum() - slack <= share * len(values) <= (values <= estimate).sum() + slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_stay_within_their_rank_bounds(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    amounts = first_per_key(jobs.records(spark, data), "incident_id", "_seq").toPandas().dropna(subset=["financial_impact_eur", "risk_category"])
    found = {r.risk_category: r for r in jobs.impact_quantiles_approx(spark, data).collect()}
    assert found.keys() == set(amounts["risk_category"])
    for category, rows in amounts.groupby("risk_category"):
        assert found[category].n_amounts == len(rows)
        for share, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert_close_in_rank(rows["financial_impact_eur"], share, found[category][name])

    facts = jobs.fact_rows(spark, data).select("status", "resolution_days", "risk_category").toPandas()
    closed = facts[facts["status"] == "Closed"].dropna(subset=["resolution_days", "risk_category"])
    found = {r.risk_category: r for r in jobs.resolution_quantiles_approx(spark, data).collect()}
    assert found.keys() == set(closed["risk_category"])
    for category, rows in closed.groupby("risk_category"):
        assert found[category].n_closed == len(rows)
        for share, name in ((0.5, "p50"), (0.9, "p90")):
            assert_close_in_rank(rows["resolution_days"], share, found[category][name])
