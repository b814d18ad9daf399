"""Exact group medians by selection, against numpy, with heavy ties and a forced fallback."""

import numpy as np
import pytest

from riskledger.operators.median import group_medians


def make_groups(spark, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for g, n in enumerate([1, 2, 3, 10, 999, 1000, 5000]):
        values = np.round(rng.lognormal(8, 1.5, n), 2)
        if n >= 1000:
            # A third of the group repeats one amount, like a mass case exported many times.
            values[: n // 3] = values[0]
        rows += [(f"g{g}", "x", float(v)) for v in values]
    rows += [("g9", "x", None), (None, "x", 1.0), ("g8", None, 2.0)]
    return spark.createDataFrame(rows, "a string, b string, v double"), rows


@pytest.mark.parametrize("margin", [4.0, 0.0])
def test_group_medians_equal_numpy(spark, margin):
    df, rows = make_groups(spark, 7)
    got = {r.a: (r.n, r.median) for r in group_medians(df, "v", ["a", "b"], accuracy=200, margin=margin).collect()}
    groups = {}
    for a, b, v in rows:
        if a is not None and b is not None and v is not None:
            groups.setdefault(a, []).append(v)
    assert set(got) == set(groups)
    for a, values in groups.items():
        v = np.sort(values)
        n = len(v)
        lo, hi = v[(n - 1) // 2], v[n // 2]
        assert got[a] == (n, (lo + hi) / 2)
