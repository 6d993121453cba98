"""Peers by correlation, against one pair at a time."""

import datetime as dt

import numpy as np
import pytest

from tessera.plans.peers import return_peers


def test_peers_equal_pairwise_correlations(spark, tmp_path):
    """Made-up returns: two groups that move together, late starts, a constant stock, one constant but for days no other has."""
    rng, days = np.random.default_rng(4), 120
    common = rng.normal(size=(2, days))
    values = {f"s{k:02}": common[k % 2] * (1 if k % 5 else -1) + rng.normal(size=days) * (0.2 + k / 10) for k in range(30)}
    values["copy"] = values["s07"].copy()
    values["flat"] = np.full(days, 0.1)
    values["once"] = np.where(np.arange(days) == 3, 50.0, 0.3)
    values["short"] = np.where(np.arange(days) < 39, common[0], np.nan)
    for k, v in enumerate(values.values()):
        v[3] = np.nan if k < 32 else v[3]
        v[rng.random(days) < 0.1] = np.nan
    rows = [(s, dt.date(2020, 1, 1) + dt.timedelta(days=i), None if np.isnan(x) else float(x)) for s, v in values.items() for i, x in enumerate(v)]
    returns = spark.createDataFrame(rows, "symbol string, trade_date date, r double").repartition(5)

    wanted = {}
    for a, x in values.items():
        near = []
        for b, y in values.items():
            both = ~np.isnan(x) & ~np.isnan(y)
            if a != b and both.sum() >= 40 and np.ptp(x[both]) > 0 and np.ptp(y[both]) > 0:
                near.append((-np.corrcoef(x[both], y[both])[0, 1], b, int(both.sum())))
        wanted.update({(a, i + 1): (b, n, pytest.approx(-c, abs=1e-12)) for i, (c, b, n) in enumerate(sorted(near)[:10])})
    for block in (7, 256):
        found = return_peers(returns, "r", str(tmp_path / f"b{block}"), min_days=40, block_stocks=block).collect()
        assert {(r["symbol"], r["position"]): (r["peer"], r["n_days"], r["correlation"]) for r in found} == wanted
        assert not {"flat", "short"} & {r["symbol"] for r in found} and len(found) == len(wanted) > 250
