"""Forecasts of a made-up series with more inputs than windows."""

import numpy as np
import pytest

from tessera.plans.wide_forecast import centred_products, solver, wide_forecast

L, H = 8, 3


def test_inner_products_give_the_closed_form():
    """Seven channels, solved for the weights as well."""
    rng = np.random.default_rng(2)
    z = rng.normal(size=(200, 7)).cumsum(axis=0)
    x = np.stack([z[i:i + L].ravel() for i in range(200 - L)])
    y, train, other = z[L:], np.arange(120), np.arange(120, 192)
    xc, yc = x[train] - x[train].mean(0), y[train] - y[train].mean(0)
    w = np.linalg.solve(xc.T @ xc + 0.3 * len(train) * np.eye(x.shape[1]), xc.T @ yc)
    products = x @ x.T
    assert centred_products(products, train, other) @ (solver(products, train, 0.3) @ y[train]) + y[train].mean(0) == pytest.approx((x[other] - x[train].mean(0)) @ w + y[train].mean(0))


def test_one_channel_leads_the_others(spark, tmp_path):
    """The others repeat it three rows later, so only a model that reads all channels can forecast them."""
    rng = np.random.default_rng(0)
    n, lead = 400, rng.normal(size=403)
    z = {"lead": lead[3:], **{f"c{k}": lead[:n] * (k + 1) + k for k in range(12)}}
    z["c3"][::7] = np.nan
    rows = [(s, i, float(v)) for s, c in z.items() for i, v in enumerate(c) if not np.isnan(v)] + [("c1", 5, float(z["c1"][5])), ("none", None, None), ("new", 399, 1.0)]
    found = wide_forecast(spark, spark.createDataFrame(rows, "symbol string, i int, value double").repartition(4), n, str(tmp_path / "m"), L, H).toPandas()
    first = n - int(n * 0.2) - L
    windows = n - first - L - H + 1
    assert len(found) == windows * H * 15 and not found.duplicated(["window_id", "step", "symbol"]).any() and found.pred.notna().all()
    assert (found.i == first + found.window_id + L + found.step - 1).all()
    known = found[found.symbol.isin(list(z))]
    assert known.actual.to_numpy() == pytest.approx([z[s][i] for s, i in zip(known.symbol, known.i)], nan_ok=True)
    assert found[found.symbol == "none"].actual.isna().all()
    for s in ("c0", "c5", "c11"):
        own = found[found.symbol == s]
        assert ((own.pred - own.actual) ** 2).mean() < 0.3 * np.var(z[s])
    assert spark.read.parquet(str(tmp_path / "m" / "model")).count() == 15
