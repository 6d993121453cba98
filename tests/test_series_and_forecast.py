"""Series positions, windows, splits, metrics and the ridge forecaster."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tessera.operators import ridge
from tessera.operators.series import row_positions, sliding_arrays
from tessera.plans import forecast as FC

T0 = dt.datetime(2020, 1, 1)


def _series_frame(spark, lengths, channels=("a", "b"), seed=0, hole_every=0, cycle=0.0):
    """Synthetic series (made up for the test): id, ts, channels, with an
    optional daily cycle of amplitude ``cycle``."""
    rng = np.random.default_rng(seed)
    rows = []
    for sid, n in lengths.items():
        level = rng.normal(size=len(channels))
        for k in range(n):
            level = 0.9 * level + rng.normal(scale=0.3, size=len(channels))
            vals = [float(v + cycle * np.sin(2 * np.pi * k / 24)) for v in level]
            if hole_every and k % hole_every == 5:
                vals[0] = None
            rows.append((sid, T0 + dt.timedelta(hours=k), *vals))
    schema = "series_id string, ts timestamp_ntz, " + ", ".join(f"{c} double" for c in channels)
    return spark.createDataFrame(rows, schema)


def test_row_positions_match_row_number(spark):
    df = _series_frame(spark, {"s-h1": 30000, "s-h2": 17, "s-h3": 1}).repartition(7)
    df = df.groupBy("series_id", "ts").agg(F.avg("a").alias("a"))
    got = row_positions(df, ["series_id"], ["ts"], "i", "n").select("series_id", "ts", "i", "n")
    w = Window.partitionBy("series_id").orderBy("ts")
    want = df.select("series_id", "ts", (F.row_number().over(w) - 1).alias("i"),
                     F.count(F.lit(1)).over(Window.partitionBy("series_id")).alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_sliding_arrays_equal_brute_force(spark):
    df = spark.createDataFrame([("k", j, float(j) if j % 7 else None) for j in range(50)], "key string, j long, v double")
    width = 6
    out = sliding_arrays(df, ["key"], "j", {"arr": F.array(F.col("v"))}, width, F.lit(50 - width), block_rows=8)
    got = {r["start"]: [x[0] for x in r["arr"]] for r in out.collect()}
    vals = [float(j) if j % 7 else None for j in range(50)]
    assert sorted(got) == list(range(50 - width + 1))
    for s, arr in got.items():
        assert arr == vals[s:s + width]


def test_split_ratio_and_window_counts(spark):
    base = _series_frame(spark, {"s-h1": 100}, channels=("a",))
    series = FC.index_series(base)
    splits = FC.split_ratio(series, 8)
    ranges = {r["split"]: (r["lo"], r["hi"]) for r in splits.groupBy("split").agg(F.min("i").alias("lo"), (F.max("i") + 1).alias("hi")).collect()}
    assert ranges == {"train": (0, 70), "val": (62, 80), "test": (72, 100)}
    windows = FC.forecast_windows(splits, 8, 4, 2, ["a"], block_rows=16, marks=False)
    counts = {r["split"]: r["count"] for r in windows.groupBy("split").count().collect()}
    assert counts == {"train": 61, "val": 9, "test": 19}


def test_split_ratio_truncates_double_products(spark):
    series = FC.index_series(_series_frame(spark, {"s-h1": 90}, channels=("a",)))
    n_train = FC.split_ratio(series, 8).where("split = 'train'").count()
    assert n_train == 62


def test_error_metrics_worked_example(spark):
    pairs = spark.createDataFrame([("s", 0, 1, 0, 2.0, 1.0), ("s", 1, 1, 0, 2.0, 2.0), ("s", 2, 1, 0, 5.0, 4.0)],
                                  "series_id string, window_id long, step int, channel int, pred double, actual double")
    m = FC.error_metrics(pairs).collect()[0]
    assert [round(m[k], 6) for k in ("mae", "mse", "rmse", "mape", "mspe")] == [0.666667, 0.666667, 0.816497, 0.416667, 0.354167]
    assert round(FC.metric_rse(pairs).collect()[0]["rse"], 6) == 0.654654
    assert round(FC.metric_corr(pairs).collect()[0]["corr"], 6) == 1.38675


def test_zero_actual_nulls_percentage_errors(spark):
    pairs = spark.createDataFrame([("s", 0, 1, 0, 2.0, 0.0), ("s", 1, 1, 0, 2.0, 2.0)],
                                  "series_id string, window_id long, step int, channel int, pred double, actual double")
    m = FC.error_metrics(pairs).collect()[0]
    assert m["mape"] is None and m["mspe"] is None and m["mae"] == 1.0


@pytest.mark.parametrize("penalty_per", ["window", "element"])
def test_ridge_matches_closed_form(spark, penalty_per):
    channels = ["a", "b"]
    L, H = 5, 2
    base = _series_frame(spark, {"s-h1": 400, "s-h2": 150}, channels=tuple(channels), hole_every=37)
    series = FC.index_series(base)
    rows, _ = FC.train_scaled_splits(series, L, channels)
    stats = ridge.window_statistics(rows, channels, L, H, ("train", "val"), block_rows=64)
    models = ridge.fit_models(stats, channels, L, H, (0.5,), penalty_per).collect()
    pdf = rows.where("split = 'train'").toPandas()
    for m in models:
        part = pdf[pdf.series_id == m["series_id"]].sort_values("i")
        z = part[channels].to_numpy(float)
        xs, ys = [], []
        for s in range(len(z) - L - H + 1):
            x, y = z[s:s + L].ravel(), z[s + L:s + L + H].ravel()
            if not (np.isnan(x).any() or np.isnan(y).any()):
                xs.append(x)
                ys.append(y)
        X, Y = np.array(xs), np.array(ys)
        assert m["n_train_windows"] == len(X)
        Xc, Yc = X - X.mean(0), Y - Y.mean(0)
        penalty = 0.5 * len(X) * (Y.shape[1] if penalty_per == "element" else 1)
        W = np.linalg.solve(Xc.T @ Xc + penalty * np.eye(X.shape[1]), Xc.T @ Yc)
        b = Y.mean(0) - W.T @ X.mean(0)
        assert np.allclose(np.array(m["w"]).reshape(W.shape), W, atol=1e-8)
        assert m["train_mse"] == pytest.approx(float(((X @ W + b - Y) ** 2).mean()), rel=1e-8)


def test_scores_beat_persistence(spark):
    channels = ["a", "b"]
    L, K, H = 12, 6, 3
    series = FC.index_series(_series_frame(spark, {"s-h1": 1200}, channels=tuple(channels), seed=4, cycle=1.0))
    rows, _ = FC.train_scaled_splits(series, L, channels)
    stats = ridge.window_statistics(rows, channels, L, H, ("train", "val"), block_rows=128)
    best = ridge.choose_models(ridge.fit_models(stats, channels, L, H, (0.1, 1.0, 10.0)))
    scored = ridge.score_windows(rows, best, channels, L, K, H, "test", block_rows=128)
    windows = FC.forecast_windows(rows.where("split = 'test'"), L, K, H, channels, block_rows=128, marks=False)
    persistence = FC.forecast_pairs(windows, K, H)
    model_mse = FC.error_metrics(scored).collect()[0]["mse"]
    naive_mse = FC.error_metrics(persistence).collect()[0]["mse"]
    assert scored.count() == persistence.count()
    assert model_mse < naive_mse


def test_decoder_input_and_batches(spark):
    base = _series_frame(spark, {"s-h1": 300}, channels=("a", "b"))
    rows, _ = FC.train_scaled_splits(FC.index_series(base), 8, ["a", "b"])
    windows = FC.forecast_windows(rows, 8, 4, 2, ["a", "b"], block_rows=32, marks=False)
    dec = FC.decoder_input(windows, 4, 2, 1, "S", 2).collect()[0]
    assert len(dec["dec"]) == 6 and dec["dec"][-1] == [1.0, 1.0] and all(len(r) == 1 for r in dec["label"])
    batches = FC.window_batches(windows, 32, seed=3)
    per_split = {r["split"]: r["count"] for r in windows.groupBy("split").count().collect()}
    kept = {r["split"]: r["count"] for r in batches.groupBy("split").count().collect()}
    assert all(kept.get(s, 0) == 32 * (n // 32) for s, n in per_split.items())
    test_rows = batches.where("split = 'test'").collect()
    assert all(r["batch_id"] == r["window_id"] // 32 for r in test_rows)
    again = FC.window_batches(windows, 32, seed=3)
    assert sorted(batches.collect()) == sorted(again.collect())
