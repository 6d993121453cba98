"""Forecast runs, caller models and batches over made-up series, against plain NumPy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.operators import ridge
from tessera.operators.backtest import Fitted, compare_forecasters
from tessera.plans import baselines, experiment
from tessera.plans import forecast as FC

CHANNELS = ["a", "b"]
L, K, H = 24, 6, 3
T0 = dt.datetime(2020, 1, 1)


def _values(n, seed, missing=()):
    rng = np.random.default_rng(seed)
    daily = np.sin(np.arange(n) * np.pi / 12)
    values = np.stack([daily * 2 + rng.normal(0, 0.3, n), np.roll(daily, 3) * 5 + 20 + rng.normal(0, 0.3, n)], axis=1)
    values[list(missing), 0] = np.nan
    return values


DATA = {"s-h1": _values(600, 1, (30, 470, 555)), "s-h2": _values(300, 2), "s-h3": _values(300, 3, range(0, 300, 9)), "s-h4": _values(20, 4)}


@pytest.fixture(scope="module")
def series(spark, tmp_path_factory):
    rows = [(s, T0 + dt.timedelta(hours=i), *(None if np.isnan(v) else float(v) for v in row)) for s, z in DATA.items() for i, row in enumerate(z)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, a double, b double")
    path = str(tmp_path_factory.mktemp("series") / "s")
    FC.index_series(df).write.parquet(path)
    return spark.read.parquet(path)


def _test_windows(z):
    """First row, inputs and future rows of each test window, unscaled."""
    first = len(z) - int(len(z) * 0.2) - L
    starts = range(max(first, 0), len(z) - L - H + 1)
    return [(s, z[s:s + L], z[s + L:s + L + H]) for s in starts]


def test_caller_models_are_scored_on_the_same_cells(spark, series):
    rows = FC.split_ratio(series, L)
    seen = lambda w: np.where(w.x_mark[:, -1:, :1] == w.y_mark[:, K - 1:K, :1], w.x[:, -H:], np.nan)  # the marks lie side by side
    models = {"mean": baselines.repeat_mean, "last": baselines.repeat_last, "copy": baselines.repeat_last, "day": baselines.day_before, "seen": seen}
    got = {(r["series_id"], r["model"]): r for r in compare_forecasters(
        rows, models, CHANNELS, L, H, FC.series_mark(F.col("ts")), K, block_rows=50).collect()}
    for name, z in DATA.items():
        windows = _test_windows(z)
        if not windows:
            assert (name, "last") not in got
            continue
        x, y = np.array([w[1] for w in windows]), np.array([w[2] for w in windows])
        forecasts = {"last": np.repeat(x[:, -1:], H, 1), "mean": np.repeat(np.nanmean(x, 1, keepdims=True), H, 1), "day": x[:, :H], "seen": x[:, -H:]}
        known = ~np.isnan(sum(forecasts.values()) + y)
        for model, p in forecasts.items():
            r = got[name, model]
            assert r["n_values"] == known.sum()
            assert (r["mae"], r["mse"]) == pytest.approx((np.abs(p - y)[known].mean(), ((p - y)[known] ** 2).mean()))
        best = [m for s, m in got if s == name and got[s, m]["is_best"]]
        assert best == [min(models, key=lambda m: (got[name, m]["mse"], m))]


def test_a_fitted_model_gives_the_scores_of_its_own_job(spark, series):
    rows, _ = FC.train_scaled_splits(series, L, CHANNELS)
    models = ridge.choose_models(ridge.fit_models(ridge.window_statistics(rows, CHANNELS, L, H), CHANNELS, L, H, (0.1, 1.0)))
    own = {r["series_id"]: r["mse"] for r in FC.error_metrics(ridge.score_windows(rows, models, CHANNELS, L, K, H)).collect()}
    ours = compare_forecasters(rows, {"ridge": Fitted(ridge.ridge_forecast, models)}, CHANNELS, L, H).collect()
    assert {r["series_id"]: r["mse"] for r in ours if r["mse"] is not None} == pytest.approx(own)
    assert "s-h3" not in own and {r["series_id"]: r["n_values"] for r in ours}["s-h3"] == 0  # no window without a gap


def test_target_forecast_in_its_own_units(spark, series, tmp_path):
    run = experiment.run_target_forecast(spark, series, str(tmp_path), "r1", L, H, (0.01, 1.0), CHANNELS, "b")
    got = {(r["series_id"], r["window_id"], r["step"]): r for r in run["predictions"].collect()}
    want = {(s, k, h + 1): (first, x, y[h]) for s, z in DATA.items() for k, (first, x, y) in enumerate(_test_windows(z)) for h in range(H)}
    assert got.keys() == want.keys()
    squares, naive = [], []
    for (s, k, h), (first, x, y) in want.items():
        r = got[s, k, h]
        assert r["ts"] == T0 + dt.timedelta(hours=first + L + h - 1) and r["actual"] == y[1]
        assert (r["pred"] is None) == (np.isnan(x).any() or s == "s-h3")
        if r["pred"] is not None:
            squares.append((s, (r["pred"] - y[1]) ** 2))
            naive.append((x[-1, 1] - y[1]) ** 2)
    assert np.mean([e for _, e in squares]) < 0.2 * np.mean(naive)
    saved = {r["series_id"]: r["mse"] for r in run["metrics"].collect()}
    assert saved == pytest.approx({s: np.mean([e for t, e in squares if t == s]) for s in ("s-h1", "s-h2")})


def test_batches_hold_their_windows(spark, series, tmp_path):
    rows, _ = FC.train_scaled_splits(series, L, CHANNELS)
    windows = FC.forecast_windows(rows, L, K, H, CHANNELS, block_rows=64)
    batches = FC.write_training_batches(windows, str(tmp_path / "a"), 8, seed=5)
    again = FC.write_training_batches(windows.repartition(5), str(tmp_path / "b"), 8, seed=5)
    assert batches.exceptAll(again).isEmpty() and batches.count() == again.count()
    own = {(r["series_id"], r["split"], r["window_id"]): r for r in windows.collect()}
    ids = {(r["series_id"], r["split"], r["window_id"]): r["batch_id"] for r in FC.window_batches(windows, 8, seed=5).collect()}
    found = batches.collect()
    assert sum(len(r["window_ids"]) for r in found) == len(ids)
    for r in found:
        key = r["series_id"], r["split"]
        assert len(r["window_ids"]) == 8 and all(ids[*key, w] == r["batch_id"] for w in r["window_ids"])
        if r["split"] == "test":
            assert r["window_ids"] == list(range(8 * r["batch_id"], 8 * r["batch_id"] + 8))
        for column in ("x", "y", "x_mark", "y_mark"):
            assert r[column] == [own[*key, w][column] for w in r["window_ids"]]


@pytest.fixture(scope="module")
def run(spark, series, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("runs"))
    return base, experiment.run_experiment(spark, series, base, "r1", L, K, H, (0.01, 1.0, 100.0), CHANNELS)


def test_the_model_with_the_lowest_validation_error_is_used(spark, run):
    base, saved = run
    candidates = spark.read.parquet(f"{base}/candidates").toPandas()
    lowest = candidates.dropna(subset="val_mse").sort_values(["val_mse", "lambda"]).groupby("series_id").first()["lambda"].to_dict()
    chosen = {r["series_id"]: r["lambda"] for r in saved["models"].collect()}
    assert {s: chosen[s] for s in lowest} == lowest and len(lowest) == 2
    tied = spark.createDataFrame([("s", 1.0, 2.0), ("s", 0.1, 2.0), ("s", 10.0, 3.0), ("t", 5.0, None), ("t", 4.0, None)],
                                 "series_id string, lambda double, val_mse double")
    assert {tuple(r)[:2] for r in ridge.choose_models(tied).collect()} == {("s", 0.1), ("t", 4.0)}


def test_the_saved_model_forecasts_the_end_of_a_series(spark, series, run):
    base, saved = run
    got = experiment.predict_from_saved(spark, series, base, "r1", L, K, H, CHANNELS).toPandas()
    model = {r["series_id"]: r for r in saved["models"].collect()}["s-h2"]
    z = DATA["s-h2"]
    x = ((z - z.mean(0)) / z.std(0))[-L:]
    want = x.ravel() @ np.reshape(model["w"], (L * 2, H * 2)) + model["b"]
    own = got[got.series_id == "s-h2"].sort_values(["step", "channel"])
    assert own.pred.to_numpy() == pytest.approx(want)
    assert own.ts.tolist() == [pd.Timestamp(T0) + pd.Timedelta(hours=300 + h) for h in range(H) for _ in CHANNELS]
    window = {r["series_id"]: r for r in FC.prediction_window(series, L, K, H, CHANNELS).collect()}
    assert window["s-h2"]["x"] == [pytest.approx(r) for r in x.tolist()] and window["s-h2"]["y"] == window["s-h2"]["x"][-K:]
    assert (len(window["s-h2"]["x_mark"]), len(window["s-h2"]["y_mark"])) == (L, K + H) and "s-h4" not in window


def test_saving_a_run_again_replaces_that_run_only(spark, run):
    base, _ = run
    one = spark.createDataFrame([("s", 0, 1, 0, 1.5, 2.5)], "series_id string, window_id long, step int, channel int, pred double, actual double")
    path = f"{base}/predictions"
    before = experiment.read_predictions(spark, base, "r1").count()
    for rows in (one, one.union(one), one):
        experiment._write_run(rows, path, "r2")
    assert [tuple(r) for r in experiment.read_predictions(spark, base, "r2").collect()] == [("r2", "s", 0, 1, 0, 1.5, 2.5)]
    assert experiment.read_predictions(spark, base, "r1").count() == before


def test_scaling_is_undone(spark, series):
    stats = FC.channel_stats(series, CHANNELS)
    scaled = FC.standard_scale(series, stats, CHANNELS).select("series_id", "ts", *CHANNELS)
    back = FC.inverse_scale(scaled, stats, CHANNELS, CHANNELS, "b").orderBy("series_id", "ts").toPandas()
    assert back[CHANNELS].to_numpy() == pytest.approx(np.concatenate([*DATA.values()]), nan_ok=True)
    # A frame with fewer channels than were fitted holds forecasts of the target.
    alone = FC.inverse_scale(scaled.select("series_id", "ts", F.col("b").alias("pred")), stats, ["pred"], CHANNELS, "b")
    assert alone.orderBy("series_id", "ts").toPandas()["pred"].to_numpy() == pytest.approx(back["b"].to_numpy())


def test_rows_split_at_a_date(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, d),) for d in (1, 2, 3)], "trade_date date")
    assert [r["split"] for r in FC.split_by_date(df, dt.date(2020, 1, 2)).orderBy("trade_date").collect()] == ["train", "test", "test"]


def test_jobs_report_what_the_tables_hold(spark, data_dir):
    """Ranks are floored, and a caller's SQL counts each bar once."""
    root = f"{data_dir}/odd"
    ranks = {(r["trade_date"], r["symbol"]): r for r in jobs.cross_section_ranks(spark, root).collect()}
    floored = jobs.floor_integers(spark, root).collect()
    assert len(floored) == len(ranks) and any(r["value_rank"] % 1 for r in ranks.values() if r["value_rank"])
    for r in floored:
        rank = ranks[r["trade_date"], r["symbol"]]["value_rank"]
        assert r["value_rank_int"] == (None if rank is None else int(rank // 1))
    prices = spark.read.parquet(f"{root}/prices.parquet").distinct().join(
        spark.read.parquet(f"{root}/listings.parquet").select("trade_date", "symbol"), ["trade_date", "symbol"])
    assert sum(r["n_bars"] for r in jobs.sql_query(spark, root).collect()) == prices.count()
