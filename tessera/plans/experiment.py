"""The forecasting experiment, end to end, and its saved results.

split (70/10/20) -> scale with training statistics -> window statistics of
train and validation windows -> ridge fits for every candidate penalty ->
choice on validation error -> scoring of all test windows -> error metrics.
A run writes its chosen models, scaler statistics, predictions and metrics
under ``base``, each partitioned by ``run_id``; rewriting a run replaces only
that run's partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ridge
from tessera.operators.backtest import Windows, over_windows
from tessera.plans import forecast as FC


def _write_run(df: DataFrame, path: str, run_id: str) -> None:
    (
        df.withColumn("run_id", F.lit(run_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def _read_run(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("run_id") == run_id)


def run_experiment(
    spark: SparkSession,
    series: DataFrame,
    base: str,
    run_id: str,
    seq_len: int = 96,
    label_len: int = 48,
    pred_len: int = 24,
    lambdas: Sequence[float] = (0.1, 1.0, 10.0),
    channels: Sequence[str] = FC.CHANNELS,
) -> dict[str, DataFrame]:
    """Run the experiment on indexed series and save it; returns the saved
    frames (``models``, ``predictions``, ``metrics``) read back."""
    rows, stats = FC.train_scaled_splits(series, seq_len, channels)
    _write_run(stats, f"{base}/scalers", run_id)
    wstats = ridge.window_statistics(rows, channels, seq_len, pred_len, ("train", "val"))
    _write_run(ridge.fit_models(wstats, channels, seq_len, pred_len, lambdas), f"{base}/candidates", run_id)
    candidates = _read_run(spark, f"{base}/candidates", run_id).drop("run_id")
    _write_run(ridge.choose_models(candidates), f"{base}/models", run_id)
    models = _read_run(spark, f"{base}/models", run_id).drop("run_id")
    scored = ridge.score_windows(rows, models, channels, seq_len, label_len, pred_len, "test")
    _write_run(scored, f"{base}/predictions", run_id)
    predictions = _read_run(spark, f"{base}/predictions", run_id)
    windows = predictions.groupBy(FC.SERIES).agg(F.countDistinct("window_id").cast("bigint").alias("n_test_windows"))
    metrics = windows.join(FC.error_metrics(predictions.drop("run_id")), FC.SERIES, "left")
    _write_run(metrics.select(FC.SERIES, "n_test_windows", "mae", "mse", "rmse", "mape", "mspe"), f"{base}/metrics", run_id)
    return {
        "models": models,
        "predictions": predictions,
        "metrics": _read_run(spark, f"{base}/metrics", run_id).drop("run_id"),
    }


def read_predictions(spark: SparkSession, base: str, run_id: str) -> DataFrame:
    """The saved predictions and actuals of one run."""
    return _read_run(spark, f"{base}/predictions", run_id).select(
        "run_id", FC.SERIES, "window_id", "step", "channel", "pred", "actual"
    )


def run_target_forecast(
    spark: SparkSession,
    series: DataFrame,
    base: str,
    run_id: str,
    seq_len: int = 96,
    pred_len: int = 24,
    lambdas: Sequence[float] = (0.1, 1.0, 10.0),
    channels: Sequence[str] = FC.CHANNELS,
    target: str = FC.TARGET,
) -> dict[str, DataFrame]:
    """Forecast the target from all channels (mode MS) and save the run.

    The models read every channel, scaled by train rows, and forecast the
    target alone; the one with the lowest validation error of each series is
    used. Returns the saved ``predictions`` of all test windows, with the time
    and value of each forecast row, and ``metrics`` per series, both in the
    target's own units.
    """
    rows, stats = FC.train_scaled_splits(series.withColumn("actual", F.col(target)), seq_len, channels)
    wstats = ridge.window_statistics(rows, channels, seq_len, pred_len, outputs=[target])
    _write_run(ridge.fit_models(wstats, channels, seq_len, pred_len, lambdas, n_outputs=1), f"{base}/candidates", run_id)
    models = ridge.choose_models(_read_run(spark, f"{base}/candidates", run_id).drop("run_id"))
    scale = stats.select(FC.SERIES, F.col(f"{target}__mean").alias("mean"), F.col(f"{target}__std").alias("std"))

    def score(windows: Windows, model: pd.Series) -> pd.DataFrame:
        n, steps = windows.y.shape[:2]
        pred = ridge.ridge_forecast(windows, model)[:, :, 0]
        if model["w"] is not None:
            pred = pred * model["std"] + model["mean"]
        return pd.DataFrame({
            FC.SERIES: windows.series_id, "window_id": np.repeat(windows.start, steps), "step": np.tile(np.arange(1, steps + 1), n),
            FC.TS: windows.later[FC.TS].ravel(), "pred": pred.ravel(), "actual": windows.later["actual"].ravel(),
        })

    scored = over_windows(rows, channels, seq_len, pred_len, score,
                          f"{FC.SERIES} string, window_id long, step int, {FC.TS} timestamp_ntz, pred double, actual double",
                          fitted=models.select(FC.SERIES, "n_outputs", "w", "b").join(scale, FC.SERIES), later=[FC.TS, "actual"])
    _write_run(scored.withColumns({c: F.nullif(F.col(c), F.lit(float("nan"))) for c in ("pred", "actual")}), f"{base}/predictions", run_id)
    predictions = _read_run(spark, f"{base}/predictions", run_id).drop("run_id")
    _write_run(FC.error_metrics(predictions), f"{base}/metrics", run_id)
    return {"predictions": predictions, "metrics": _read_run(spark, f"{base}/metrics", run_id).drop("run_id")}


def predict_from_saved(
    spark: SparkSession,
    series: DataFrame,
    base: str,
    run_id: str,
    seq_len: int = 96,
    label_len: int = 48,
    pred_len: int = 24,
    channels: Sequence[str] = FC.CHANNELS,
) -> DataFrame:
    """Forecast the steps after each series' end with the run's saved models
    (loaded, not refitted); predictions are in scaled units."""
    models = _read_run(spark, f"{base}/models", run_id).drop("run_id")
    windows = FC.prediction_window(series, seq_len, label_len, pred_len, channels)
    preds = ridge.predict_windows(windows, models, pred_len, len(channels))
    future = FC.future_timestamps(series, pred_len)
    return preds.join(future, [FC.SERIES, "step"], "left").select(FC.SERIES, "step", "channel", FC.TS, "pred")
