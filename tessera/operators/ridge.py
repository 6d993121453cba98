"""Direct multi-step linear forecaster fitted by ridge regression.

For a window with inputs ``x`` (``seq_len`` rows of ``C`` channels, flattened)
and future rows ``y`` (``pred_len`` rows of all channels or some, flattened),
the model is ``y_hat = W' x + b``. It minimizes the mean squared error over the training
windows plus ``lam * ||W||^2`` (the intercept is not penalized); windows with a
NULL in ``x`` or ``y`` are left out.

Scale. The windows are never materialized as rows. Each task builds those of
its blocks (see :mod:`tessera.operators.series`) in NumPy and adds up
sufficient statistics over all blocks of a series that it holds: count, sums,
half of the symmetric ``X'X``, ``X'Y`` and the sum of ``y'y``. Their size is fixed by the model
dimensions, not the data. They travel in parts, each summed as a stream. One task
per series then solves the small linear systems, for every candidate
penalty at once, and derives training and validation errors exactly from
the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.backtest import BLOCK, Windows, over_windows, windows_of_block
from tessera.operators.series import blocked_rows
from tessera.operators.vectors import parts, sum_parts
from tessera.session import ship_package

SERIES = "series_id"

MODEL_SCHEMA = T.StructType(
    [
        T.StructField(SERIES, T.StringType()),
        T.StructField("lambda", T.DoubleType()),
        T.StructField("n_train_windows", T.LongType()),
        T.StructField("train_mse", T.DoubleType()),
        T.StructField("val_mse", T.DoubleType()),
        T.StructField("n_inputs", T.IntegerType()),
        T.StructField("n_outputs", T.IntegerType()),
        T.StructField("w", T.ArrayType(T.DoubleType())),
        T.StructField("b", T.ArrayType(T.DoubleType())),
    ]
)


STATISTICS_SCHEMA = f"{SERIES} string, split string, part int, v array<double>"


def _in_groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """The frames of each key, from batches sorted by it."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        for _, rows in batch.groupby(key, sort=False):
            if held and held[-1][key].iloc[0].tolist() != rows[key].iloc[0].tolist():
                yield pd.concat(held)
                held = []
            held.append(rows)
    if held:
        yield pd.concat(held)


def window_statistics(
    split_rows: DataFrame,
    channels: Sequence[str],
    seq_len: int,
    pred_len: int,
    splits: Sequence[str] = ("train", "val"),
    block_rows: int = 2048,
    outputs: Sequence[str] | None = None,
) -> DataFrame:
    """Summed statistics per (series, split), in parts (series, split, part, v).

    Laid end to end, the parts hold: count, sum of y'y, sum x (p), sum y (q),
    the upper triangle of X'X and X'Y (p*q, row-major). ``outputs`` names the
    channels to forecast (default: all).
    """
    ship_package(split_rows.sparkSession)
    rows = blocked_rows(split_rows.where(F.col("split").isin(*splits)), [SERIES, "split"], seq_len + pred_len, block_rows,
                        [F.col(ch).cast("double").alias(ch) for ch in channels])
    chosen = [list(channels).index(c) for c in outputs or channels]
    p, q = seq_len * len(channels), pred_len * len(chosen)
    upper = np.triu_indices(p)

    def of_series(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, total = None, None

        def added_up() -> Iterator[pd.DataFrame]:
            count, yy, sx, sy, xx, xy = total
            for part, v in parts(np.concatenate([[count, yy], sx, sy, xx[upper], xy.ravel()])):
                yield pd.DataFrame([(*current, part, v)], columns=[SERIES, "split", "part", "v"])

        for block in _in_groups(blocks, BLOCK):
            key = (block[SERIES].iloc[0], block["split"].iloc[0])
            if key != current:
                if current is not None:
                    yield from added_up()
                current, total = key, [0.0, 0.0, np.zeros(p), np.zeros(q), np.zeros((p, p)), np.zeros((p, q))]
            windows = windows_of_block(block, channels, seq_len, pred_len, block_rows)
            x, y = windows.x.reshape(-1, p), windows.y[:, :, chosen].reshape(-1, q)
            complete = ~(np.isnan(x).any(axis=1) | np.isnan(y).any(axis=1))
            x, y = x[complete], y[complete]
            for k, more in enumerate((len(x), (y * y).sum(), x.sum(axis=0), y.sum(axis=0), x.T @ x, x.T @ y)):
                total[k] += more
        if current is not None:
            yield from added_up()

    partial = rows.repartition(*BLOCK).sortWithinPartitions(*BLOCK).mapInPandas(of_series, STATISTICS_SCHEMA)
    return sum_parts(partial, [SERIES, "split", "part"])


def _unpack(values: np.ndarray, p: int, q: int):
    count, yy, rest = values[0], values[1], values[2:]
    sx, sy, half, xy = np.split(rest, np.cumsum([p, q, p * (p + 1) // 2]))
    xx = np.zeros((p, p))
    xx[np.triu_indices(p)] = half
    return count, yy, sx, sy, xx + np.triu(xx, 1).T, xy.reshape(p, q)


def _sse(w, b, n, yy, sx, sy, sxx, sxy) -> float:
    """Sum of squared errors of (w, b) over windows summarized by the statistics."""
    cross = float(np.sum(w * sxy)) + float(b @ sy)
    square = float(np.sum(w * (sxx @ w))) + 2.0 * float(b @ (w.T @ sx)) + n * float(b @ b)
    return yy - 2.0 * cross + square


def fit_models(
    stats: DataFrame,
    channels: Sequence[str],
    seq_len: int,
    pred_len: int,
    lambdas: Sequence[float] = (1.0,),
    penalty_per: str = "element",
    n_outputs: int | None = None,
) -> DataFrame:
    """Solve the ridge problem per series for each penalty.

    ``penalty_per`` fixes what the mean in the objective runs over:
    ``'window'`` (mean over windows of the summed squared error of a window)
    or ``'element'`` (mean over every predicted value). ``n_outputs`` is the
    number of forecast channels (default: all).
    """
    ship_package(stats.sparkSession)
    p, q = seq_len * len(channels), pred_len * (n_outputs or len(channels))
    lams = [float(x) for x in lambdas]

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        series = pdf[SERIES].iloc[0]
        by_split = {}
        for split, parts in pdf.sort_values("part").groupby("split"):
            v = np.concatenate(parts["v"].to_numpy())
            if v[0] > 0:
                by_split[split] = _unpack(v, p, q)
        out = []
        if "train" not in by_split:
            rows = [(series, lam, 0, None, None, p, q, None, None) for lam in lams]
            return pd.DataFrame(rows, columns=[f.name for f in MODEL_SCHEMA.fields])
        n, yy, sx, sy, sxx, sxy = by_split["train"]
        mx, my = sx / n, sy / n
        cxx = sxx - n * np.outer(mx, mx)
        cxy = sxy - n * np.outer(mx, my)
        scale = n * (q if penalty_per == "element" else 1)
        for lam in lams:
            w = np.linalg.solve(cxx + lam * scale * np.eye(p), cxy)
            b = my - w.T @ mx
            train_mse = _sse(w, b, n, yy, sx, sy, sxx, sxy) / (n * q)
            val_mse = None
            if "val" in by_split:
                vn, vyy, vsx, vsy, vsxx, vsxy = by_split["val"]
                val_mse = _sse(w, b, vn, vyy, vsx, vsy, vsxx, vsxy) / (vn * q)
            out.append((series, lam, int(n), train_mse, val_mse, p, q, w.ravel().tolist(), b.tolist()))
        return pd.DataFrame(out, columns=[f.name for f in MODEL_SCHEMA.fields])

    return stats.groupBy(SERIES).applyInPandas(solve, MODEL_SCHEMA)


def choose_models(models: DataFrame) -> DataFrame:
    """Per series the candidate with the lowest validation error, ties to the smaller penalty."""
    ranked = models.groupBy(SERIES).agg(
        F.min_by(F.struct("lambda"), F.struct(F.coalesce("val_mse", F.lit(float("inf"))), F.col("lambda"))).alias("_best")
    )
    return models.join(ranked.select(SERIES, F.col("_best.lambda").alias("lambda")), [SERIES, "lambda"], "left_semi")


def ridge_forecast(windows: Windows, model: pd.Series) -> np.ndarray:
    """The model's future rows for each window; NaN where an input is missing or nothing could be fitted."""
    n, steps = len(windows.x), windows.y.shape[1]
    w = model["w"]
    if w is None:
        return np.full((n, steps, model["n_outputs"] // steps), np.nan)
    x = windows.x.reshape(n, -1)
    forecast = x @ np.asarray(w, "float64").reshape(x.shape[1], -1) + np.asarray(model["b"], "float64")
    forecast[np.isnan(x).any(axis=1)] = np.nan
    return forecast.reshape(n, steps, -1)


def score_windows(
    split_rows: DataFrame,
    models: DataFrame,
    channels: Sequence[str],
    seq_len: int,
    label_len: int,
    pred_len: int,
    split: str = "test",
    block_rows: int = 2048,
) -> DataFrame:
    """Forecast every window of ``split``: one row per (series, window, step,
    channel) with ``pred`` (NULL when x holds a NULL) and ``actual``."""

    def score(windows: Windows, model: pd.Series) -> pd.DataFrame:
        n, steps, width = windows.y.shape
        return pd.DataFrame({
            SERIES: windows.series_id,
            "window_id": np.repeat(windows.start, steps * width),
            "step": np.tile(np.repeat(np.arange(1, steps + 1), width), n),
            "channel": np.tile(np.arange(width), n * steps),
            "pred": ridge_forecast(windows, model).ravel(),
            "actual": windows.y.ravel(),
        })

    scored = over_windows(split_rows, channels, seq_len, pred_len, score,
                          f"{SERIES} string, window_id long, step int, channel int, pred double, actual double",
                          split, models.select(SERIES, "n_outputs", "w", "b"), block_rows=block_rows)
    return scored.withColumns({k: F.nullif(F.col(k), F.lit(float("nan"))) for k in ("pred", "actual")})


def predict_windows(windows: DataFrame, models: DataFrame, pred_len: int, n_channels: int) -> DataFrame:
    """Apply each series' model to its one ``x`` window (``prediction_window``):
    one row per (series, step, channel) with ``pred``."""
    ship_package(windows.sparkSession)
    joined = windows.select(SERIES, "x").join(models.select(SERIES, "w", "b"), SERIES, "inner")
    out_schema = T.StructType(
        [
            T.StructField(SERIES, T.StringType()),
            T.StructField("step", T.IntegerType()),
            T.StructField("channel", T.IntegerType()),
            T.StructField("pred", T.DoubleType()),
        ]
    )

    def apply(one: pd.DataFrame) -> pd.DataFrame:
        r = one.iloc[0]
        x = np.array([[np.nan if v is None else v for v in row] for row in r["x"]], dtype="float64").ravel()
        if r["w"] is None or np.isnan(x).any():
            pred = np.full(pred_len * n_channels, np.nan)
        else:
            w = np.asarray(r["w"], dtype="float64").reshape(len(x), pred_len * n_channels)
            pred = x @ w + np.asarray(r["b"], dtype="float64")
        k = np.arange(len(pred))
        return pd.DataFrame({SERIES: r[SERIES], "step": k // n_channels + 1, "channel": k % n_channels, "pred": pred})

    # A model has a weight for every input and output, so a task holds one series' at a time.
    out = joined.groupBy(SERIES).applyInPandas(apply, out_schema)
    return out.withColumn("pred", F.when(F.isnan("pred"), F.lit(None).cast("double")).otherwise(F.col("pred")))
