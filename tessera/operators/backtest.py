"""Running functions over the windows of many series.

A window is ``seq_len`` input rows and the ``pred_len`` rows to forecast. The
windows that start in one block of a series are views of the block's rows in
its task, so they are never written out. A function sees all windows of a block
at once, as arrays in which missing values are NaN.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.series import blocked_rows
from tessera.session import ship_package

SERIES = "series_id"
BLOCK = [SERIES, "split", "_blk"]


class Windows(NamedTuple):
    """The windows of a series that start in one block, the first dimension of each array."""

    series_id: str
    start: np.ndarray  # of each window, in rows of its split
    x: np.ndarray  # input rows and channels
    y: np.ndarray  # rows to forecast and channels
    x_mark: np.ndarray | None  # the input rows' calendar features
    y_mark: np.ndarray | None  # those of the last label rows and the rows to forecast
    later: dict[str, np.ndarray]  # further columns of the rows to forecast


def windows_of_block(block: pd.DataFrame, channels: Sequence[str], seq_len: int, pred_len: int, block_rows: int,
                     label_len: int = 0, later: Sequence[str] = ()) -> Windows:
    block = block.sort_values("_j")
    width, position = seq_len + pred_len, block["_j"].to_numpy()
    start = position[:max(0, len(block) - width + 1)]
    own = (start // block_rows == block["_blk"].iloc[0]) & (start <= block["_last"].iloc[0])

    def slide(rows: np.ndarray, first: int, end: int) -> np.ndarray:
        """Rows first to end of each window."""
        if not own.any():
            return np.empty((0, end - first, *rows.shape[1:]), rows.dtype)
        views = np.lib.stride_tricks.sliding_window_view(rows, end - first, axis=0)
        return np.moveaxis(views[first:first + len(start)], -1, 1)[own]

    values = block[list(channels)].to_numpy(dtype="float64")
    marks = np.stack(block["_mark"].to_numpy()) if "_mark" in block else None
    return Windows(
        block[SERIES].iloc[0], start[own], slide(values, 0, seq_len), slide(values, seq_len, width),
        None if marks is None else slide(marks, 0, seq_len), None if marks is None else slide(marks, seq_len - label_len, width),
        {c: slide(block[c].to_numpy(), seq_len, width) for c in later},
    )


def over_windows(split_rows: DataFrame, channels: Sequence[str], seq_len: int, pred_len: int, compute: Callable, schema: str,
                 split: str = "test", fitted: DataFrame | None = None, marks: Column | None = None, label_len: int = 0,
                 later: Sequence[str] = (), block_rows: int = 8192) -> DataFrame:
    """The rows that ``compute(windows, parameters)`` returns, as a pandas frame, for each block of each series.

    ``fitted`` has a row of parameters per series; it is copied once per block,
    and series without one are left out. Without ``fitted`` parameters are None.
    """
    ship_package(split_rows.sparkSession)
    values = [*(F.col(c).cast("double").alias(c) for c in channels), *later, *([] if marks is None else [marks.alias("_mark")])]
    rows = blocked_rows(split_rows.where(F.col("split") == split), BLOCK[:2], seq_len + pred_len, block_rows, values)

    def run(block: pd.DataFrame, parameters: pd.Series | None) -> pd.DataFrame:
        return compute(windows_of_block(block, channels, seq_len, pred_len, block_rows, label_len, later), parameters)

    if fitted is None:
        return rows.groupBy(*BLOCK).applyInPandas(lambda block: run(block, None), schema)
    names = [c.strip().split(" ")[0] for c in schema.split(",")]

    def run_fitted(block: pd.DataFrame, parameters: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(columns=names) if block.empty or parameters.empty else run(block, parameters.iloc[0])

    # New names and back, as Spark cannot tell the columns of two groupings of one frame apart.
    blocks = rows.select(*(F.col(c).alias(f"of{c}") for c in BLOCK)).distinct().select(*(F.col(f"of{c}").alias(c) for c in BLOCK))
    of_block = blocks.join(fitted, SERIES)
    return rows.groupBy(*BLOCK).cogroup(of_block.groupBy(*BLOCK)).applyInPandas(run_fitted, schema)


class Fitted(NamedTuple):
    """A forecaster with parameters per series: ``function(windows, parameters)``."""

    function: Callable[[Windows, pd.Series], np.ndarray]
    parameters: DataFrame


def compare_forecasters(split_rows: DataFrame, models: Mapping[str, Callable[[Windows], np.ndarray] | Fitted], channels: Sequence[str],
                        seq_len: int, pred_len: int, marks: Column | None = None, label_len: int = 0, split: str = "test",
                        block_rows: int = 8192) -> DataFrame:
    """Score forecasters on the same windows and mark the best of each series.

    A forecaster takes :class:`Windows` and returns the future rows: an array of
    windows, steps and channels, NaN where it has no forecast. It runs in the
    tasks, which get it once each; fitted ones get their series' parameters too.
    Only cells count that are known and that all models forecast. Returns a row
    per series and model: ``n_values``, ``mae``, ``mse`` and ``is_best`` (lowest
    ``mse``, then first name). A block sends five numbers per model to the sums.
    """
    fitted = None
    for number, model in enumerate(models.values()):
        if isinstance(model, Fitted):
            columns = [c for c in model.parameters.columns if c != SERIES]
            own = model.parameters.select(SERIES, F.struct(*columns).alias(f"model_{number}"))
            fitted = own if fitted is None else fitted.join(own, SERIES, "full")
    functions = {name: (m.function, f"model_{k}") if isinstance(m, Fitted) else (m, None) for k, (name, m) in enumerate(models.items())}
    if fitted is not None:  # series that no model was fitted for take part too
        fitted = split_rows.select(SERIES).distinct().join(fitted, SERIES, "left")

    def errors(windows: Windows, parameters: pd.Series | None) -> pd.DataFrame:
        known = ~np.isnan(windows.y)
        error = {}
        for name, (function, column) in functions.items():
            given = () if column is None else (parameters[column],)
            if column is not None and given[0] is None:
                known[:] = False
                continue
            error[name] = np.asarray(function(windows, *given), "float64") - windows.y
            known &= ~np.isnan(error[name])
        return pd.DataFrame([
            (windows.series_id, name, len(windows.y), int(known.sum()), float(np.abs(e).sum()), float((e * e).sum()))
            for name in functions for e in [error[name][known] if name in error else np.zeros(0)]
        ], columns=[SERIES, "model", "windows", "n_values", "absolute", "squared"])

    sums = over_windows(split_rows, channels, seq_len, pred_len, errors,
                        f"{SERIES} string, model string, windows long, n_values long, absolute double, squared double",
                        split, fitted, marks, label_len, (), block_rows)
    scores = sums.groupBy(SERIES, "model").agg(*(F.sum(c).alias(c) for c in sums.columns[2:])).where("windows > 0").select(
        SERIES, "model", "n_values", F.try_divide("absolute", "n_values").alias("mae"), F.try_divide("squared", "n_values").alias("mse"))
    best = F.row_number().over(Window.partitionBy(SERIES).orderBy(F.col("mse").asc_nulls_last(), "model")) == 1
    return scores.select("*", (best & F.col("mse").isNotNull()).alias("is_best"))
