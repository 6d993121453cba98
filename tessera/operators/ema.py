"""Recursive indicators (MACD, RSI) per key.

An exponential moving average is a recursion over the key's rows in order,
which no built-in window function expresses, so it runs once per key with
``applyInArrow``, sorted inside the task. A key here is one symbol, whose
rows are bounded by the number of trading days, so groups stay small.

``ema(x, alpha, m)`` starts at the first non-NULL value and then follows
``y = (1 - alpha) * y_prev + alpha * x``. A NULL input repeats the last
output; after ``g`` NULLs the next update is
``((1-alpha)^(g+1) * y_prev + alpha * x) / ((1-alpha)^(g+1) + alpha)``.
The output is NULL until ``m`` non-NULL inputs were seen. This is pandas'
``ewm(alpha, adjust=False, min_periods=m)``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.session import ship_package

INDICATOR_COLUMNS = ("macd", "macd_signal", "macd_hist", "rsi")


def ema(x: pd.Series, alpha: float, min_periods: int) -> pd.Series:
    return x.ewm(alpha=alpha, adjust=False, min_periods=min_periods, ignore_na=False).mean()


def macd_lines(close: pd.Series, fast: int = 12, slow: int = 26, sign: int = 9) -> tuple[pd.Series, pd.Series]:
    """MACD line (fast minus slow EMA of close) and its signal EMA."""
    line = ema(close, 2.0 / (fast + 1), fast) - ema(close, 2.0 / (slow + 1), slow)
    return line, ema(line, 2.0 / (sign + 1), sign)


def rsi(close: pd.Series, window: int = 14) -> pd.Series:
    """Relative strength index with EMA smoothing of gains and losses (alpha 1/window)."""
    diff = close.diff()
    gain = diff.where(diff > 0, 0.0)
    loss = (-diff).where(diff < 0, 0.0)
    avg_gain = ema(gain, 1.0 / window, window)
    avg_loss = ema(loss, 1.0 / window, window)
    with np.errstate(divide="ignore", invalid="ignore"):
        value = 100.0 - 100.0 / (1.0 + avg_gain / avg_loss)
    value = value.where(avg_loss != 0, 100.0)
    return value.where(avg_gain.notna() & avg_loss.notna())


def with_indicators(
    df: DataFrame,
    key: str = "symbol",
    order: str = "trade_date",
    close: str = "adj_close",
    fast: int = 12,
    slow: int = 26,
    sign: int = 9,
    rsi_window: int = 14,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add ``macd``, ``macd_signal``, ``macd_hist`` and ``rsi`` per ``key``.

    For each indicator in ``previous``, ``_prev_{name}`` is its value on the
    key's previous row.

    All input columns pass through unchanged, as Arrow data. Select only the
    columns needed downstream before calling it: Catalyst cannot prune through
    Python.
    """
    out_schema = T.StructType(
        df.schema.fields + [T.StructField(c, T.DoubleType(), True) for c in (*INDICATOR_COLUMNS, *(f"_prev_{c}" for c in previous))]
    )

    def per_key(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(order)
        price = rows[close].to_pandas().astype("float64")
        line, signal = macd_lines(price, fast, slow, sign)
        values_of = dict(zip(INDICATOR_COLUMNS, (line, signal, line - signal, rsi(price, rsi_window))))
        for name, values in (values_of | {f"_prev_{c}": values_of[c].shift() for c in previous}).items():
            rows = rows.append_column(name, pa.array(values, pa.float64(), from_pandas=True))
        return rows

    ship_package(df.sparkSession)
    return df.groupBy(key).applyInArrow(per_key, out_schema)
