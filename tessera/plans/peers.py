"""Stocks whose returns move together.

Every pair of stocks is compared, but no pair leaves the task that compares
it unless it is among a stock's closest there. Stocks are dealt into blocks
of fixed size, each pair of blocks is one group, and a few matrix products
give all its correlations over the pairs' common dates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_STOCKS = 256
#: Below this share of a stock's full variance, rounding could pass for movement; such pairs are computed one by one.
SMALL_VARIANCE = 1e-6


def correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's correlation of each row of ``a`` with each of ``b``, and their common columns.

    Missing values are NaN. A correlation is NaN where either row has one
    value only on the common columns.
    """
    known_a, known_b = (~np.isnan(m) for m in (a, b))
    # Moving and scaling a row changes no correlation, and keeps the sums small.
    x, y = (np.nan_to_num((m - np.nanmean(m, axis=1, keepdims=True)) / np.maximum(np.nanstd(m, axis=1, keepdims=True), 1e-300))
            for m in (a, b))
    in_a, in_b = known_a.astype(float), known_b.astype(float)
    n = in_a @ in_b.T
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_x, mean_y = x @ in_b.T / n, in_a @ y.T / n
        var_x, var_y = (x * x) @ in_b.T / n - mean_x**2, in_a @ (y * y).T / n - mean_y**2
        found = (x @ y.T / n - mean_x * mean_y) / np.sqrt(var_x * var_y)
    for i, j in zip(*np.nonzero((n > 0) & ((var_x < SMALL_VARIANCE) | (var_y < SMALL_VARIANCE)))):
        common = known_a[i] & known_b[j]
        u, v = a[i, common], b[j, common]
        if np.ptp(u) == 0 or np.ptp(v) == 0:
            found[i, j] = np.nan
        else:
            u, v = u - u.mean(), v - v.mean()
            found[i, j] = (u / np.linalg.norm(u)) @ (v / np.linalg.norm(v))
    return np.clip(found, -1, 1), n.astype(np.int64)


def _closest(symbols: np.ndarray, peers: np.ndarray, found: np.ndarray, days: np.ndarray, count: int) -> pd.DataFrame:
    """Each row's ``count`` greatest correlations; ``peers`` are in ascending order, which settles ties."""
    order = np.argsort(-found, axis=1, kind="stable")[:, :count]  # NaN comes last
    rows = np.repeat(np.arange(len(symbols)), order.shape[1])
    table = pd.DataFrame({"symbol": symbols[rows], "peer": peers[order.ravel()],
                          "n_days": days[rows, order.ravel()], "correlation": found[rows, order.ravel()]})
    return table.dropna(subset="correlation")


def return_peers(returns: DataFrame, value: str, path: str, count: int = 10, min_days: int = 240,
                 block_stocks: int = BLOCK_STOCKS) -> DataFrame:
    """Each symbol's ``count`` peers with the greatest correlation of ``value``, from position 1.

    ``returns`` has one row per symbol and trade_date. Pairs need ``min_days``
    dates on which both have a value, and values that differ on them. Ties go
    to the smaller code. The symbols' series are written to ``path``: they are
    read once for each block of symbols.
    """
    spark = returns.sparkSession
    known = returns.where(F.col(value).isNotNull())
    one_each = known.groupBy("symbol").agg(
        F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), F.col(value).cast("double").alias("value"))).alias("s"))
    series = one_each.where(F.size("s") >= min_days).select("symbol", F.col("s.day").alias("day"), F.col("s.value").alias("value"))
    series.write.parquet(path)
    stored = spark.read.schema(series.schema).parquet(path)
    blocks = max(1, -(-stored.count() // block_stocks))

    own, other = F.col("own"), F.col("other")
    pairs = stored.withColumn("own", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    ).withColumns({"first": F.least(own, other), "second": F.greatest(own, other)})

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        first, second = key
        group = group.sort_values("symbol")
        days, column = np.unique(np.concatenate(group["day"].to_list()), return_inverse=True)
        values = np.full((len(group), len(days)), np.nan)
        values[np.repeat(np.arange(len(group)), group["day"].map(len)), column] = np.concatenate(group["value"].to_list())
        symbols, in_first = group["symbol"].to_numpy(), (group["own"] == first).to_numpy()
        in_second = in_first if first == second else ~in_first
        found, n = correlations(values[in_first], values[in_second])
        found[n < min_days] = np.nan
        if first == second:
            found = np.triu(found, 1) + np.tril(found.T, -1)  # the same from either side
            np.fill_diagonal(found, np.nan)
            return _closest(symbols[in_first], symbols[in_first], found, n, count)
        return pd.concat([_closest(symbols[in_first], symbols[in_second], found, n, count),
                          _closest(symbols[in_second], symbols[in_first], found.T, n.T, count)])

    near = pairs.groupBy("first", "second").applyInPandas(compare, "symbol string, peer string, n_days bigint, correlation double")
    position = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer"))
    return near.withColumn("position", position).where(F.col("position") <= count).select(
        "symbol", "position", "peer", "n_days", "correlation")
