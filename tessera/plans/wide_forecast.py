"""Forecasts of one series with very many channels, each read by every forecast.

With a channel per stock, a window has far more inputs than there are windows,
so the model is never solved for its weights. Ridge regression depends on the
inputs only through the windows' inner products; their matrix has the size of
the trading calendar, however many stocks there are. Each task adds up the
products of its own stocks, and the sum is all that meets in one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.vectors import parts, sum_parts
from tessera.session import ship_package

#: Candidates for the penalty on squared weights; the last leaves the recent mean alone.
PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0, 1e9)
#: A forecast starts from the mean of the known values in so many last input rows.
RECENT = 20
#: Channels whose products are computed at once.
CHANNEL_BLOCK = 256


def solver(products: np.ndarray, train: np.ndarray, penalty: float) -> np.ndarray:
    """Ridge regression as a matrix that turns the train windows' outputs into coefficients.

    ``products`` holds the inner products of all windows' inputs. With outputs
    Y, ``centred_products(...) @ (solver(...) @ Y)`` plus the mean of Y are the
    forecasts by the weights W that minimize the squared error per train window
    plus ``penalty * ||W||^2``, with a free intercept.
    """
    solve = np.linalg.inv(centred_products(products, train, train) + penalty * len(train) * np.eye(len(train)))
    return solve - solve.mean(axis=1, keepdims=True)


def centred_products(products: np.ndarray, train: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of other windows with the train windows, their inputs taken from the train windows' mean."""
    mean = products[np.ix_(train, train)].mean(axis=0)
    cross = products[np.ix_(other, train)]
    return cross - mean - cross.mean(axis=1, keepdims=True) + mean.mean()


class _Layout:
    """Where the windows of each split start among ``n`` rows (70/10/20, later splits starting early)."""

    def __init__(self, n: int, seq_len: int, pred_len: int):
        train, test = int(n * 0.7), int(n * 0.2)
        ends = {"train": (0, train), "val": (max(train - seq_len, 0), n - test), "test": (max(n - test - seq_len, 0), n)}
        self.n, self.n_train, self.seq_len, self.pred_len = n, train, seq_len, pred_len
        self.starts = {split: np.arange(lo, max(lo, hi - seq_len - pred_len + 1)) for split, (lo, hi) in ends.items()}


class _Channel:
    """One channel's values, its scaling by train rows, and the level that each forecast starts from."""

    def __init__(self, rows: np.ndarray, values: np.ndarray, layout: _Layout, level: float):
        self.layout, self.row = layout, np.full(layout.n, np.nan)
        self.row[np.asarray(rows, int)] = values
        known = self.row[:layout.n_train][~np.isnan(self.row[:layout.n_train])]
        self.mean, self.std = (known.mean(), known.std() or 1.0) if len(known) else (level, 1.0)

    def inputs(self) -> np.ndarray:
        """Scaled values; a missing one repeats the last, and before the first they are average."""
        last = np.maximum.accumulate(np.where(np.isnan(self.row), -1, np.arange(len(self.row))))
        return np.where(last < 0, 0.0, (self.row[last] - self.mean) / self.std)

    def levels(self, starts: np.ndarray) -> np.ndarray:
        """The mean of each window's latest known inputs."""
        known = ~np.isnan(self.row)
        total, count = (np.concatenate([[0], np.cumsum(v)]) for v in (np.where(known, self.row, 0), known))
        level, ends = np.full(len(starts), self.mean), starts + self.layout.seq_len
        for rows in (self.layout.seq_len, min(RECENT, self.layout.seq_len)):
            n = count[ends] - count[ends - rows]
            level = np.where(n > 0, (total[ends] - total[ends - rows]) / np.maximum(n, 1), level)
        return level

    def futures(self, starts: np.ndarray) -> np.ndarray:
        return self.row[starts[:, None] + self.layout.seq_len + np.arange(self.layout.pred_len)]

    def outputs(self) -> np.ndarray:
        """What the model learns: how far the train windows' future rows lie from their level; unknown ones do not."""
        starts = self.layout.starts["train"]
        return np.nan_to_num((self.futures(starts) - self.levels(starts)[:, None]) / self.std)


def inner_products(series: DataFrame, layout: _Layout, level: float) -> np.ndarray:
    """The inner products of all windows' inputs, averaged over rows and channels.

    ``series`` has a row per channel: ``symbol``, ``rows`` and their ``values``.
    Tasks add up the products of single rows, from which those of windows are
    sums along diagonals.
    """

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((layout.n, layout.n))
        for batch in batches:
            for start in range(0, len(batch), CHANNEL_BLOCK):
                block = batch.iloc[start:start + CHANNEL_BLOCK]
                z = np.stack([_Channel(i, v, layout, level).inputs() for i, v in zip(block["rows"], block["values"])])
                total += z.T @ z
        yield from (pd.DataFrame([(part, v)], columns=["part", "v"]) for part, v in parts(total.ravel()))

    summed = sum_parts(series.mapInPandas(multiply, "part int, v array<double>"), ["part"]).toPandas().sort_values("part")
    rows = np.concatenate(summed["v"].to_numpy()).reshape(layout.n, layout.n)
    windows = layout.n - layout.seq_len + 1
    return sum(rows[i:i + windows, i:i + windows] for i in range(layout.seq_len)) / (layout.seq_len * series.count())


def wide_forecast(spark: SparkSession, values: DataFrame, n_rows: int, base: str, seq_len: int = 96, pred_len: int = 24,
                  penalties: Sequence[float] = PENALTIES) -> DataFrame:
    """Forecast every channel in all test windows from all channels.

    ``values`` has ``symbol``, ``i`` (row from 0 to ``n_rows``; null: none) and
    ``value``; repeated rows count once. The penalty with the lowest squared
    error over all channels' validation windows is used. The fitted model is
    written to ``base``, a row of coefficients per channel, and read back to
    forecast. Returns ``window_id``, ``step``, ``symbol``, ``i``, ``pred``
    (never null) and ``actual``. The matrix of inner products passes through the
    driver to the tasks, which solve it; it takes 8 bytes for each pair of rows.
    """
    ship_package(spark)
    layout = _Layout(n_rows, seq_len, pred_len)
    known = F.when(F.col("i").isNotNull() & F.col("value").isNotNull(), F.struct(F.col("i").cast("int").alias("i"), "value"))
    collected = values.groupBy("symbol").agg(F.collect_set(known).alias("known"))
    collected.select("symbol", F.col("known.i").alias("rows"), F.col("known.value").alias("values")).write.parquet(f"{base}/series")
    series = spark.read.parquet(f"{base}/series")
    level = values.where(F.col("i") < layout.n_train).agg(F.avg("value")).first()[0] or 0.0
    products = inner_products(series, layout, level)
    train, val, test = (layout.starts[s] for s in ("train", "val", "test"))

    shared = spark.sparkContext.broadcast(products)

    def validate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        squares, cross = np.zeros(len(penalties)), centred_products(shared.value, train, val)
        candidates = [cross @ solver(shared.value, train, penalty) for penalty in penalties]
        for batch in batches:
            for i, v in zip(batch["rows"], batch["values"]):
                channel = _Channel(i, v, layout, level)
                y, start, actual = channel.outputs(), channel.levels(val)[:, None], channel.futures(val)
                for k, candidate in enumerate(candidates):
                    squares[k] += np.nansum((start + channel.std * (candidate @ y + y.mean(axis=0)) - actual) ** 2)
        yield pd.DataFrame({"penalty": range(len(penalties)), "squares": squares})

    errors = series.mapInPandas(validate, "penalty int, squares double").groupBy("penalty").agg(F.sum("squares").alias("squares"))
    best = errors.orderBy("squares", F.desc("penalty")).first()["penalty"]

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        solve = solver(shared.value, train, penalties[best])
        for batch in batches:
            for symbol, i, v in batch.itertuples(index=False, name=None):
                channel = _Channel(i, v, layout, level)
                y = channel.outputs()
                yield pd.DataFrame([(symbol, penalties[best], channel.std, y.mean(axis=0), (solve @ y).ravel())],
                                   columns=["symbol", "penalty", "scale", "intercept", "coefficients"])

    series.mapInPandas(fit, "symbol string, penalty double, scale double, intercept array<double>, coefficients array<double>").write.parquet(
        f"{base}/model")

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cross = centred_products(shared.value, train, test)
        for batch in batches:
            for symbol, i, v, scale, intercept, coefficients in batch.itertuples(index=False, name=None):
                channel = _Channel(i, v, layout, level)
                change = cross @ coefficients.reshape(-1, pred_len) + intercept
                yield pd.DataFrame({
                    "window_id": np.repeat(test - test[0], pred_len), "step": np.tile(np.arange(1, pred_len + 1), len(test)), "symbol": symbol,
                    "i": (test[:, None] + seq_len + np.arange(pred_len)).ravel(),
                    "pred": (channel.levels(test)[:, None] + scale * change).ravel(), "actual": channel.futures(test).ravel(),
                })

    fitted = series.join(spark.read.parquet(f"{base}/model"), "symbol").select("symbol", "rows", "values", "scale", "intercept", "coefficients")
    found = fitted.mapInPandas(forecast, "window_id long, step int, symbol string, i int, pred double, actual double")
    return found.withColumn("actual", F.nullif(F.col("actual"), F.lit(float("nan"))))


def market_forecast(spark: SparkSession, market_index: DataFrame, prices: DataFrame, base: str) -> DataFrame:
    """Forecast the logarithm of every stock's traded value over the trading days after each test window."""
    from tessera.plans.market import trading_calendar

    calendar = trading_calendar(market_index).select("trade_date", F.col("day_index").cast("int").alias("i"))
    values = prices.select("trade_date", "symbol", F.log1p(F.col("traded_value").cast("double")).alias("value")).join(
        calendar, "trade_date", "left").select("symbol", "i", "value")
    found = wide_forecast(spark, values, calendar.count(), base)
    return found.join(calendar, "i").select("window_id", "step", "symbol", "trade_date", "pred", "actual")
