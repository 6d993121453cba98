"""Forecasting data work over many multichannel series at once.

Every step is keyed by ``series_id``, so all series run in parallel. Row
positions come from :func:`tessera.operators.series.row_positions` and are
written with the cleaned series table; windows are built per block of a
series, so a very long series still spreads over many tasks. Statistics
(scaling, metrics) are grouped aggregates, combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import calendar as cal
from tessera.functions.scalars import finite
from tessera.operators.series import row_positions, sliding_arrays
from tessera.sources.schemas import METER_CHANNELS, METER_TARGET

SERIES = "series_id"
TS = "ts"
CHANNELS = list(METER_CHANNELS)
TARGET = METER_TARGET
SPLITS = ("train", "val", "test")

# Frequency of a series, recognised from a marker in its id.
SERIES_FREQUENCIES = (("-q", "15min"), ("-h", "h"))
# Rows in a thirty-day month at each series frequency.
MONTH_ROWS = (("-q", 2880), ("-h", 720))


def by_series_id(rules, default=None) -> Column:
    expr = F.lit(default)
    for marker, value in reversed(rules):
        expr = F.when(F.col(SERIES).contains(marker), F.lit(value)).otherwise(expr)
    return expr


def series_mark(ts: Column) -> Column:
    """Scaled calendar features of ``ts`` at its series' frequency."""
    expr = F.lit(None).cast("array<double>")
    for marker, freq in reversed(SERIES_FREQUENCIES):
        expr = F.when(F.col(SERIES).contains(marker), cal.scaled_mark(ts, freq)).otherwise(expr)
    return expr


def clean_series(raw: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """One row per (series_id, ts): NaN and infinities become NULL, then each
    channel is the mean of its non-NULL values among the key's rows."""
    cleaned = raw.select(SERIES, TS, *[finite(c).alias(c) for c in channels])
    if not channels:
        return cleaned.distinct()
    return cleaned.groupBy(SERIES, TS).agg(*[F.avg(c).alias(c) for c in channels])


def index_series(clean: DataFrame) -> DataFrame:
    """Add ``i`` (0-based position in ts order) and ``n_rows`` per series."""
    return row_positions(clean, [SERIES], [TS], "i", "n_rows")


def load_series(spark: SparkSession, raw: DataFrame, path: str, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Clean and index the series, write them to ``path`` and read them back.

    The write fixes the positions (computed with a range sort and row ids)
    and cuts the lineage for every later step.
    """
    index_series(clean_series(raw, channels)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def select_features(series: DataFrame, mode: str = "M", target: str = TARGET, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Columns for modelling: key, ts, then the channels with the target last
    (modes M and MS) or the target alone (mode S)."""
    mode = mode.upper()
    if mode not in ("M", "S", "MS"):
        raise ValueError("mode must be M, S or MS")
    feats = [target] if mode == "S" else [c for c in channels if c != target] + [target]
    return series.select(SERIES, TS, *feats)


def _split_ranges(lo_hi: list[tuple[str, Column, Column]]) -> Column:
    return F.array(*[F.struct(F.lit(name).alias("split"), lo.alias("lo"), hi.alias("hi")) for name, lo, hi in lo_hi])


def _explode_splits(series: DataFrame, ranges: Column) -> DataFrame:
    i = F.col("i")
    member = F.filter(ranges, lambda s: (i >= s["lo"]) & (i < s["hi"]))
    return series.withColumn("_s", F.explode(member)).withColumns(
        {"split": F.col("_s.split"), "split_lo": F.col("_s.lo"), "split_n": F.least(F.col("_s.hi"), F.col("n_rows")) - F.col("_s.lo")}
    ).drop("_s")


def split_ratio(series: DataFrame, seq_len: int = 96, train: float = 0.7, test: float = 0.2) -> DataFrame:
    """Train, validation and test rows by shares of each series; the later two
    start ``seq_len`` rows early, so their rows also appear in the earlier split.
    Split sizes truncate products taken in double precision."""
    n = F.col("n_rows")
    n_train = F.floor(n.cast("double") * F.lit(float(train))).cast("bigint")
    n_test = F.floor(n.cast("double") * F.lit(float(test))).cast("bigint")
    n_val = n - n_train - n_test
    L = F.lit(seq_len)
    ranges = _split_ranges([
        ("train", F.lit(0).cast("bigint"), n_train),
        ("val", F.greatest(n_train - L, F.lit(0)).cast("bigint"), (n_train + n_val).cast("bigint")),
        ("test", F.greatest(n - n_test - L, F.lit(0)).cast("bigint"), n.cast("bigint")),
    ])
    return _explode_splits(series, ranges)


def split_fixed(series: DataFrame, seq_len: int = 96, months: tuple[int, int, int] = (12, 16, 20)) -> DataFrame:
    """Train, validation and test rows by fixed borders of thirty-day months
    (12, 16 and 20 months of rows by default); later rows are unused."""
    month = by_series_id(MONTH_ROWS).cast("bigint")
    b1, b2, b3 = (month * F.lit(m) for m in months)
    L = F.lit(seq_len)
    ranges = _split_ranges([
        ("train", F.lit(0).cast("bigint"), b1),
        ("val", (b1 - L).cast("bigint"), b2),
        ("test", (b2 - L).cast("bigint"), b3),
    ])
    return _explode_splits(series, ranges)


def split_by_date(panel: DataFrame, cutoff: Column | object) -> DataFrame:
    """'train' before ``cutoff``, 'test' from it on."""
    c = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    return panel.withColumn("split", F.when(F.col("trade_date") < c, F.lit("train")).otherwise(F.lit("test")))


def channel_stats(rows: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Per series, mean and population standard deviation of each channel."""
    aggs = []
    for c in channels:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    return rows.groupBy(SERIES).agg(*aggs)


def minmax_stats(rows: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    aggs = []
    for c in channels:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    return rows.groupBy(SERIES).agg(*aggs)


def standard_scale(rows: DataFrame, stats: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """``(x - mean) / std`` per series and channel; std 0 gives NULL."""
    joined = rows.join(stats, SERIES, "left")
    scaled = {c: F.try_divide(F.col(c) - F.col(f"{c}__mean"), F.col(f"{c}__std")) for c in channels}
    return joined.withColumns(scaled).drop(*[c for c in stats.columns if "__" in c])


def inverse_scale(rows: DataFrame, stats: DataFrame, channels: Sequence[str], fitted: Sequence[str] = CHANNELS,
                  target: str = TARGET) -> DataFrame:
    """``x * std + mean`` with the statistics of each channel; when the frame
    holds fewer channels than were fitted, the target's statistics are used."""
    joined = rows.join(stats, SERIES, "left")
    use_target = len(channels) < len(fitted)
    out = {}
    for c in channels:
        src = target if use_target else c
        out[c] = F.col(c) * F.col(f"{src}__std") + F.col(f"{src}__mean")
    return joined.withColumns(out).drop(*[c for c in stats.columns if "__" in c])


def minmax_scale(rows: DataFrame, stats: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """``(x - min) / (max - min)`` per series and channel; a flat channel gives NULL."""
    joined = rows.join(stats, SERIES, "left")
    scaled = {c: F.try_divide(F.col(c) - F.col(f"{c}__min"), F.col(f"{c}__max") - F.col(f"{c}__min")) for c in channels}
    return joined.withColumns(scaled).drop(*[c for c in stats.columns if "__" in c])


def train_scaled_splits(series: DataFrame, seq_len: int = 96, channels: Sequence[str] = CHANNELS):
    """Ratio splits with channels standardized by each series' train rows.

    Returns (split rows with scaled channels, statistics)."""
    splits = split_ratio(series, seq_len)
    stats = channel_stats(splits.where(F.col("split") == "train"), channels)
    return standard_scale(splits, stats, channels), stats


def forecast_windows(
    split_rows: DataFrame,
    seq_len: int = 96,
    label_len: int = 48,
    pred_len: int = 24,
    channels: Sequence[str] = CHANNELS,
    block_rows: int = 4096,
    marks: bool = True,
) -> DataFrame:
    """Encoder and decoder windows of every split, stride 1.

    For a split of ``n`` rows, window ``w`` runs over split rows
    ``[w, w + seq_len + pred_len)``: ``x`` is the first ``seq_len`` rows and
    ``y`` the last ``label_len + pred_len`` of them. Each row is the channel
    vector with NULLs kept; ``x_mark`` and ``y_mark`` are the rows' scaled
    calendar features.
    """
    width = seq_len + pred_len
    j = F.col("i") - F.col("split_lo")
    rows = split_rows.withColumn("_j", j)
    values = {"_rows": F.array(*[F.col(c).cast("double") for c in channels])}
    if marks:
        values["_marks"] = series_mark(F.col(TS))
    last = F.col("split_n") - F.lit(width)
    win = sliding_arrays(rows, [SERIES, "split"], "_j", values, width, last, block_rows)
    first_y = seq_len - label_len + 1
    out = win.select(
        SERIES,
        "split",
        F.col("start").cast("bigint").alias("window_id"),
        F.slice("_rows", 1, seq_len).alias("x"),
        F.slice("_rows", first_y, label_len + pred_len).alias("y"),
        *(
            [F.slice("_marks", 1, seq_len).alias("x_mark"), F.slice("_marks", first_y, label_len + pred_len).alias("y_mark")]
            if marks else []
        ),
    )
    return out


def decoder_input(windows: DataFrame, label_len: int = 48, pred_len: int = 24, padding: int = 0,
                  mode: str = "M", width: int = len(CHANNELS)) -> DataFrame:
    """Decoder input (known label rows, then placeholder rows of zeros or
    ones) and the scored label: y's last ``pred_len`` rows, all channels in
    mode M, the target (last) channel in modes S and MS."""
    if padding not in (0, 1):
        raise ValueError("padding is 0 or 1")
    fill = F.array_repeat(F.array_repeat(F.lit(float(padding)), width), pred_len)
    dec = F.concat(F.slice("y", 1, label_len), fill)
    label = F.slice("y", label_len + 1, pred_len)
    if mode.upper() in ("S", "MS"):
        label = F.transform(label, lambda r: F.slice(r, -1, 1))
    return windows.select(SERIES, "split", "window_id", dec.alias("dec"), label.alias("label"))


def _batch_places(windows: DataFrame, batch_size: int, seed: int) -> DataFrame:
    """The position ``_p`` of each batched window in the order of its series and split."""
    shuffled = F.col("split").isin("train", "val")
    order = F.when(shuffled, F.xxhash64(F.lit(seed), SERIES, "split", "window_id")).otherwise(F.col("window_id"))
    keyed = windows.select(SERIES, "split", "window_id").withColumn("_o", order)
    ranked = row_positions(keyed, [SERIES, "split"], ["_o", "window_id"], "_p", "_n")
    full = F.floor(F.col("_n") / F.lit(batch_size)) * F.lit(batch_size)
    return ranked.where(F.col("_p") < full).select(
        SERIES, "split", "window_id", F.floor(F.col("_p") / F.lit(batch_size)).cast("int").alias("batch_id"), "_p"
    )


def window_batches(windows: DataFrame, batch_size: int = 32, seed: int = 0) -> DataFrame:
    """Batch ids per (series, split): test windows in window order, train and
    validation windows in an order shuffled by ``seed``; the last partial
    batch of each split is dropped."""
    return _batch_places(windows, batch_size, seed).drop("_p")


def write_training_batches(windows: DataFrame, path: str, batch_size: int = 32, seed: int = 0) -> DataFrame:
    """Write the batches of :func:`window_batches` with all that their windows hold, and read them back.

    One row per series, split and batch: ``window_ids`` and, for every other
    column of ``windows``, the list of the windows' values in the same order.
    The files are partitioned by split and hold the batches in order, so a
    trainer reads them as a stream. A batch is all that a task holds at once.
    """
    values = [c for c in windows.columns if c not in (SERIES, "split", "window_id")]
    order = ["split", SERIES, "batch_id"]
    # Dealt by ranges of batches, the windows meet in their batch and the batches in their file at once.
    placed = windows.join(_batch_places(windows, batch_size, seed), [SERIES, "split", "window_id"]).repartitionByRange(*order)
    batches = placed.groupBy(*order).agg(F.sort_array(F.collect_list(F.struct("_p", "window_id", *values))).alias("w"))
    filled = batches.select(SERIES, "split", "batch_id", F.col("w.window_id").alias("window_ids"), *(F.col(f"w.{c}").alias(c) for c in values))
    # A row of a series is part of many windows: plain values in large pages let the compression find the repeats.
    writer = filled.sortWithinPartitions(*order).write.partitionBy("split").option("compression", "zstd")
    writer.option("parquet.enable.dictionary", "false").option("parquet.page.size", str(8 << 20)).parquet(path)
    return windows.sparkSession.read.schema(filled.schema).parquet(path).select(filled.columns)


def future_timestamps(series: DataFrame, horizon: int = 24) -> DataFrame:
    """The next ``horizon`` timestamps after each series' last timestamp, at
    the series' frequency."""
    last = series.groupBy(SERIES).agg(F.max(TS).alias("_last"))
    steps = last.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    ts = F.lit(None).cast("timestamp_ntz")
    for marker, freq in reversed(SERIES_FREQUENCIES):
        ts = F.when(F.col(SERIES).contains(marker), cal.step_after(F.col("_last"), F.col("step"), freq)).otherwise(ts)
    return steps.select(SERIES, F.col("step").cast("int"), ts.alias(TS))


def prediction_window(series: DataFrame, seq_len: int = 96, label_len: int = 48, pred_len: int = 24,
                      channels: Sequence[str] = CHANNELS) -> DataFrame:
    """One sample per series from its last ``seq_len`` rows, scaled with
    statistics of all its rows, with marks reaching into the future steps.
    A series shorter than ``seq_len`` gives no row."""
    stats = channel_stats(series, channels)
    scaled = standard_scale(series, stats, channels)
    tail = scaled.where((F.col("i") >= F.col("n_rows") - F.lit(seq_len)) & (F.col("n_rows") >= F.lit(seq_len)))
    row = F.array(*[F.col(c).cast("double") for c in channels])
    grouped = tail.groupBy(SERIES).agg(
        F.array_sort(F.collect_list(F.struct(F.col("i"), row.alias("r"), series_mark(F.col(TS)).alias("m")))).alias("_rows")
    )
    future = future_timestamps(series, pred_len).groupBy(SERIES).agg(
        F.array_sort(F.collect_list(F.struct(F.col("step"), series_mark(F.col(TS)).alias("m")))).alias("_future")
    )
    out = grouped.join(future, SERIES, "left")
    x = F.transform("_rows", lambda s: s["r"])
    marks = F.transform("_rows", lambda s: s["m"])
    fut = F.transform("_future", lambda s: s["m"])
    first_y = seq_len - label_len + 1
    return out.select(
        SERIES,
        x.alias("x"),
        F.slice(x, first_y, label_len).alias("y"),
        marks.alias("x_mark"),
        F.concat(F.slice(marks, first_y, label_len), fut).alias("y_mark"),
    )


def forecast_pairs(windows: DataFrame, label_len: int = 48, pred_len: int = 24, pred: Column | None = None) -> DataFrame:
    """Long form (series, window, step, channel, pred, actual) of the test
    windows; ``actual`` is y's row ``label_len - 1 + step``. Without ``pred``
    the forecast is persistence: the last x row's value."""
    w = windows.where(F.col("split") == "test")
    steps = w.select(SERIES, "window_id", "x", "y", F.posexplode(F.slice("y", label_len + 1, pred_len)).alias("_h", "_actual_row"))
    cells = steps.select(
        SERIES, "window_id", (F.col("_h") + 1).cast("int").alias("step"),
        F.element_at("x", -1).alias("_last_x"), "_actual_row",
    ).select(SERIES, "window_id", "step", F.posexplode(F.arrays_zip("_last_x", "_actual_row")).alias("channel", "_z"))
    return cells.select(
        SERIES, "window_id", "step", F.col("channel").cast("int"),
        F.col("_z._last_x").alias("pred"), F.col("_z._actual_row").alias("actual"),
    )


def error_metrics(pairs: DataFrame, by: Sequence[str] = (SERIES,)) -> DataFrame:
    """MAE, MSE, RMSE, MAPE and MSPE over non-NULL (pred, actual) pairs; MAPE
    and MSPE are NULL when any actual is 0."""
    p = pairs.where(F.col("pred").isNotNull() & F.col("actual").isNotNull())
    e = F.col("pred") - F.col("actual")
    zero = F.max((F.col("actual") == 0).cast("int")) > 0
    rel = F.try_divide(e, F.col("actual"))
    out = p.groupBy(*by).agg(
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.when(zero, F.lit(None)).otherwise(F.avg(F.abs(rel))).cast("double").alias("mape"),
        F.when(zero, F.lit(None)).otherwise(F.avg(rel * rel)).cast("double").alias("mspe"),
    )
    return out.select(*by, "mae", "mse", F.sqrt("mse").alias("rmse"), "mape", "mspe")


def metric_rse(pairs: DataFrame, by: Sequence[str] = (SERIES,)) -> DataFrame:
    """Root relative squared error: sqrt(sum e^2) / sqrt(sum (actual - mean)^2)."""
    p = pairs.where(F.col("pred").isNotNull() & F.col("actual").isNotNull())
    e = F.col("pred") - F.col("actual")
    out = p.groupBy(*by).agg(F.sum(e * e).alias("_se"), (F.var_pop("actual") * F.count(F.lit(1))).alias("_ss"))
    return out.select(*by, F.try_divide(F.sqrt("_se"), F.sqrt("_ss")).alias("rse"))


def metric_corr(pairs: DataFrame) -> DataFrame:
    """Per series and step: per channel ``sum(a*b) / sqrt(sum(a^2 * b^2))`` of
    actual and prediction centred over windows, averaged over channels."""
    p = pairs.where(F.col("pred").isNotNull() & F.col("actual").isNotNull())
    cell = [SERIES, "step", "channel"]
    means = p.groupBy(*cell).agg(F.avg("actual").alias("_ma"), F.avg("pred").alias("_mp"))
    c = p.join(means, cell).select(*cell, (F.col("actual") - F.col("_ma")).alias("a"), (F.col("pred") - F.col("_mp")).alias("b"))
    score = c.groupBy(*cell).agg(
        F.try_divide(F.sum(F.col("a") * F.col("b")), F.sqrt(F.sum(F.col("a") * F.col("a") * F.col("b") * F.col("b")))).alias("score")
    )
    return score.groupBy(SERIES, "step").agg(F.avg("score").alias("corr"))
