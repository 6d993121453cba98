"""Repair of short gaps in meter series.

Missing rows are added and missing values interpolated, both only across gaps
up to a limit. So a row depends on nothing farther away than that limit, and a
series is worked on in blocks of time that also see the limit's length before
and after them: a long series spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import clock_micros, clock_time
from tessera.plans.forecast import CHANNELS, SERIES, TS

HOUR = 3_600_000_000
BLOCK = 30 * 24 * HOUR


def _block(time: Column) -> Column:
    return F.floor(time / F.lit(BLOCK))


def series_steps(series: DataFrame) -> DataFrame:
    """Each series' most frequent distance between successive times, in microseconds; the smallest on a tie."""
    times = series.select(SERIES, clock_micros(TS).alias("t")).withColumn("block", _block(F.col("t")))
    inside = times.select(SERIES, (F.lead("t").over(Window.partitionBy(SERIES, "block").orderBy("t")) - F.col("t")).alias("step"))
    ends = times.groupBy(SERIES, "block").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    between = ends.select(SERIES, (F.lead("first").over(Window.partitionBy(SERIES).orderBy("block")) - F.col("last")).alias("step"))
    counts = inside.unionByName(between).where("step IS NOT NULL").groupBy(SERIES, "step").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(SERIES).agg(F.min_by("step", F.struct(-F.col("n"), "step")).alias("step"))


def repaired_series(series: DataFrame, max_gap_hours: int = 72, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """The series with its gaps of up to ``max_gap_hours`` closed.

    ``series`` has one row per series and time. Rows are added at whole steps
    between successive rows. A null value, in added and given rows alike, lies
    on the line between the channel's nearest values before and after it, and
    stays null if one is missing or they are farther apart than the limit.
    ``is_added`` marks added rows, ``n_filled`` counts a row's interpolated
    channels. Given values never change.
    """
    gap = max_gap_hours * HOUR
    rows = series.select(SERIES, clock_micros(TS).alias("t"), *channels)
    seen_by = F.sequence(_block(F.col("t") - gap), _block(F.col("t") + gap))
    blocked = rows.withColumn("block", F.explode(seen_by))
    forward = Window.partitionBy(SERIES, "block").orderBy("t")
    backward = Window.partitionBy(SERIES, "block").orderBy(F.desc("t"))

    def nearest(channel: str, window: Window) -> Column:
        return F.last(F.when(F.col(channel).isNotNull(), F.struct("t", F.col(channel).alias("v"))), ignorenulls=True).over(window)

    up_to, beyond = forward.rowsBetween(Window.unboundedPreceding, 0), backward.rowsBetween(Window.unboundedPreceding, -1)
    between = blocked.select(
        SERIES, "block", "t", F.lead("t").over(forward).alias("next"),
        *(nearest(c, up_to).alias(f"{c}_before") for c in channels), *(nearest(c, beyond).alias(f"{c}_after") for c in channels),
    ).where(F.col("block") == _block(F.col("t")))

    has_room = (F.col("next") - F.col("t") <= gap) & (F.col("next") - F.col("t") > F.col("step"))
    added = F.when(has_room, F.sequence(F.col("t") + F.col("step"), F.col("next") - 1, F.col("step")))
    timed = between.join(series_steps(series), SERIES, "left").select(
        "*", F.explode(F.concat(F.array("t"), F.coalesce(added, F.array().cast("array<bigint>")))).alias("at"))

    def value(channel: str) -> Column:
        before, after = F.col(f"{channel}_before"), F.col(f"{channel}_after")
        share = (F.col("at") - before["t"]) / (after["t"] - before["t"])
        on_line = before["v"] + (after["v"] - before["v"]) * share
        return F.when(F.col("at") == before["t"], before["v"]).when(after["t"] - before["t"] <= gap, on_line)

    def is_filled(channel: str) -> Column:
        return (F.col(channel).isNotNull() & (F.col("at") != F.col(f"{channel}_before")["t"])).cast("int")

    filled = timed.select("*", *(value(c).alias(c) for c in channels))
    return filled.select(
        SERIES, clock_time("at").alias(TS), *channels, (F.col("at") != F.col("t")).alias("is_added"),
        sum((F.coalesce(is_filled(c), F.lit(0)) for c in channels), F.lit(0)).alias("n_filled"))


def write_repaired_series(series: DataFrame, path: str, max_gap_hours: int = 72, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Write :func:`repaired_series` as a table and read it back."""
    repaired = repaired_series(series, max_gap_hours, channels)
    repaired.write.parquet(path)
    return series.sparkSession.read.schema(repaired.schema).parquet(path)
