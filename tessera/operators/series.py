"""Row positions and sliding windows over long ordered series.

A window partitioned by series runs each series in one task. Here a single
series may hold a large share of all rows, so:

* :func:`row_positions` numbers rows 0..N-1 per series with a global range
  sort, which spreads even one series over many partitions, plus a small
  table of per-(series, partition) counts turned into offsets.
* :func:`sliding_arrays` cuts each series into blocks of ``block_rows``
  rows and copies the ``width - 1`` rows after each block's end into it, so
  every window of ``width`` rows lies inside one block and is a slice of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir


def row_positions(df: DataFrame, key: Sequence[str], order: Sequence[str | Column], pos: str = "i",
                  count: str | None = "n_rows") -> DataFrame:
    """Add the 0-based position of each row in its key's ``order`` (and the
    key's row count). Rows must be unique in (key, order).

    The sort is a range-partitioned global sort; inside each sorted partition
    ``monotonically_increasing_id`` runs in row order, so a row's position is
    the rows of its key in earlier partitions plus its distance from the key's
    first row in its own partition. The offsets come from a table with one row
    per (key, partition).

    Partition ids and row ids are only stable within one evaluation, and the
    sort is read twice (for the offsets and for the rows), so the tagged sort
    is checkpointed to the shared checkpoint folder first; this also cuts the
    lineage, so a lost executor never recomputes different positions.
    """
    key = list(key)
    shared_dir(df.sparkSession)
    orders = [F.col(o) if isinstance(o, str) else o for o in order]
    ordered = df.orderBy(*[F.col(k) for k in key], *orders)
    tagged = ordered.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}).checkpoint(eager=True)
    parts = tagged.groupBy(*key, "_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *key, "_pid", "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*key)).alias("_n"),
    )
    out = tagged.join(parts, [*key, "_pid"], "inner")
    out = out.withColumn(pos, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("bigint"))
    if count:
        out = out.withColumn(count, F.col("_n").cast("bigint"))
    return out.drop("_pid", "_mid", "_first", "_off", "_n")


def blocked_rows(
    split_rows: DataFrame,
    key: Sequence[str],
    width: int,
    block_rows: int,
    values: Sequence[Column],
    pos: Column | None = None,
    count: Column | None = None,
) -> DataFrame:
    """Rows tagged with the blocks whose windows of ``width`` rows use them.

    Positions ``_j`` are 0-based within ``key`` (default ``i - split_lo``) and
    ``_last`` is the last window start (default ``split_n - width``). A row
    appears once in its own block ``_j div block_rows`` and again in each
    earlier block whose windows reach it, so a block holds every row its
    windows need.
    """
    if block_rows < 1:
        raise ValueError("block_rows must be positive")
    j = pos if pos is not None else F.col("i") - F.col("split_lo")
    last = count if count is not None else F.col("split_n") - F.lit(width)
    own = F.floor(j / F.lit(block_rows))
    reach = F.sequence(F.greatest(F.floor((j - F.lit(width - 1)) / F.lit(block_rows)), F.lit(0)).cast("bigint"), own.cast("bigint"))
    return split_rows.select(*key, j.cast("bigint").alias("_j"), last.cast("bigint").alias("_last"),
                             F.explode(reach).alias("_blk"), *values)


def sliding_arrays(
    df: DataFrame,
    key: Sequence[str],
    pos: str,
    values: dict[str, Column],
    width: int,
    last_start: Column,
    block_rows: int = 4096,
) -> DataFrame:
    """One row per window start ``s`` with ``0 <= s <= last_start``: for each
    name in ``values`` the array of that expression over rows [s, s + width).

    ``pos`` is the consecutive 0-based row position within ``key`` and
    ``last_start`` a per-row expression (e.g. from the key's row count).
    Output columns: the key, ``start`` and one array column per value.
    """
    key = list(key)
    names = {name: f"_v_{name}" for name in values}
    rows = blocked_rows(df, key, width, block_rows, [v.alias(names[name]) for name, v in values.items()],
                        pos=F.col(pos), count=last_start)
    # A block's rows are gathered once; each of its windows is a slice of them.
    blocks = rows.groupBy(*key, "_blk").agg(
        F.max("_last").alias("_last"), F.sort_array(F.collect_list(F.struct("_j", *names.values()))).alias("_rows"))
    first = F.col("_blk") * F.lit(block_rows)
    end = F.least(F.col("_last"), first + F.lit(block_rows - 1))
    starts = blocks.where(first <= end).select(
        *key, first.alias("_first"), *[F.col(f"_rows.{v}").alias(v) for v in names.values()], F.explode(F.sequence(first, end)).alias("start"))
    at = (F.col("start") - F.col("_first") + F.lit(1)).cast("int")
    return starts.select(*key, "start", *[F.slice(v, at, width).alias(name) for name, v in names.items()])
