"""Per-symbol model inputs and a moving-average crossover strategy.

Both run on windows partitioned by symbol; a symbol's rows are bounded by
the number of trading days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.series import sliding_arrays

SEQUENCE_FEATURES = (
    "market_code", "index_close", "index_return", "index_volume", "index_value", "index_cap",
    "par_value", "adj_close", "return_pct", "adj_volume", "traded_value", "market_cap",
)


def next_step_sequences(panel: DataFrame, seq_len: int = 60, target: str = "adj_close",
                        features=SEQUENCE_FEATURES, block_rows: int = 4096) -> DataFrame:
    """Per symbol, samples of ``seq_len`` consecutive rows (each row the
    feature vector as doubles, NULLs kept) with the next row's ``target``.
    Samples never cross symbols; a symbol with at most ``seq_len`` rows gives none."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    indexed = panel.withColumns({
        "_i": (F.row_number().over(w) - 1).cast("bigint"),
        "_n": F.count(F.lit(1)).over(Window.partitionBy("symbol")),
    })
    values = {
        "_x": F.array(*[F.col(c).cast("double") for c in features]),
        "_t": F.array(F.col(target).cast("double")),
        "_d": F.col("trade_date"),
    }
    win = sliding_arrays(indexed, ["symbol"], "_i", values, seq_len + 1, F.col("_n") - F.lit(seq_len + 1), block_rows)
    return win.select(
        "symbol",
        F.col("start").cast("bigint").alias("i"),
        F.element_at("_d", 1).alias("start_date"),
        F.slice("_x", 1, seq_len).alias("x"),
        F.element_at(F.element_at("_t", seq_len + 1), 1).alias("y"),
    )


def _last_nonzero_before(c: Column, w) -> Column:
    return F.last(F.nullif(c, F.lit(0)), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))


def sma_crossover(panel: DataFrame, fast: int = 20, slow: int = 50, cash: float = 1_000_000.0,
                  stake: float = 3_000_000.0) -> DataFrame:
    """Crossings of the fast and slow means of adjusted close, and the value
    of a long-only position held from an up-cross to the next down-cross.

    Rows with a close and positive volume only. The cross compares the sign of
    ``fast - slow`` with its latest earlier non-zero value. The position is
    bought and sold at the adjusted open of the row after a cross; value is
    ``cash + stake * (closed profits + open profit)``, with no cash check.
    """
    rows = panel.where(F.col("adj_close").isNotNull() & (F.col("volume") > 0))
    w = Window.partitionBy("symbol").orderBy("trade_date")

    def mean_of(n):
        frame = w.rowsBetween(-(n - 1), 0)
        return F.when(F.count("adj_close").over(frame) == n, F.avg("adj_close").over(frame))

    rows = rows.withColumns({"sma_fast": mean_of(fast), "sma_slow": mean_of(slow)})
    rows = rows.withColumn("_d", F.col("sma_fast") - F.col("sma_slow"))
    prev_d = _last_nonzero_before(F.col("_d"), w)
    cross = (
        F.when(F.col("_d").isNull(), F.lit(None))
        .when((F.col("_d") > 0) & (prev_d < 0), F.lit(1))
        .when((F.col("_d") < 0) & (prev_d > 0), F.lit(-1))
        .otherwise(F.lit(0))
    )
    rows = rows.withColumn("cross", cross.cast("tinyint"))
    held = F.when(_last_nonzero_before(F.col("cross"), w) == 1, F.lit(1)).otherwise(F.lit(0))
    rows = rows.withColumn("holding", held.cast("tinyint"))
    prev_holding = F.coalesce(F.lag("holding").over(w), F.lit(0))
    rows = rows.withColumns({
        "_entry": (F.col("holding") == 1) & (prev_holding == 0),
        "_exit": (F.col("holding") == 0) & (prev_holding == 1),
    })
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_entry_open", F.last(F.when(F.col("_entry"), F.col("adj_open")), ignorenulls=True).over(running))
    exit_profit = F.when(F.col("_exit"), F.col("adj_open") - F.lag("_entry_open").over(w)).otherwise(F.lit(0.0))
    rows = rows.withColumn("_closed", exit_profit)
    rows = rows.withColumn("_realized", F.sum("_closed").over(running))
    open_profit = F.when(F.col("holding") == 1, F.col("adj_close") - F.col("_entry_open")).otherwise(F.lit(0.0))
    value = F.lit(cash) + F.lit(stake) * (F.col("_realized") + open_profit)
    return rows.select("trade_date", "symbol", "sma_fast", "sma_slow", "cross", "holding", value.alias("value"))
