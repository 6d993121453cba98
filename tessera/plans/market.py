"""The daily market panel: headline index, eligible listings and daily bars.

Plan shape. The index table holds two headline rows per trading day, however
many symbols there are, so it is broadcast. Listings and bars go to
their symbol's partition, where they meet: the par value basis and later the
rolling features all keep that partitioning, so the wide panel itself is
never shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.config import (
    COMMON_SHARE_CLASS,
    ELIGIBLE_MARKETS,
    EQUITY_SECURITY_TYPE,
    HEADLINE_INDEXES,
    NO_PAR_VALUE,
)
from tessera.functions.scalars import integer_par
from tessera.sources.schemas import PRICE_NAMES, RETURN_WINDOWS

MARKET_MEASURES = ["market_market_cap", "market_traded_value", "market_return"] + [
    f"market_return_{n}" for n in RETURN_WINDOWS
]


def _market_code() -> Column:
    (kospi_name, kospi), (kosdaq_name, kosdaq) = HEADLINE_INDEXES.items()
    return F.when(F.col("index_name") == kospi_name, F.lit(kospi)).otherwise(F.lit(kosdaq))


def headline_rows(market_index: DataFrame) -> DataFrame:
    """Rows of the two headline indexes only."""
    return market_index.where(F.col("index_name").isin(*HEADLINE_INDEXES))


def market_index_prepare(market_index: DataFrame, windows=RETURN_WINDOWS) -> DataFrame:
    """Headline index rows keyed by (trade_date, market) with prefixed measures."""
    return headline_rows(market_index).select(
        "trade_date",
        _market_code().alias("market"),
        F.col("market_cap").alias("market_market_cap"),
        F.col("traded_value").alias("market_traded_value"),
        F.col("return_pct").alias("market_return"),
        *[F.col(f"return_{n}").alias(f"market_return_{n}") for n in windows],
    )


def trading_calendar(market_index: DataFrame) -> DataFrame:
    """Distinct headline trading dates with their 0-based position.

    The calendar holds one row per trading day, a few thousand rows, so the
    global ordering window runs on a small frame.
    """
    dates = headline_rows(market_index).select("trade_date").distinct()
    return dates.select(
        "trade_date", (F.row_number().over(Window.orderBy("trade_date")) - 1).cast("int").alias("day_index")
    )


def nth_latest_date(market_index: DataFrame, n: int = 240) -> DataFrame:
    """One row: the n-th most recent trading date (the latest is 1st), NULL when
    the calendar has fewer than n dates."""
    dates = headline_rows(market_index).select("trade_date").distinct()
    ranked = dates.select("trade_date", F.row_number().over(Window.orderBy(F.col("trade_date").desc())).alias("_k"))
    return ranked.agg(F.max(F.when(F.col("_k") == n, F.col("trade_date"))).alias("cutoff_date"))


def market_totals(prepared: DataFrame) -> DataFrame:
    """Per trading date, total cap and traded value of the headline markets,
    summed from index rows; an all-NULL sum is 0."""
    return prepared.groupBy("trade_date").agg(
        F.coalesce(F.sum("market_market_cap"), F.lit(0)).cast("bigint").alias("total_market_cap"),
        F.coalesce(F.sum("market_traded_value"), F.lit(0)).cast("bigint").alias("total_traded_value"),
    )


def eligible_filter() -> Column:
    """Common equity on KOSPI or KOSDAQ with a par value (per row)."""
    return (
        (F.col("security_type") == EQUITY_SECURITY_TYPE)
        & (F.col("share_class") == COMMON_SHARE_CLASS)
        & (F.col("par_value") != NO_PAR_VALUE)
        & F.col("market").isin(*ELIGIBLE_MARKETS)
    )


def eligible_universe(
    listings: DataFrame,
    market_index: DataFrame | None = None,
    start: dt.date | Column | None = None,
    end: dt.date | Column | None = None,
) -> DataFrame:
    """Listing rows of common equity with a par value on KOSPI or KOSDAQ,
    listed by ``end`` and dated from ``start``.

    Without explicit bounds the range is the first and last headline trading
    date, evaluated as scalar subqueries inside the plan rather than collected.
    """
    if (start is None or end is None) and market_index is None:
        raise ValueError("give start and end, or the index table to take them from")
    if start is None or end is None:
        dates = headline_rows(market_index)
        start = dates.select(F.min("trade_date")).scalar() if start is None else start
        end = dates.select(F.max("trade_date")).scalar() if end is None else end
    start_c = start if isinstance(start, Column) else F.lit(start)
    end_c = end if isinstance(end, Column) else F.lit(end)
    return listings.where(eligible_filter() & (F.col("listing_date") <= end_c) & (F.col("trade_date") >= start_c))


def distinct_prices(prices: DataFrame) -> DataFrame:
    """One bar per (trade_date, symbol); repeated bars are identical copies."""
    return prices.dropDuplicates(["trade_date", "symbol"])


def semi_join_symbols(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Bars whose symbol has at least one row in ``universe``, each bar once.

    The list of listed symbols is broadcast, so the bars stay where they are.
    """
    return bars.join(F.broadcast(universe.select("symbol").distinct()), "symbol", "left_semi")


def latest_par_value(universe: DataFrame) -> DataFrame:
    """Per symbol, the integer par of its latest row and that row's date.

    ``max_by`` is an aggregate with a map-side partial step, so a symbol's rows
    never have to meet in one task.
    """
    return universe.groupBy("symbol").agg(
        F.max_by(integer_par("par_value"), F.col("trade_date")).alias("adj_par_value"),
        F.max("trade_date").alias("as_of_date"),
    )


def exclude_no_par_symbols(listings: DataFrame) -> DataFrame:
    """Common equity rows on KOSPI or KOSDAQ, minus the whole history of every
    symbol that ever had no par value."""
    base = listings.where(
        (F.col("security_type") == EQUITY_SECURITY_TYPE)
        & (F.col("share_class") == COMMON_SHARE_CLASS)
        & F.col("market").isin(*ELIGIBLE_MARKETS)
    )
    no_par = base.where(F.col("par_value") == NO_PAR_VALUE).select("symbol").distinct()
    return base.join(no_par, "symbol", "left_anti")


def by_symbol(rows: DataFrame) -> DataFrame:
    """``rows`` partitioned by symbol, as everything that is joined or computed per symbol shares it.

    With a given number of partitions adaptive execution leaves them as they
    are: the rolling features cost far more than the size of the rows tells.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "symbol")


def with_bars(listed: DataFrame, bars: DataFrame) -> DataFrame:
    """``listed`` with the one bar of each row's date and symbol, NULL where there is none.

    A join on both keys shuffles by both, and the joined rows once more for
    what is computed per symbol. Here both sides go to their symbol's
    partition at once and meet there.
    """
    measures = [c for c in bars.columns if c not in ("trade_date", "symbol")]
    rows = by_symbol(listed.withColumn("_listed", F.lit(True)).unionByName(bars.where("symbol IS NOT NULL"), allowMissingColumns=True))
    so_far = Window.partitionBy("symbol").orderBy("trade_date", "_listed").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def of_last_bar(c: str) -> Column:  # in a struct, as its value may be NULL
        return F.last(F.when(F.col("_listed").isNull(), F.struct(c)), ignorenulls=True).over(so_far)[c]

    rows = rows.withColumns({"_bar_date": of_last_bar("trade_date"), **{c: of_last_bar(c) for c in measures}}).where("_listed")
    same_day = F.col("_bar_date") == F.col("trade_date")
    return rows.withColumns({c: F.when(same_day, F.col(c)) for c in measures}).drop("_listed", "_bar_date")


PANEL_COLUMNS = [
    "trade_date", "symbol", "name", "market", "security_type", "share_class", "segment", "listing_date",
    "par_value", "adj_par_value", "listed_shares", "adj_listed_shares", "open", "high", "low", "close",
    "change", "adj_open", "adj_high", "adj_low", "adj_close", "adj_change", "return_pct", "volume",
    "adj_volume", "traded_value", "market_cap", "market_market_cap", "market_traded_value", "market_return",
]


def adjusted_panel(
    market_index: DataFrame,
    listings: DataFrame,
    prices: DataFrame,
    start=None,
    end=None,
    bars: DataFrame | None = None,
    keep: list[str] | None = None,
    universe: DataFrame | None = None,
    index_join: str = "inner",
) -> DataFrame:
    """The par-adjusted daily panel every feature reads.

    Eligible listings join the headline index on (trade_date, market), keeping
    matches, then the distinct bars on (trade_date, symbol), keeping listed
    days without a bar. ``adj_par_value`` is the par of the symbol's latest
    panel row and ``f = adj_par_value / par_value``: prices and change are
    multiplied by ``f``, volume and listed shares divided by it.

    ``bars`` replaces the distinct bars (for example bars that already carry
    cross-sectional ranks); ``keep`` lists extra columns to carry along,
    such as the index's n-day returns. ``universe`` replaces the eligible
    listing rows (an incremental refresh adds restated histories to them).
    """
    prepared = F.broadcast(market_index_prepare(market_index))
    if universe is None:
        universe = eligible_universe(listings, market_index, start, end)
    bars = distinct_prices(prices) if bars is None else bars
    if index_join == "inner":  # after the shuffle, which need not carry the index's measures then
        panel = with_bars(universe, bars).join(prepared, ["trade_date", "market"], "inner")
    else:
        panel = with_bars(prepared.join(universe, ["trade_date", "market"], "left"), bars)
    whole_history = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    par = integer_par("par_value")
    panel = panel.withColumns({"par_value": par, "adj_par_value": F.last(par).over(whole_history)})
    f = F.try_divide(F.col("adj_par_value").cast("double"), F.col("par_value").cast("double"))
    adjusted = {
        "adj_open": F.col("open") * f,
        "adj_high": F.col("high") * f,
        "adj_low": F.col("low") * f,
        "adj_close": F.col("close") * f,
        "adj_change": F.col("change") * f,
        "adj_volume": F.try_divide(F.col("volume").cast("double"), f),
        "adj_listed_shares": F.try_divide(F.col("listed_shares").cast("double"), f),
    }
    panel = panel.withColumns(adjusted)
    extra = [c for c in (keep or []) if c not in PANEL_COLUMNS]
    return panel.select(*PANEL_COLUMNS, *extra)


TRAINING_COLUMNS = [
    "trade_date", "symbol", "market_code", "index_close", "index_return", "index_volume", "index_value",
    "index_cap", "par_value", "adj_close", "return_pct", "adj_volume", "traded_value", "market_cap",
]


def training_panel(market_index: DataFrame, listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Model-ready daily panel: index values, par value and par-adjusted close
    and volume per (trade_date, symbol), without symbols that ever lacked a par.

    ``market_code`` is the label code of the market among the two headline
    markets in code-point order (KOSDAQ 0, KOSPI 1).
    """
    index_rows = headline_rows(market_index).select(
        "trade_date",
        _market_code().alias("market"),
        F.col("close").alias("index_close"),
        F.col("return_pct").alias("index_return"),
        F.col("volume").alias("index_volume"),
        F.col("traded_value").alias("index_value"),
        F.col("market_cap").alias("index_cap"),
    )
    common = listings.where(
        (F.col("security_type") == EQUITY_SECURITY_TYPE)
        & (F.col("share_class") == COMMON_SHARE_CLASS)
        & F.col("market").isin(*ELIGIBLE_MARKETS)
    ).select("trade_date", "symbol", "market", "par_value")
    joined = index_rows.join(common, ["trade_date", "market"], "inner")
    no_par = joined.where(F.col("par_value") == NO_PAR_VALUE).select("symbol").distinct()
    bars = distinct_prices(prices).select("trade_date", "symbol", "close", "return_pct", "volume", "traded_value", "market_cap")
    panel = joined.join(no_par, "symbol", "left_anti").join(bars, ["trade_date", "symbol"], "left")
    whole_history = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    par = integer_par("par_value")
    panel = panel.withColumns({"par_value": par, "_adj_par": F.last(par).over(whole_history)})
    f = F.try_divide(F.col("_adj_par").cast("double"), F.col("par_value").cast("double"))
    markets = sorted(ELIGIBLE_MARKETS)
    code = F.when(F.col("market") == markets[0], F.lit(0)).when(F.col("market") == markets[1], F.lit(1))
    return panel.select(
        "trade_date",
        "symbol",
        code.cast("int").alias("market_code"),
        "index_close",
        "index_return",
        "index_volume",
        "index_value",
        "index_cap",
        "par_value",
        (F.col("close") * f).alias("adj_close"),
        "return_pct",
        F.try_divide(F.col("volume").cast("double"), f).alias("adj_volume"),
        "traded_value",
        "market_cap",
    )


def listing_age(panel: DataFrame, as_of: dt.date) -> DataFrame:
    """Days from listing date to the run date ``as_of`` for every panel row."""
    return panel.select("trade_date", "symbol", F.datediff(F.lit(as_of), F.col("listing_date")).cast("bigint").alias("listing_age"))


__all__ = [
    "PRICE_NAMES",
    "adjusted_panel",
    "by_symbol",
    "distinct_prices",
    "eligible_universe",
    "exclude_no_par_symbols",
    "latest_par_value",
    "listing_age",
    "market_index_prepare",
    "market_totals",
    "nth_latest_date",
    "semi_join_symbols",
    "trading_calendar",
    "training_panel",
]
