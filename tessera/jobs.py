"""Entry points of the library's jobs.

Each function takes a session and the folder holding the input tables
(``market_index``, ``listings``, ``prices``, ``price_revisions``, ``filings``,
``meter_series`` as Parquet) and returns the job's result as a DataFrame.
Jobs that write (tables, streams, model runs) write under a fresh folder in
the session's shared checkpoint folder and return what they wrote, read back.
Parameters that a scheduler would pass are module constants here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.config import FeatureConfig
from tessera.functions import calendar as cal
from tessera.functions import scalars as S
from tessera.operators import keyed, ridge
from tessera.operators.backtest import compare_forecasters
from tessera.operators.ema import with_indicators
from tessera.plans import baselines as BL
from tessera.plans import features as FE
from tessera.plans import forecast as FC
from tessera.plans import market as M
from tessera.plans import outcomes as OC
from tessera.plans import refresh as RF
from tessera.plans import revisions as RV
from tessera.plans import statements as SM
from tessera.plans import strategy as ST
from tessera.plans.peers import return_peers as closest_peers
from tessera.plans.series_repair import write_repaired_series
from tessera.session import new_work_path
from tessera.sources import sinks
from tessera.sources import tables as TB
from tessera.sources.schemas import FILING_KEY, METER_CHANNELS, PRICE_NAMES, PRICES
from tessera.streaming import revisions as SR

CONFIG = FeatureConfig()
# Fixed run parameters of the registered jobs.
RUN_TS = dt.datetime(2025, 1, 2, 9, 0, 0)
UPLOAD_DATE = dt.date(2020, 7, 1)
LAST_STORED = dt.date(2024, 6, 28)
RESTATE_CUTOFF = UPLOAD_DATE - dt.timedelta(days=1)
SCAN_START, SCAN_END = dt.date(2020, 1, 1), dt.date(2020, 12, 31)
COUNT_START, COUNT_END = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
SEQ_LEN, LABEL_LEN, PRED_LEN = 96, 48, 24
LAMBDAS = (0.1, 1.0, 10.0)
RUN_ID = "run-0001"
BATCH_SEED = 7
RANKED_FEATURES = ["cap_rank", "close_ma_120_disparity", "return_240", "volatility_60", "sharpe_240", "turnover_5"]


def _inputs(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [TB.read_input(spark, root, n) for n in names]


def _market(spark, root):
    return _inputs(spark, root, "market_index", "listings", "prices")


def _today() -> dt.date:
    return dt.date.today()


# ---------------------------------------------------------------- market panel

def market_index_prepare(spark: SparkSession, root: str) -> DataFrame:
    """Headline index rows keyed by (trade_date, market) with prefixed measures."""
    return M.market_index_prepare(TB.read_input(spark, root, "market_index"))


def eligible_universe(spark: SparkSession, root: str) -> DataFrame:
    """Eligible listing rows over the index's date range."""
    mi, li = _inputs(spark, root, "market_index", "listings")
    return M.eligible_universe(li, mi)


def adjusted_panel(spark: SparkSession, root: str) -> DataFrame:
    """The par-adjusted panel of index, eligible listings and bars."""
    mi, li, pr = _market(spark, root)
    return M.adjusted_panel(mi, li, pr)


def market_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total cap and traded value of both headline markets per date."""
    return M.market_totals(M.market_index_prepare(TB.read_input(spark, root, "market_index")))


def latest_par_value(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the par value of its latest eligible row."""
    mi, li = _inputs(spark, root, "market_index", "listings")
    return M.latest_par_value(M.eligible_universe(li, mi))


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Headline trading dates with positions."""
    return M.trading_calendar(TB.read_input(spark, root, "market_index"))


def nth_latest_date(spark: SparkSession, root: str) -> DataFrame:
    """The 240th most recent trading date."""
    return M.nth_latest_date(TB.read_input(spark, root, "market_index"), 240)


def cross_section_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Per-date cap and traded-value ranks of the bars of eligible symbols."""
    mi, li, pr = _market(spark, root)
    return FE.ranked_bars(mi, li, pr).select("trade_date", "symbol", *FE.RANK_COLUMNS)


def floor_integers(spark: SparkSession, root: str) -> DataFrame:
    """Ranks as stored in integer columns: floored, not rounded."""
    ranks = cross_section_ranks(spark, root)
    return ranks.select("trade_date", "symbol", S.floor_to_integer("cap_rank", T.IntegerType()).alias("cap_rank_int"),
                        S.floor_to_integer("value_rank", T.IntegerType()).alias("value_rank_int"))


def listing_age(spark: SparkSession, root: str) -> DataFrame:
    """Days from listing to the run date for every panel row."""
    return M.listing_age(adjusted_panel(spark, root), _today())


def semi_join_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bars of symbols that are eligible on some date."""
    mi, li, pr = _market(spark, root)
    return M.semi_join_symbols(M.distinct_prices(pr), M.eligible_universe(li, mi)).select(*PRICE_NAMES)


def exclude_no_par_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Common equity rows minus every symbol that ever had no par value."""
    return M.exclude_no_par_symbols(TB.read_input(spark, root, "listings")).select("trade_date", "symbol", "par_value")


def training_panel(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready daily panel without symbols that ever lacked a par value."""
    return M.training_panel(*_market(spark, root))


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Codes 0..k-1 of the sorted distinct market values."""
    from tessera.plans.encode import label_codes

    return label_codes(TB.read_input(spark, root, "listings"), "market")


def symbol_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Raw and stored symbol codes of every listed symbol."""
    symbols = TB.read_input(spark, root, "listings").select("symbol").distinct()
    stored = S.stored_symbol("symbol")
    return symbols.select("symbol", stored.alias("stored_symbol"), S.raw_symbol(stored).alias("back"))


# ---------------------------------------------------------------- features

def _feature_panel(spark, root, ranks=False, totals=False):
    mi, li, pr = _market(spark, root)
    return FE.feature_panel(mi, li, pr, ranks=ranks, totals=totals)


def _features(spark, root, columns, indicators=False, totals=False):
    feats = FE.compute_features(_feature_panel(spark, root, totals=totals), CONFIG, indicators=indicators)
    return feats.select("trade_date", "symbol", *columns)


def moving_price_features(spark: SparkSession, root: str) -> DataFrame:
    """Moving averages, rolling highs and lows of adjusted prices and disparities."""
    ns, ms = CONFIG.agg_days, CONFIG.high_low_days
    cols = [f"close_ma_{n}" for n in ns] + [f"close_ma_{n}_disparity" for n in ns]
    cols += [f"high_{m}" for m in ms] + [f"low_{m}" for m in ms]
    cols += [f"high_{m}_disparity" for m in ms] + [f"low_{m}_disparity" for m in ms]
    return _features(spark, root, cols)


def moving_volume_value_features(spark: SparkSession, root: str) -> DataFrame:
    """Moving means and sums of adjusted volume, cap and traded value."""
    cols = []
    for n in CONFIG.agg_days:
        cols += [f"volume_ma_{n}", f"volume_sum_{n}", f"cap_ma_{n}", f"value_ma_{n}", f"value_sum_{n}"]
    return _features(spark, root, cols)


def compound_return_features(spark: SparkSession, root: str) -> DataFrame:
    """Compounded n-row returns and their excess over the market's n-day return."""
    cols = []
    for n in CONFIG.agg_days:
        cols += [f"return_{n}", f"excess_return_{n}"]
    return _features(spark, root, cols)


def risk_return_features(spark: SparkSession, root: str) -> DataFrame:
    """Volatility, annualized return and volatility, and their ratio."""
    cols = []
    for n in CONFIG.agg_days:
        cols += [f"volatility_{n}", f"return_{n}_ann", f"volatility_{n}_ann", f"sharpe_{n}"]
    return _features(spark, root, cols)


def flow_ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """Daily flow ratios against market denominators and own history."""
    cols = ["excess_return", "value_to_market_cap", "value_to_market_value", "value_to_total_cap",
            "value_to_total_value", "volume_surge_1", "volume_surge_5", "turnover_1", "turnover_5",
            "value_vs_prev", "value_vs_ma5"]
    return _features(spark, root, cols, totals=True)


def return_peers(spark: SparkSession, root: str) -> DataFrame:
    """The ten stocks whose excess returns move most like each stock's own."""
    returns = _features(spark, root, ["excess_return"])
    return closest_peers(returns, "excess_return", new_work_path(spark, "return-series"))


def _indicator_panel(spark, root):
    mi, li, pr = _market(spark, root)
    narrow = M.adjusted_panel(mi, li, pr).select("trade_date", "symbol", "adj_close")
    return with_indicators(narrow, "symbol", "trade_date", "adj_close", CONFIG.macd_fast, CONFIG.macd_slow,
                           CONFIG.macd_sign, CONFIG.rsi_window)


def macd_features(spark: SparkSession, root: str) -> DataFrame:
    """MACD line, signal and histogram per symbol."""
    return _indicator_panel(spark, root).select("trade_date", "symbol", "macd", "macd_signal", "macd_hist")


def rsi_features(spark: SparkSession, root: str) -> DataFrame:
    """14-row relative strength index per symbol."""
    return _indicator_panel(spark, root).select("trade_date", "symbol", "rsi")


def stochastic_features(spark: SparkSession, root: str) -> DataFrame:
    """Fast and slow stochastic oscillators."""
    return _features(spark, root, ["fast_k", "fast_d", "slow_k", "slow_d"])


def bollinger_features(spark: SparkSession, root: str) -> DataFrame:
    """20-row Bollinger bands with two population standard deviations."""
    return _features(spark, root, ["bb_mid", "bb_upper", "bb_lower"])


def cross_signals(spark: SparkSession, root: str) -> DataFrame:
    """MACD and stochastic golden and dead crosses."""
    return _features(spark, root, ["macd_cross", "stoch_fast_cross", "stoch_slow_cross"], indicators=True)


def bollinger_breakout(spark: SparkSession, root: str) -> DataFrame:
    """Breakout of adjusted close through the Bollinger bands."""
    return _features(spark, root, ["bb_cross"])


def sma_crossover_backtest(spark: SparkSession, root: str) -> DataFrame:
    """20/50-row moving-average crossings and the value of the held position."""
    return ST.sma_crossover(adjusted_panel(spark, root))


def next_step_sequences(spark: SparkSession, root: str) -> DataFrame:
    """60-row samples per symbol with the next adjusted close as target."""
    return ST.next_step_sequences(training_panel(spark, root), 60)


def split_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Training panel rows split at the 240th most recent trading date."""
    mi = TB.read_input(spark, root, "market_index")
    cutoff = M.nth_latest_date(mi, 240).select("cutoff_date").scalar()
    return FC.split_by_date(training_panel(spark, root), cutoff).select("trade_date", "symbol", "split")


# ---------------------------------------------------------------- feature table

def create_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Create the typed feature table, store the adjusted panel in it, and describe each column with its number of values."""
    path = new_work_path(spark, "daily_features")
    sinks.versioned_insert(spark, adjusted_panel(spark, root), path, FE.feature_table_schema(CONFIG), RUN_TS)
    columns = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.lit(bool(f.metadata.get("key"))).alias("is_key"), F.lit(bool(f.metadata.get("version"))).alias("is_version"),
                 F.count(f.name).alias("n_values"))
        for i, f in enumerate(sinks.table_schema(spark, path).fields)]
    return sinks.read_table(spark, path).agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def _stored_features(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Run a full refresh into a new feature table and read the newest rows, or some of their columns."""
    mi, li, pr = _market(spark, root)
    path = new_work_path(spark, "daily_features")
    RF.daily_features_run(spark, mi, li, pr, path, True, RUN_TS, CONFIG, _today()).collect()
    return RF.newest_rows(spark, path, columns)


def daily_features_full(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh into a new feature table; returns the stored rows."""
    return _stored_features(spark, root)


def signal_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Returns after each crossing and breakout signal of the stored feature table."""
    return OC.signal_outcomes(_stored_features(spark, root, ["trade_date", "symbol", *OC.SIGNALS, *OC.outcome_columns()]))


def feature_quintile_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returns over the month after each month's end, by quintile of six stored features."""
    stored = _stored_features(spark, root, ["trade_date", "symbol", *RANKED_FEATURES, *OC.outcome_columns([20])])
    return OC.feature_quintile_returns(stored, RANKED_FEATURES)


def daily_features_incremental(spark: SparkSession, root: str) -> DataFrame:
    """A full run over the data before the upload date, then an incremental
    run over all data; returns the rows the incremental run appended."""
    mi, li, pr = _market(spark, root)
    path = new_work_path(spark, "daily_features")
    before = F.col("trade_date") < F.lit(UPLOAD_DATE)
    RF.daily_features_run(spark, mi.where(before), li.where(before), pr.where(before), path, True, RUN_TS, CONFIG,
                          _today()).collect()
    later = RUN_TS + dt.timedelta(days=1)
    RF.daily_features_run(spark, mi, li, pr, path, False, later, CONFIG, _today()).collect()
    table = sinks.read_table(spark, path)
    return table.where(F.col("_ts") == F.lit(later))


def daily_features_run(spark: SparkSession, root: str) -> DataFrame:
    """One run of the job against a new (absent) target: a forced full run."""
    mi, li, pr = _market(spark, root)
    path = new_work_path(spark, "daily_features")
    return RF.daily_features_run(spark, mi, li, pr, path, False, RUN_TS, CONFIG, _today())


def refresh_range(spark: SparkSession, root: str) -> DataFrame:
    """Mode and date range of an incremental refresh after the last stored date."""
    return RF.refresh_range(TB.read_input(spark, root, "market_index"), False, LAST_STORED, CONFIG.lookback_days)


def restate_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols new since the cut-off or with a changed latest par value."""
    return RF.restate_symbols(TB.read_input(spark, root, "listings"), RESTATE_CUTOFF)


def incremental_write_set(spark: SparkSession, root: str) -> DataFrame:
    """Rows an incremental refresh from the upload date writes."""
    mi, li, pr = _market(spark, root)
    restated = RF.restate_symbols(li, UPLOAD_DATE - dt.timedelta(days=1))
    out = RF.incremental_write_set(M.adjusted_panel(mi, li, pr), restated, UPLOAD_DATE)
    return out.select("trade_date", "symbol", "restated")


def reuse_stored_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Bars of restated symbols before the upload date with the ranks that the
    feature table holds for them (floored ranks, four-decimal percentages)."""
    li, pr = _inputs(spark, root, "listings", "prices")
    stored = _stored_features(spark, root, ["trade_date", "symbol", *FE.RANK_COLUMNS])
    restated = RF.restate_symbols(li, UPLOAD_DATE - dt.timedelta(days=1))
    bars = M.distinct_prices(pr).where(F.col("trade_date") < F.lit(UPLOAD_DATE))
    return RF.reuse_stored_ranks(bars, stored, restated).select("trade_date", "symbol", *PRICE_NAMES[2:], *FE.RANK_COLUMNS)


def versioned_insert(spark: SparkSession, root: str) -> DataFrame:
    """Insert the adjusted panel as one version of a new feature table."""
    path = new_work_path(spark, "daily_features")
    n = sinks.versioned_insert(spark, adjusted_panel(spark, root), path, FE.feature_table_schema(CONFIG), RUN_TS)
    return spark.createDataFrame([(n,)], "rows_written bigint")


# ---------------------------------------------------------------- table helpers

def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """KOSDAQ listing rows with a par value in 2020, distinct and ordered."""
    listings = TB.read_input(spark, root, "listings")
    return TB.table_scan(
        listings,
        columns=["trade_date", "symbol", "market", "par_value"],
        where=[F.col("market") == "KOSDAQ", "par_value != '무액면'",
               F.col("trade_date").between(F.lit(SCAN_START), F.lit(SCAN_END))],
        distinct=True,
        order_by=["trade_date", "symbol"],
    )


def versioned_scan(spark: SparkSession, root: str) -> DataFrame:
    """Newest revision per (trade_date, symbol)."""
    return RV.latest_revisions(TB.read_input(spark, root, "price_revisions"))


def sql_query(spark: SparkSession, root: str) -> DataFrame:
    """A caller's SQL over the registered tables: distinct bars and revisions per market and year."""
    TB.register_inputs(spark, root)
    return TB.sql_query(
        spark,
        """
        WITH revised AS (
          SELECT trade_date, symbol, count(*) AS n FROM price_revisions GROUP BY trade_date, symbol)
        SELECT l.market, year(l.trade_date) AS year, count(p.symbol) AS n_bars,
               count(DISTINCT p.symbol) AS n_symbols, sum(p.traded_value) AS traded_value,
               coalesce(sum(r.n), 0) AS n_revisions
        FROM listings l
        LEFT JOIN (SELECT DISTINCT * FROM prices) p ON p.trade_date = l.trade_date AND p.symbol = l.symbol
        LEFT JOIN revised r ON r.trade_date = l.trade_date AND r.symbol = l.symbol
        GROUP BY l.market, year(l.trade_date)
        """,
    )


def describe_table(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types and key of the prices table."""
    TB.register_stored(spark, root, "prices")
    return TB.describe_table(spark, "prices")


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bars in 2024 and current revision keys (with a close)."""
    prices, revisions = _inputs(spark, root, "prices", "price_revisions")
    bars = TB.count_rows(prices, where=F.col("trade_date").between(F.lit(COUNT_START), F.lit(COUNT_END)))
    current = TB.count_rows(revisions, columns=["close"], versioned=True)
    keys = TB.count_rows(revisions, versioned=True)
    return spark.range(1).select(
        bars.select("count").scalar().alias("n_bar_rows"),
        keys.select("count").scalar().alias("n_current_keys"),
        current.select("count_close").scalar().alias("n_current_close"),
    )


def min_max(spark: SparkSession, root: str) -> DataFrame:
    """Extremes of trade date and arrival time over all revisions."""
    return TB.min_max(TB.read_input(spark, root, "price_revisions"), ["trade_date", "ingested_at"])


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (symbol, name, market) of listings, ordered."""
    return TB.distinct_rows(TB.read_input(spark, root, "listings"), ["symbol", "name", "market"], order_by=["symbol", "name"])


def order_rows(spark: SparkSession, root: str) -> DataFrame:
    """All bars by symbol, newest date first, largest cap first, with positions.

    Positions come from a range-partitioned sort with per-partition offsets,
    so numbering the whole table never runs in one task."""
    from tessera.operators.series import row_positions

    prices = TB.read_input(spark, root, "prices").withColumn("_all", F.lit(0))
    order = TB.sort_columns(["symbol", "trade_date DESC", "market_cap DESC"])
    ranked = row_positions(prices, ["_all"], order, "_p", None)
    return ranked.select((F.col("_p") + 1).alias("position"), *PRICE_NAMES).orderBy("position")


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's latest listing row."""
    return keyed.latest_per_key(TB.read_input(spark, root, "listings"), ["symbol"], ["trade_date DESC"], 1)


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Append the newest revisions to a copy of the bars; returns the table."""
    prices, revisions = _inputs(spark, root, "prices", "price_revisions")
    path = new_work_path(spark, "bars")
    sinks.append_rows(prices.select(*PRICE_NAMES), path)
    sinks.append_rows(RV.latest_revisions(revisions).select(*PRICE_NAMES), path)
    return spark.read.schema(PRICES).parquet(path)


def conform_to_schema(spark: SparkSession, root: str) -> DataFrame:
    """Revisions fitted to the bar table's columns and types."""
    return S.conform_to_schema(TB.read_input(spark, root, "price_revisions"), PRICES, ["trade_date", "symbol"])


def union_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of bars and revisions together."""
    prices, revisions = _inputs(spark, root, "prices", "price_revisions")
    return keyed.union_dedup(prices.select(*PRICE_NAMES), revisions.select(*PRICE_NAMES))


def new_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Revisions that are not yet a bar."""
    prices, revisions = _inputs(spark, root, "prices", "price_revisions")
    return RV.new_price_rows(revisions, prices)


def nullify_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Meter readings with NaN and infinities as NULL."""
    return S.nullify_sentinels(TB.read_input(spark, root, "meter_series"))


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Arrival times as UTC wall-clock and UTC dates."""
    revisions = TB.read_input(spark, root, "price_revisions")
    utc = S.utc_wall_clock("ingested_at")
    return revisions.select("revision_id", utc.alias("ingested_utc"), F.to_date(utc).alias("ingested_date"))


def fill_key_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Listing segments with NULL as ''."""
    listings = TB.read_input(spark, root, "listings").select("trade_date", "symbol", F.col("segment").alias("segment_key"))
    return S.fill_key_nulls(listings, ["segment_key"])


def price_revisions_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the newest revision of each key into a copy of the bars."""
    prices, revisions = _inputs(spark, root, "prices", "price_revisions")
    path = new_work_path(spark, "bars")
    RV.create_bar_table(spark, prices, path)
    RV.upsert_revisions(spark, path, revisions)
    return RV.read_bars(spark, path)


def price_revisions_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stream the revisions into a copy of the bars; returns the merged bars."""
    prices = TB.read_input(spark, root, "prices")
    path = new_work_path(spark, "bars")
    RV.create_bar_table(spark, prices, path, versioned=True)
    stream = SR.revision_stream(spark, f"{root.rstrip('/')}/price_revisions.parquet")
    query = SR.merge_revision_stream(spark, stream, path, f"{path}-progress")
    query.awaitTermination()
    return RV.read_bars(spark, path)


# ---------------------------------------------------------------- filings

def filings_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit keys of filing lines with two or more sort orders."""
    from tessera.plans.audit import duplicate_audit

    return duplicate_audit(TB.read_input(spark, root, "filings"))


def duplicate_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Every filing line behind a duplicated audit key."""
    from tessera.plans.audit import duplicate_audit

    filings = TB.read_input(spark, root, "filings")
    return keyed.rows_of_keys(filings, duplicate_audit(filings), list(FILING_KEY))


def current_statement_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of each report's newest filing."""
    return SM.current_statement_lines(TB.read_input(spark, root, "filings"))


def company_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Yearly size, debt, profitability and growth of every company."""
    return SM.company_fundamentals(current_statement_lines(spark, root))


# ---------------------------------------------------------------- forecasting

def _series(spark, root):
    raw = TB.read_input(spark, root, "meter_series")
    return FC.load_series(spark, raw, new_work_path(spark, "meter_series"))


CH = list(METER_CHANNELS)


def _clean(spark: SparkSession, root: str, channels: list[str] = CH) -> DataFrame:
    """The cleaned series without row positions, for jobs that need none."""
    return FC.clean_series(TB.read_input(spark, root, "meter_series"), channels)


def meter_series_load(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned series table, one row per meter and timestamp."""
    return _series(spark, root).select(FC.SERIES, FC.TS, *CH)


def meter_series_repair(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned series with gaps of up to three days closed, as a written table."""
    return write_repaired_series(_clean(spark, root), new_work_path(spark, "repaired-series"))


def feature_mode_select(spark: SparkSession, root: str) -> DataFrame:
    """The target column alone (mode S)."""
    return FC.select_features(_clean(spark, root, [FC.TARGET]), "S")


def split_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each fixed-border split."""
    return FC.split_fixed(_series(spark, root), SEQ_LEN).select(FC.SERIES, FC.TS, "split", "i")


def split_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each 70/10/20 split."""
    return FC.split_ratio(_series(spark, root), SEQ_LEN).select(FC.SERIES, FC.TS, "split", "i")


def _train_stats(series):
    splits = FC.split_ratio(series, SEQ_LEN)
    return FC.channel_stats(splits.where(F.col("split") == "train"), CH)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Every row scaled by its series' training statistics."""
    series = _series(spark, root)
    return FC.standard_scale(series, _train_stats(series), CH).select(FC.SERIES, FC.TS, *CH)


def inverse_scale(spark: SparkSession, root: str) -> DataFrame:
    """Scaled rows brought back with the same statistics."""
    series = _series(spark, root)
    stats = _train_stats(series)
    scaled = FC.standard_scale(series, stats, CH).select(FC.SERIES, FC.TS, *CH)
    return FC.inverse_scale(scaled, stats, CH).select(FC.SERIES, FC.TS, *CH)


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Every channel scaled to [0, 1] per series."""
    series = _clean(spark, root)
    return FC.minmax_scale(series, FC.minmax_stats(series, CH), CH).select(FC.SERIES, FC.TS, *CH)


def calendar_features_int(spark: SparkSession, root: str) -> DataFrame:
    """Integer calendar features at 15-minute frequency."""
    series = _clean(spark, root, [])
    return series.select(FC.SERIES, FC.TS, *[c.alias(n) for n, c in cal.int_features(F.col(FC.TS), "t").items()])


def calendar_features_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Scaled calendar features at hourly frequency."""
    series = _clean(spark, root, [])
    return series.select(FC.SERIES, FC.TS, *[c.alias(n) for n, c in cal.scaled_features(F.col(FC.TS), "h").items()])


def head_tail_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first and last 96 rows of each series."""
    s = _series(spark, root)
    head = s.where(F.col("i") < 96).select(FC.SERIES, FC.TS, F.lit("head").alias("part"), FC.TARGET)
    tail = s.where(F.col("i") >= F.col("n_rows") - 96).select(FC.SERIES, FC.TS, F.lit("tail").alias("part"), FC.TARGET)
    return head.unionByName(tail)


def _scaled_splits(spark, root):
    series = _series(spark, root)
    return FC.train_scaled_splits(series, SEQ_LEN, CH)


def forecast_windows(spark: SparkSession, root: str) -> DataFrame:
    """Encoder and decoder windows of every split."""
    rows, _ = _scaled_splits(spark, root)
    return FC.forecast_windows(rows, SEQ_LEN, LABEL_LEN, PRED_LEN, CH)


def decoder_input(spark: SparkSession, root: str) -> DataFrame:
    """Decoder inputs with zero padding and labels of every window (mode M)."""
    rows, _ = _scaled_splits(spark, root)
    windows = FC.forecast_windows(rows, SEQ_LEN, LABEL_LEN, PRED_LEN, CH, marks=False)
    return FC.decoder_input(windows, LABEL_LEN, PRED_LEN, 0, "M", len(CH))


def window_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches of 32 windows per split."""
    rows, _ = _scaled_splits(spark, root)
    windows = FC.forecast_windows(rows, SEQ_LEN, LABEL_LEN, PRED_LEN, CH, marks=False)
    return FC.window_batches(windows, 32, BATCH_SEED)


def training_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every batch of 32 windows as one written record."""
    rows, _ = _scaled_splits(spark, root)
    windows = FC.forecast_windows(rows, SEQ_LEN, LABEL_LEN, PRED_LEN, CH)
    return FC.write_training_batches(windows, new_work_path(spark, "training-batches"), 32, BATCH_SEED)


def caller_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Three simple forecasters on all test windows, and the best per series."""
    rows, _ = _scaled_splits(spark, root)
    models = {"last": BL.repeat_last, "day_before": BL.day_before, "mean": BL.repeat_mean}
    return compare_forecasters(rows, models, CH, SEQ_LEN, PRED_LEN, FC.series_mark(F.col(FC.TS)), LABEL_LEN)


def wide_market_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The trading of all stocks in every test window, forecast from all stocks."""
    from tessera.plans.wide_forecast import market_forecast

    return market_forecast(spark, *_inputs(spark, root, "market_index", "prices"), new_work_path(spark, "market-forecast"))


def target_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The oil temperature of every test window, forecast from all channels."""
    from tessera.plans.experiment import run_target_forecast

    run = run_target_forecast(spark, _series(spark, root), new_work_path(spark, "target_runs"), RUN_ID, SEQ_LEN, PRED_LEN, LAMBDAS, CH)
    return run["predictions"].select(FC.SERIES, "window_id", "step", FC.TS, "pred", "actual")


def future_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """The 24 timestamps after each series' end."""
    return FC.future_timestamps(TB.read_input(spark, root, "meter_series"), PRED_LEN)


def prediction_window(spark: SparkSession, root: str) -> DataFrame:
    """One prediction sample per series."""
    return FC.prediction_window(_series(spark, root), SEQ_LEN, LABEL_LEN, PRED_LEN, CH)


def _persistence_pairs(spark, root):
    rows, _ = _scaled_splits(spark, root)
    windows = FC.forecast_windows(rows.where(F.col("split") == "test"), SEQ_LEN, LABEL_LEN, PRED_LEN, CH, marks=False)
    return FC.forecast_pairs(windows, LABEL_LEN, PRED_LEN)


def forecast_error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics of the persistence forecast on test windows."""
    return FC.error_metrics(_persistence_pairs(spark, root))


def metric_rse(spark: SparkSession, root: str) -> DataFrame:
    """Root relative squared error of the persistence forecast."""
    return FC.metric_rse(_persistence_pairs(spark, root))


def metric_corr(spark: SparkSession, root: str) -> DataFrame:
    """Correlation score per step of the persistence forecast."""
    return FC.metric_corr(_persistence_pairs(spark, root))


def _models(spark, root, lambdas, penalty_per="element"):
    rows, stats = _scaled_splits(spark, root)
    wstats = ridge.window_statistics(rows, CH, SEQ_LEN, PRED_LEN, ("train", "val"))
    return rows, stats, ridge.fit_models(wstats, CH, SEQ_LEN, PRED_LEN, lambdas, penalty_per)


def forecast_fit(spark: SparkSession, root: str) -> DataFrame:
    """Ridge fit per series with penalty 1 on the error summed over a window."""
    _, _, models = _models(spark, root, (1.0,), "window")
    return models.select(FC.SERIES, "n_train_windows", "train_mse", "val_mse")


def forecast_validate(spark: SparkSession, root: str) -> DataFrame:
    """Validation error of each candidate penalty and the chosen one."""
    _, _, models = _models(spark, root, LAMBDAS)
    best = ridge.choose_models(models).select(FC.SERIES, "lambda").withColumn("is_best", F.lit(True))
    return models.select(FC.SERIES, "lambda", "val_mse").join(best, [FC.SERIES, "lambda"], "left").select(
        FC.SERIES, "lambda", "val_mse", F.coalesce("is_best", F.lit(False)).alias("is_best")
    )


def forecast_score(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the chosen model for every test window, step and channel."""
    rows, _, models = _models(spark, root, LAMBDAS)
    return ridge.score_windows(rows, ridge.choose_models(models), CH, SEQ_LEN, LABEL_LEN, PRED_LEN, "test")


def forecast_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Split, scale, window, fit, validate, test, score and save a run."""
    from tessera.plans.experiment import run_experiment

    run = run_experiment(spark, _series(spark, root), new_work_path(spark, "forecast_runs"), RUN_ID,
                         SEQ_LEN, LABEL_LEN, PRED_LEN, LAMBDAS, CH)
    return run["metrics"]


def forecast_results_sink(spark: SparkSession, root: str) -> DataFrame:
    """Run the experiment and read its saved predictions back."""
    from tessera.plans.experiment import read_predictions, run_experiment

    base = new_work_path(spark, "forecast_runs")
    run_experiment(spark, _series(spark, root), base, RUN_ID, SEQ_LEN, LABEL_LEN, PRED_LEN, LAMBDAS, CH)
    return read_predictions(spark, base, RUN_ID)


def forecast_predict(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the 24 steps after each series' end from the saved model."""
    from tessera.plans.experiment import predict_from_saved, run_experiment

    series = _series(spark, root)
    base = new_work_path(spark, "forecast_runs")
    run_experiment(spark, series, base, RUN_ID, SEQ_LEN, LABEL_LEN, PRED_LEN, LAMBDAS, CH)
    return predict_from_saved(spark, series, base, RUN_ID, SEQ_LEN, LABEL_LEN, PRED_LEN, CH)
