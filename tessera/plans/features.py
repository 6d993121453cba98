"""Daily features of every (trade_date, symbol) of the adjusted panel.

Plan shape: the panel comes partitioned by symbol; every rolling statistic,
ratio and signal is computed under one window specification (partition by
symbol, order by trade_date). Successive window stages share that partitioning
and ordering, so they add no shuffle and no sort. For the whole feature table
the recursive indicators come last, in one Arrow pass per symbol: Spark does
not know the partitioning of what such a pass returns, and windows after it
would shuffle the panel again. A symbol's rows are bounded by
the number of trading days, so a per-symbol group never grows with the
number of symbols.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.config import FeatureConfig
from tessera.functions.scalars import pct
from tessera.operators import rolling as R
from tessera.operators.ema import with_indicators
from tessera.operators.ranks import cross_section_ranks
from tessera.plans.market import (
    adjusted_panel,
    by_symbol,
    distinct_prices,
    eligible_universe,
    headline_rows,
    market_index_prepare,
    market_totals,
    semi_join_symbols,
)

KEY = "symbol"
ORDER = "trade_date"


def cross_signal(left: Column, right: Column, prev_left: Column, prev_right: Column) -> Column:
    """+1 when ``left`` crosses above ``right``, -1 when it crosses below, else 0.

    NULL when a current value is NULL; a missing previous value gives 0.
    """
    up = (prev_left <= prev_right) & (left > right)
    down = (prev_left >= prev_right) & (left < right)
    return (
        F.when(left.isNull() | right.isNull(), F.lit(None))
        .when(up, F.lit(1))
        .when(down, F.lit(-1))
        .otherwise(F.lit(0))
        .cast("tinyint")
    )


def breakout_signal(close, prev_close, upper, prev_upper, lower, prev_lower, mid, cfg: FeatureConfig) -> Column:
    """Bollinger breakout: -1 through the lower band, +1 through the upper band.

    The upper breakout needs ``upper > factor * mid``. The lower one keeps the
    stored table's condition ``lower > factor * mid``, which positive prices
    never meet; ``breakout_lower_textbook`` uses ``lower < (2 - factor) * mid``.
    """
    if cfg.breakout_lower_textbook:
        lower_ok = lower < F.lit(2.0 - cfg.breakout_factor) * mid
    else:
        lower_ok = lower > F.lit(cfg.breakout_factor) * mid
    down = (prev_close >= prev_lower) & (close < lower) & lower_ok
    up = (prev_close <= prev_upper) & (close > upper) & (upper > F.lit(cfg.breakout_factor) * mid)
    return (
        F.when(mid.isNull() | upper.isNull() | lower.isNull(), F.lit(None))
        .when(down, F.lit(-1))
        .when(up, F.lit(1))
        .otherwise(F.lit(0))
        .cast("tinyint")
    )


def symbol_indicators(panel: DataFrame, cfg: FeatureConfig) -> DataFrame:
    """``panel`` with MACD and RSI, partitioned by symbol.

    The whole panel goes through the pass: joining the indicators back would build it twice.
    """
    return by_symbol(with_indicators(panel, KEY, ORDER, "adj_close", cfg.macd_fast, cfg.macd_slow, cfg.macd_sign, cfg.rsi_window))


def with_index_measures(panel: DataFrame, market_index: DataFrame, totals: bool = True) -> DataFrame:
    """``panel`` with the index's n-day returns and, if asked for, the market totals.

    Both have a few rows per trading day and are broadcast.
    """
    prepared = market_index_prepare(market_index)
    returns = prepared.select("trade_date", "market", *[c for c in prepared.columns if c.startswith("market_return_")])
    panel = panel.join(F.broadcast(returns), ["trade_date", "market"], "left")
    return panel.join(F.broadcast(market_totals(prepared)), "trade_date", "left") if totals else panel


def table_features(panel: DataFrame, cfg: FeatureConfig, as_of: dt.date) -> DataFrame:
    """The feature table's columns that ``panel`` yields, but for the version, with computed (unrounded) values.

    MACD, RSI and the MACD signal come after all windows.
    """
    feats = compute_features(panel, cfg, indicators=False)
    feats = feats.withColumn("listing_age", F.datediff(F.lit(as_of), F.col("listing_date")).cast("bigint"))
    names = [f.name for f in feature_table_schema(cfg).fields if f.name != "_ts"]
    feats = with_indicators(feats.select(*[c for c in names if c in feats.columns]), KEY, ORDER, "adj_close", cfg.macd_fast, cfg.macd_slow,
                            cfg.macd_sign, cfg.rsi_window, previous=["macd", "macd_signal"])
    cross = cross_signal(F.col("macd"), F.col("macd_signal"), F.col("_prev_macd"), F.col("_prev_macd_signal"))
    return feats.withColumn("macd_cross", cross).select(*names)


ROLLED = {"close": "adj_close", "vol": "adj_volume", "cap": "market_cap", "val": "traded_value"}


def compute_features(
    panel: DataFrame,
    cfg: FeatureConfig = FeatureConfig(),
    indicators: bool = True,
) -> DataFrame:
    """Every feature column, keyed by (trade_date, symbol), on top of ``panel``.

    ``panel`` needs the adjusted panel columns and, for excess n-day returns,
    ``market_return_n``. With ``indicators`` off the MACD and RSI pass and the
    columns that depend on it are left out. Columns not selected downstream
    are pruned by Catalyst, window expressions included.
    """
    w = R.key_window(KEY, ORDER)
    n_list = list(cfg.agg_days)
    types = dict(panel.dtypes)
    df = panel
    if indicators and "macd" not in df.columns:
        df = symbol_indicators(df, cfg)

    def dtype_of(c):
        return {"bigint": T.LongType(), "int": T.IntegerType()}.get(types.get(c, "double"), T.DoubleType())

    # Extremes: growing levels of highs and lows (log4 of the longest window stages).
    extreme_rows = sorted({*cfg.high_low_days, cfg.stoch_window})
    df = R.extreme_levels(df, {"adj_high": "max", "adj_low": "min"}, w, extreme_rows[-1])
    df = df.withColumns({
        "_n_high": F.count("adj_high").over(R.running(w)), "_n_low": F.count("adj_low").over(R.running(w)),
        **{f"_hi_{m}": R.window_extreme("adj_high", m, w, "max") for m in extreme_rows},
        **{f"_lo_{m}": R.window_extreme("adj_low", m, w, "min") for m in extreme_rows},
    })
    df = df.withColumns({
        **{f"_xh_{m}": R.full(R.back("_n_high", m, w), m, F.col(f"_hi_{m}")) for m in extreme_rows},
        **{f"_xl_{m}": R.full(R.back("_n_low", m, w), m, F.col(f"_lo_{m}")) for m in extreme_rows},
    })

    # Stochastic lines: every window stage copies its rows, so these come while the rows are narrow.
    k, s = cfg.stoch_window, cfg.stoch_smooth
    df = df.withColumn("fast_k", pct(F.col("adj_close") - F.col(f"_xl_{k}"), F.col(f"_xh_{k}") - F.col(f"_xl_{k}")))
    df = df.withColumns({
        "fast_d": R.full(R.sliding(F.count("fast_k"), w, s), s, R.sliding(F.avg("fast_k"), w, s)),
        "_prev_fast_k": F.lag("fast_k").over(w),
    })

    # Stage 1: running totals, Bollinger moments, previous values.
    s1: dict[str, Column] = {}
    for name, c in ROLLED.items():
        s1.update(R.totals(name, F.col(c), dtype_of(c), w))
    s1.update(R.totals("ret", F.col("return_pct"), T.DoubleType(), w, squares=True))
    factor = F.lit(1.0) + F.col("return_pct") / F.lit(100.0)
    s1.update({k: v for k, v in R.product_totals("fac", factor, w).items()})
    b = cfg.bb_window
    bb_n = R.sliding(F.count("adj_close"), w, b)
    bb_mean = R.sliding(F.avg("adj_close"), w, b)
    bb_sd = R.sliding(F.stddev_pop("adj_close"), w, b)
    s1["bb_mid"] = R.full(bb_n, b, bb_mean)
    s1["bb_upper"] = R.full(bb_n, b, bb_mean + F.lit(cfg.bb_dev) * bb_sd)
    s1["bb_lower"] = R.full(bb_n, b, bb_mean - F.lit(cfg.bb_dev) * bb_sd)
    s1["_prev_close"] = F.lag("adj_close").over(w)
    s1["_prev_value"] = F.lag("traded_value").over(w)
    s1["slow_k"] = F.col("fast_d")
    s1["slow_d"] = R.full(R.sliding(F.count("fast_d"), w, s), s, R.sliding(F.avg("fast_d"), w, s))
    s1["_prev_fast_d"] = F.lag("fast_d").over(w)
    if indicators:
        s1["_prev_macd"] = F.lag("macd").over(w)
        s1["_prev_signal"] = F.lag("macd_signal").over(w)
    df = df.withColumns(s1)

    # Stage 2: totals over each window, previous band values.
    s2: dict[str, Column] = {}
    for n in n_list:
        for name in ROLLED:
            s2[f"_c_{name}_{n}"] = R.window_count(name, n, w)
            s2[f"_t_{name}_{n}"] = R.window_sum(name, n, w)
        s2[f"_c_ret_{n}"] = R.window_count("ret", n, w)
        s2[f"_t_ret_{n}"] = R.window_sum("ret", n, w)
        s2[f"_u_ret_{n}"] = R.window_square_sum("ret", n, w)
        s2[f"_c_fac_{n}"] = R.window_count("fac", n, w)
        s2[f"_lg_fac_{n}"] = R.back("_lg_fac", n, w)
        s2[f"_z_fac_{n}"] = R.back("_z_fac", n, w)
        s2[f"_ng_fac_{n}"] = R.back("_ng_fac", n, w)
    s2["_prev_upper"] = F.lag("bb_upper").over(w)
    s2["_prev_lower"] = F.lag("bb_lower").over(w)
    s2["_prev_slow_d"] = F.lag("slow_d").over(w)
    df = df.withColumns(s2)

    # Stage 3: means, sums, returns, volatility and ratios.
    s3: dict[str, Column] = {}
    for m in cfg.high_low_days:
        s3[f"high_{m}"] = F.col(f"_xh_{m}")
        s3[f"low_{m}"] = F.col(f"_xl_{m}")
    exponent_days = {n: (n if cfg.annualize_exponent_textbook else max(cfg.agg_days)) for n in n_list}
    root_year = float(cfg.trading_days_per_year) ** 0.5
    for n in n_list:
        def mean_of(name, n=n):
            return R.full(F.col(f"_c_{name}_{n}"), n, (F.col(f"_t_{name}_{n}") / F.lit(n)).cast("double"))

        def sum_of(name, n=n):
            return R.full(F.col(f"_c_{name}_{n}"), n, F.col(f"_t_{name}_{n}").cast("double"))

        s3[f"close_ma_{n}"] = mean_of("close")
        s3[f"volume_ma_{n}"] = mean_of("vol")
        s3[f"volume_sum_{n}"] = sum_of("vol")
        s3[f"cap_ma_{n}"] = mean_of("cap")
        s3[f"value_ma_{n}"] = mean_of("val")
        s3[f"value_sum_{n}"] = sum_of("val")
        prod = R.product_from(F.col(f"_z_fac_{n}"), F.col(f"_ng_fac_{n}"), F.col(f"_lg_fac_{n}"))
        s3[f"return_{n}"] = R.full(F.col(f"_c_fac_{n}"), n, (prod - F.lit(1.0)) * F.lit(100.0))
        if n > 1:
            var = R.variance_from(F.col(f"_c_ret_{n}"), F.col(f"_t_ret_{n}"), F.col(f"_u_ret_{n}"), n, 1)
            s3[f"volatility_{n}"] = R.full(F.col(f"_c_ret_{n}"), n, F.sqrt(var))
        else:
            s3[f"volatility_{n}"] = F.lit(None).cast("double")
    df = df.withColumns(s3)

    s4: dict[str, Column] = {}
    for n in n_list:
        s4[f"close_ma_{n}_disparity"] = pct("adj_close", f"close_ma_{n}")
        if f"market_return_{n}" in df.columns:
            s4[f"excess_return_{n}"] = F.col(f"return_{n}") - F.col(f"market_return_{n}")
        base = F.lit(1.0) + F.col(f"return_{n}") / F.lit(100.0)
        ann = (F.pow(base, F.lit(cfg.trading_days_per_year / exponent_days[n])) - F.lit(1.0)) * F.lit(100.0)
        s4[f"return_{n}_ann"] = F.when(base >= 0, ann)
        vol = F.col(f"volatility_{n}")
        s4[f"volatility_{n}_ann"] = vol * F.lit(root_year) if cfg.volatility_textbook else vol / F.lit(root_year)
    for m in cfg.high_low_days:
        s4[f"high_{m}_disparity"] = pct("adj_close", f"_xh_{m}")
        s4[f"low_{m}_disparity"] = pct("adj_close", f"_xl_{m}")
    s4["excess_return"] = F.col("return_pct") - F.col("market_return")
    s4["value_to_market_cap"] = pct("traded_value", "market_market_cap")
    s4["value_to_market_value"] = pct("traded_value", "market_traded_value")
    if "total_market_cap" in df.columns:
        s4["value_to_total_cap"] = pct("traded_value", "total_market_cap")
        s4["value_to_total_value"] = pct("traded_value", "total_traded_value")
    s4["volume_surge_1"] = pct("adj_volume", "volume_ma_20")
    s4["volume_surge_5"] = pct("volume_ma_5", "volume_ma_20")
    s4["turnover_1"] = pct("traded_value", "market_cap")
    s4["turnover_5"] = pct("value_ma_5", "cap_ma_5")
    s4["value_vs_prev"] = pct("traded_value", "_prev_value")
    s4["value_vs_ma5"] = pct("traded_value", "value_ma_5")
    s4["bb_cross"] = breakout_signal(
        F.col("adj_close"), F.col("_prev_close"), F.col("bb_upper"), F.col("_prev_upper"),
        F.col("bb_lower"), F.col("_prev_lower"), F.col("bb_mid"), cfg,
    )
    if indicators:
        s4["macd_cross"] = cross_signal(F.col("macd"), F.col("macd_signal"), F.col("_prev_macd"), F.col("_prev_signal"))
    df = df.withColumns(s4)
    df = df.withColumns({f"sharpe_{n}": F.try_divide(F.col(f"return_{n}_ann"), F.col(f"volatility_{n}_ann")) for n in n_list})

    df = df.withColumns(
        {
            "stoch_fast_cross": cross_signal(F.col("fast_k"), F.col("fast_d"), F.col("_prev_fast_k"), F.col("_prev_fast_d")),
            "stoch_slow_cross": cross_signal(F.col("slow_k"), F.col("slow_d"), F.col("_prev_fast_d"), F.col("_prev_slow_d")),
        }
    )
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def ranked_bars(market_index: DataFrame, listings: DataFrame, prices: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct bars dated within the range whose symbol is eligible on some
    date, with their cap and traded-value ranks among the bars of their date."""
    universe = eligible_universe(listings, market_index, start, end)
    by_date = semi_join_symbols(prices, universe).repartition("trade_date")  # shared by what follows
    bars = distinct_prices(by_date)
    dates = headline_rows(market_index)
    lo = dates.select(F.min("trade_date")).scalar() if start is None else F.lit(start)
    hi = dates.select(F.max("trade_date")).scalar() if end is None else F.lit(end)
    return cross_section_ranks(bars.where((F.col("trade_date") >= lo) & (F.col("trade_date") <= hi)))


RANK_COLUMNS = ["cap_rank", "cap_rank_pct", "value_rank", "value_rank_pct"]


def feature_panel(market_index: DataFrame, listings: DataFrame, prices: DataFrame, start=None, end=None,
                  ranks: bool = True, totals: bool = True) -> DataFrame:
    """The adjusted panel with what the feature table adds before any window:
    cross-sectional ranks, the index's n-day returns and the market totals.

    The ranked bars are the panel's bars: a panel row's symbol is eligible and
    its date lies in the range, so no bar it could match is left out.
    """
    bars = ranked_bars(market_index, listings, prices, start, end) if ranks else None
    panel = adjusted_panel(market_index, listings, prices, start, end, bars=bars, keep=RANK_COLUMNS if ranks else None)
    return with_index_measures(panel, market_index, totals)


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def feature_table_schema(cfg: FeatureConfig = FeatureConfig()) -> T.StructType:
    """The typed schema of the stored daily feature table, generated from the
    configured windows (145 columns with the defaults)."""
    d3, d6, d13, d4 = _dec(18, 3), _dec(18, 6), _dec(18, 13), _dec(9, 4)
    cols: list[tuple[str, T.DataType]] = [
        ("_ts", T.TimestampType()), ("trade_date", T.DateType()), ("symbol", T.StringType()), ("name", T.StringType()),
    ]
    for c in ("open", "high", "low", "close", "change"):
        cols += [(c, d3), (f"adj_{c}", d3)]
    cols += [("return_pct", d3), ("excess_return", d3), ("volume", d3), ("adj_volume", d3)]
    cols += [("traded_value", T.LongType()), ("value_rank", T.IntegerType()), ("value_rank_pct", d4)]
    cols += [("value_vs_prev", d3), ("value_vs_ma5", d3)]
    cols += [(c, d13) for c in ("value_to_market_cap", "value_to_market_value", "value_to_total_cap", "value_to_total_value")]
    cols += [("market_cap", T.LongType()), ("cap_rank", T.IntegerType()), ("cap_rank_pct", d4), ("market", T.StringType())]
    cols += [(c, T.LongType()) for c in ("par_value", "adj_par_value", "listed_shares", "adj_listed_shares")]
    cols += [("segment", T.StringType()), ("listing_date", T.DateType()), ("listing_age", T.LongType()),
             ("security_type", T.StringType()), ("share_class", T.StringType())]
    ns, ms = cfg.agg_days, cfg.high_low_days
    cols += [(f"close_ma_{n}", d3) for n in ns] + [(f"close_ma_{n}_disparity", d6) for n in ns]
    for m in ms:
        cols += [(f"high_{m}", d3), (f"low_{m}", d3)]
    for m in ms:
        cols += [(f"high_{m}_disparity", d6), (f"low_{m}_disparity", d6)]
    for prefix, suffix, t in (("volume_ma", "", d3), ("volume_sum", "", d3), ("cap_ma", "", d3), ("value_ma", "", d3),
                              ("value_sum", "", d3), ("return", "", d3), ("excess_return", "", d3),
                              ("volatility", "", d6), ("return", "_ann", d6), ("volatility", "_ann", d6), ("sharpe", "", d6)):
        cols += [(f"{prefix}_{n}{suffix}", t) for n in ns]
    cols += [(c, d3) for c in ("volume_surge_1", "volume_surge_5", "turnover_1", "turnover_5", "macd", "macd_signal", "macd_hist")]
    cols += [(c, d6) for c in ("rsi", "fast_k", "fast_d", "slow_k", "slow_d", "bb_mid", "bb_upper", "bb_lower")]
    cols += [(c, T.ByteType()) for c in ("macd_cross", "stoch_fast_cross", "stoch_slow_cross", "bb_cross")]
    fields = []
    for name, t in cols:
        meta = {"key": True} if name in ("trade_date", "symbol") else ({"version": True} if name == "_ts" else {})
        fields.append(T.StructField(name, t, name not in ("_ts", "trade_date", "symbol"), meta))
    return T.StructType(fields)


def daily_features(
    market_index: DataFrame,
    listings: DataFrame,
    prices: DataFrame,
    cfg: FeatureConfig = FeatureConfig(),
    start=None,
    end=None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """All feature-table columns except the version, one row per adjusted
    panel row, with computed (unrounded) values."""
    return table_features(feature_panel(market_index, listings, prices, start, end), cfg, as_of or cfg.as_of or dt.date.today())
