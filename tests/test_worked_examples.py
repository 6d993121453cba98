"""Small hand-made inputs with known answers for the window operators."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.config import FeatureConfig
from tessera.operators.ema import ema, rsi
from tessera.operators.ranks import average_rank
from tessera.plans.features import compute_features, cross_signal

D0 = dt.date(2024, 1, 1)


def _panel(spark, closes, returns=None, highs=None, lows=None):
    """A one-symbol panel; values are made up for the test."""
    n = len(closes)
    returns = returns or [0.0] * n
    rows = []
    for k, c in enumerate(closes):
        rows.append(dict(
            trade_date=D0 + dt.timedelta(days=k), symbol="Q00001", adj_close=c,
            adj_high=(highs or closes)[k], adj_low=(lows or closes)[k], adj_open=c,
            adj_volume=1000.0, market_cap=10 ** 9, traded_value=10 ** 6, return_pct=returns[k],
            market_return=0.0, market_market_cap=10 ** 12, market_traded_value=10 ** 10,
        ))
    schema = ("trade_date date, symbol string, adj_close double, adj_high double, adj_low double, adj_open double, "
              "adj_volume double, market_cap bigint, traded_value bigint, return_pct double, market_return double, "
              "market_market_cap bigint, market_traded_value bigint")
    return spark.createDataFrame(pd.DataFrame(rows), schema)


def _col(df, name):
    return [r[name] for r in df.orderBy("trade_date").select(name).collect()]


def _approx(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g == pytest.approx(w, rel=1e-6, abs=1e-6)


def test_average_rank_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, 10), (1, 20), (1, 20), (1, None), (1, 30)], "d int, v bigint")
    out = average_rank(df, ["d"], "v", "r", "p").orderBy(F.col("v").asc_nulls_last()).collect()
    assert [r["r"] for r in out] == [1.0, 2.5, 2.5, 4.0, None]
    assert [r["p"] for r in out] == [0.25, 0.625, 0.625, 1.0, None]


def test_volatility_of_fine_returns(spark):
    from tessera.operators import rolling as R

    df = spark.createDataFrame([("a", i, r) for i, r in enumerate([0.0, 0.0001, 0.0002, 0.0002, 0.0002])], "k string, t int, r double")
    w = R.key_window("k", "t")
    df = df.withColumns(R.totals("r", F.col("r"), T.DoubleType(), w, squares=True))
    var = R.variance_from(R.window_count("r", 3, w), R.window_sum("r", 3, w), R.window_square_sum("r", 3, w), 3, 1)
    got = [r[0] for r in df.select("t", F.sqrt(var).alias("sd")).orderBy("t").select("sd").collect()]
    assert got[2] == pytest.approx(0.0001, rel=1e-9)
    assert got[4] == 0.0


def test_utc_wall_clock_through_a_repeated_local_hour(spark):
    from tessera.functions.scalars import utc_wall_clock

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp'2024-11-03 06:30:00 UTC' AS t UNION ALL SELECT timestamp'1969-12-31 23:59:59.5 UTC'")
        got = sorted(str(r[0]) for r in df.select(utc_wall_clock("t").cast("string")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["1969-12-31 23:59:59.5", "2024-11-03 06:30:00"]


def test_ema_worked_examples():
    s = pd.Series([10, 11, 12, 11, 13, 14], dtype="float64")
    _approx([None if pd.isna(v) else v for v in ema(s, 0.5, 3)], [None, None, 11.25, 11.125, 12.0625, 13.03125])
    g = pd.Series([None, 1, 2, None, None, 5, 6], dtype="float64")
    _approx([None if pd.isna(v) else v for v in ema(g, 0.2, 2)], [None, None, 1.2, 1.2, 1.2, 2.267416, 3.013933])
    _approx([None if pd.isna(v) else v for v in rsi(s, 3)], [None, None, 100.0, 52.631579, 80.434783, 86.415094])


def test_rolling_statistics_match_worked_examples(spark):
    cfg = FeatureConfig(agg_days=(2, 3, 5, 20), high_low_days=(3,), bb_window=3, stoch_window=3)
    closes = [10.0, 11.0, 12.0, 11.0, 13.0, 14.0]
    panel = _panel(spark, closes, returns=[10.0, -10.0, -100.0, 0.0, 0.0, 0.0])
    feats = compute_features(panel, cfg, indicators=False)
    _approx(_col(feats, "return_2"), [None, -1.0, -100.0, -100.0, 0.0, 0.0])
    # Bollinger: population deviation over 3 rows.
    mid = _col(feats, "bb_mid")
    up = _col(feats, "bb_upper")
    sd = [None if m is None else (u - m) / 2 for m, u in zip(mid, up)]
    _approx(sd, [None, None, 0.816497, 0.471405, 0.816497, 1.247219])
    _approx(_col(feats, "close_ma_2"), [None, 10.5, 11.5, 11.5, 12.0, 13.5])


def test_sample_volatility(spark):
    cfg = FeatureConfig(agg_days=(3, 5, 20))
    panel = _panel(spark, [1.0] * 6, returns=[10.0, 11.0, 12.0, 11.0, 13.0, 14.0])
    feats = compute_features(panel, cfg, indicators=False)
    _approx(_col(feats, "volatility_3"), [None, None, 1.0, 0.577350, 1.0, 1.527525])


def test_flat_window_has_zero_variance(spark):
    cfg = FeatureConfig(agg_days=(5, 20))
    panel = _panel(spark, [1.0] * 30, returns=[0.37] * 30)
    feats = compute_features(panel, cfg, indicators=False)
    vols = [v for v in _col(feats, "volatility_5") if v is not None]
    assert vols and all(v == 0.0 for v in vols)


def test_null_inside_window_nulls_the_value(spark):
    cfg = FeatureConfig(agg_days=(2, 5, 20))
    panel = _panel(spark, [None, 1.0, 2.0, None, None, 5.0, 6.0])
    feats = compute_features(panel, cfg, indicators=False)
    _approx(_col(feats, "close_ma_2"), [None, None, 1.5, None, None, None, 5.5])


def test_cross_signal_rule(spark):
    df = spark.createDataFrame([(k, l, 2.0) for k, l in enumerate([None, 1.0, 2.0, 3.0, 1.0])], "k int, l double, r double")
    from pyspark.sql import Window

    w = Window.orderBy("k")
    out = df.select("k", cross_signal(F.col("l"), F.col("r"), F.lag("l").over(w), F.lag("r").over(w)).alias("s"))
    assert [r["s"] for r in out.orderBy("k").collect()] == [None, 0, 0, 1, -1]


def test_projection_with_new_names(spark):
    from tessera.sources.tables import project_rename

    df = spark.createDataFrame([(1, 2, 3)], "ts int, x int, OT int")
    out = project_rename(df, ["ts", "x", "OT"], {"OT": "oil"}, prefix="m_", prefixed=["x", "oil"])
    assert out.columns == ["ts", "m_x", "m_oil"]
