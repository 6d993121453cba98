"""Jobs without reference SQL, checked against direct pandas versions of
their definitions on the smallest regular tables."""

import numpy as np
import pandas as pd
import pytest

from tessera import jobs


def _ema_loop(values, alpha, m):
    """The EMA recursion written out row by row."""
    out, y, seen, gap = [], None, 0, 0
    for x in values:
        if x is None or (isinstance(x, float) and np.isnan(x)):
            gap += 1
            out.append(y if seen >= m else None)
            continue
        if y is None:
            y = x
        else:
            decay = (1 - alpha) ** (gap + 1)
            y = (decay * y + alpha * x) / (decay + alpha) if gap else (1 - alpha) * y + alpha * x
        gap = 0
        seen += 1
        out.append(y if seen >= m else None)
    return out


@pytest.fixture(scope="module")
def panel(spark, data_dir):
    return jobs.adjusted_panel(spark, f"{data_dir}/sf0.001").toPandas().sort_values(["symbol", "trade_date"])


def test_macd_and_rsi_follow_the_recursion(spark, data_dir, panel):
    got = jobs.macd_features(spark, f"{data_dir}/sf0.001").toPandas().merge(
        jobs.rsi_features(spark, f"{data_dir}/sf0.001").toPandas(), on=["trade_date", "symbol"])
    got = got.set_index(["symbol", "trade_date"])
    for sym, g in panel.groupby("symbol"):
        close = [None if pd.isna(v) else float(v) for v in g["adj_close"]]
        fast, slow = _ema_loop(close, 2 / 13, 12), _ema_loop(close, 2 / 27, 26)
        line = [None if a is None or b is None else a - b for a, b in zip(fast, slow)]
        signal = _ema_loop(line, 2 / 10, 9)
        prev = [None] + close[:-1]
        diff = [None if a is None or b is None else a - b for a, b in zip(close, prev)]
        gain = [d if d is not None and d > 0 else 0.0 for d in diff]
        loss = [-d if d is not None and d < 0 else 0.0 for d in diff]
        ag, al = _ema_loop(gain, 1 / 14, 14), _ema_loop(loss, 1 / 14, 14)
        rsi = [None if a is None or b is None else (100.0 if b == 0 else 100 - 100 / (1 + a / b)) for a, b in zip(ag, al)]
        rows = got.loc[sym].loc[list(g["trade_date"])]
        for name, want in (("macd", line), ("macd_signal", signal), ("rsi", rsi)):
            have = [None if pd.isna(v) else v for v in rows[name]]
            assert [h is None for h in have] == [w is None for w in want], (sym, name)
            assert np.allclose([h for h in have if h is not None], [w for w in want if w is not None], rtol=1e-9, atol=1e-9)


def test_sma_crossover_backtest_by_hand(spark, data_dir, panel):
    got = jobs.sma_crossover_backtest(spark, f"{data_dir}/sf0.001").toPandas().set_index(["symbol", "trade_date"])
    rows = panel[panel["adj_close"].notna() & (panel["volume"] > 0)]
    for sym, g in rows.groupby("symbol"):
        close, opens = g["adj_close"].to_numpy(float), g["adj_open"].to_numpy(float)
        fast = pd.Series(close).rolling(20).mean().to_numpy()
        slow = pd.Series(close).rolling(50).mean().to_numpy()
        d = fast - slow
        cross, last_d = [], None
        for v in d:
            if np.isnan(v):
                cross.append(None)
                continue
            c = 1 if v > 0 and last_d is not None and last_d < 0 else -1 if v < 0 and last_d is not None and last_d > 0 else 0
            cross.append(c)
            if v != 0:
                last_d = v
        holding, value, last_c, entry, realized = [], [], None, None, 0.0
        for k in range(len(close)):
            h = 1 if last_c == 1 else 0
            prev_h = holding[-1] if holding else 0
            if h == 1 and prev_h == 0:
                entry = opens[k]
            if h == 0 and prev_h == 1:
                realized += opens[k] - entry
            holding.append(h)
            value.append(1_000_000 + 3_000_000 * (realized + (close[k] - entry if h else 0.0)))
            if cross[k] not in (None, 0):
                last_c = cross[k]
        have = got.loc[sym].loc[list(g["trade_date"])]
        assert [None if pd.isna(v) else int(v) for v in have["cross"]] == cross
        assert list(have["holding"].astype(int)) == holding
        assert np.allclose(have["value"].to_numpy(float), value, rtol=1e-9)


def test_next_step_sequences_by_hand(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    tp = jobs.training_panel(spark, root).toPandas().sort_values(["symbol", "trade_date"])
    got = jobs.next_step_sequences(spark, root).toPandas().set_index(["symbol", "i"])
    feats = ["market_code", "index_close", "index_return", "index_volume", "index_value", "index_cap",
             "par_value", "adj_close", "return_pct", "adj_volume", "traded_value", "market_cap"]
    for sym, g in tp.groupby("symbol"):
        g = g.reset_index(drop=True)
        n = len(g)
        assert (got.loc[sym].index.size if sym in got.index.get_level_values(0) else 0) == max(n - 60, 0)
        for i in (0, n // 2, n - 61):
            if i < 0 or i >= n - 60:
                continue
            row = got.loc[(sym, i)]
            want_x = g.loc[i:i + 59, feats].astype(float).to_numpy()
            have_x = np.array([[np.nan if v is None else v for v in r] for r in row["x"]], dtype=float)
            assert np.allclose(have_x, want_x, equal_nan=True)
            y = g.loc[i + 60, "adj_close"]
            assert (pd.isna(y) and pd.isna(row["y"])) or row["y"] == pytest.approx(y)
            assert row["start_date"] == g.loc[i, "trade_date"]
