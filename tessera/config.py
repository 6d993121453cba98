"""Configuration of the daily feature job.

One frozen object holds every parameter, so no operator reads the clock or a
global setting. The defaults are the windows and signal pairs of the daily
stock feature table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Headline index names in the index table and the market code each maps to.
HEADLINE_INDEXES = {"코스피": "KOSPI", "코스닥": "KOSDAQ"}
# Listing attribute values that make a row eligible for the feature table.
EQUITY_SECURITY_TYPE = "주권"
COMMON_SHARE_CLASS = "보통주"
NO_PAR_VALUE = "무액면"
ELIGIBLE_MARKETS = ("KOSPI", "KOSDAQ")


@dataclass(frozen=True)
class FeatureConfig:
    """Parameters of the daily feature table.

    ``agg_days`` are the row windows of means, sums, returns and volatility;
    ``high_low_days`` those of rolling highs and lows. ``cross_pairs`` lists
    (signal column, left line, right line). The ``*_textbook`` switches turn
    on the conventional form of three formulas whose stored form differs
    (annualizing exponent, volatility scaling, lower Bollinger breakout).
    ``as_of`` is the run date used for listing age; ``run_ts`` the version
    stamped on written rows.
    """

    agg_days: tuple[int, ...] = (5, 20, 60, 120, 240, 720)
    high_low_days: tuple[int, ...] = (240, 252)
    cross_pairs: tuple[tuple[str, str, str], ...] = (
        ("macd_cross", "macd", "macd_signal"),
        ("stoch_fast_cross", "fast_k", "fast_d"),
        ("stoch_slow_cross", "slow_k", "slow_d"),
    )
    trading_days_per_year: int = 240
    annualize_exponent_textbook: bool = False
    volatility_textbook: bool = False
    breakout_lower_textbook: bool = False
    macd_fast: int = 12
    macd_slow: int = 26
    macd_sign: int = 9
    rsi_window: int = 14
    stoch_window: int = 14
    stoch_smooth: int = 3
    bb_window: int = 20
    bb_dev: float = 2.0
    breakout_factor: float = 1.15
    as_of: dt.date | None = None
    run_ts: dt.datetime | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def lookback_days(self) -> int:
        """Trading days an incremental refresh recomputes before its first new date."""
        return max(self.agg_days)
