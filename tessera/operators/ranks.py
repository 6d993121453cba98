"""Cross-sectional average ranks.

``average_rank`` gives each value its ascending rank within its group, ties
sharing the mean of their positions (pandas ``rank()``): for 10, 20, 20, NULL,
30 the ranks are 1, 2.5, 2.5, NULL, 4. The percent rank divides by the
group's number of non-NULL values.

Each group is sorted in one task. The groups here are trading dates, which
hold one bar per listed symbol, so they do not grow with the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def average_rank(df: DataFrame, by: Sequence[str], value: str, rank_name: str, pct_name: str | None = None) -> DataFrame:
    """Add ``rank_name`` (and ``pct_name``) ranking ``value`` within ``by``.

    NULL values get a NULL rank and are not counted.
    """
    x = F.col(value)
    inside = Window.partitionBy(*by).orderBy(x.asc_nulls_last())
    df = df.withColumn(rank_name, F.when(x.isNotNull(), (F.rank().over(inside) + F.count(x).over(inside)) / F.lit(2.0)))
    if pct_name:
        df = df.withColumn(pct_name, F.col(rank_name) / F.count(x).over(Window.partitionBy(*by)))
    return df


def cross_section_ranks(bars: DataFrame) -> DataFrame:
    """Market-cap and traded-value ranks of each bar among the bars of its date."""
    out = average_rank(bars, ["trade_date"], "market_cap", "cap_rank", "cap_rank_pct")
    return average_rank(out, ["trade_date"], "traded_value", "value_rank", "value_rank_pct")
