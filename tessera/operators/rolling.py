"""Trailing row windows per key.

A window of ``n`` is the key's last ``n`` rows, the current row included,
and its value is NULL unless all ``n`` inputs are non-NULL (pandas
``rolling(n)`` semantics; Spark aggregates would skip NULLs instead).

Spark re-aggregates a sliding frame for every row, so its cost grows with
the frame length. Sums, means, variances and products are therefore taken
from running totals (incremental in Spark) minus the same total ``n`` rows
back (``lag``), all under one window specification: one shuffle by key and
one sort serve every window. Sums of integer columns and of the values
behind a variance are kept in decimal so the differences are exact; a flat
window therefore has variance exactly 0. Products use running sums of
logarithms with separate counts of zero and negative factors. Extremes keep
the native sliding frame.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = T.DecimalType(38, 6)
#: Values behind a variance keep eight decimals; their products then fit a
#: decimal exactly, which Spark would otherwise cut to six.
FINE = T.DecimalType(18, 8)
FINE_SQUARES = T.DecimalType(36, 16)


def key_window(key: str | list[str], order: str | list[str]) -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*orders)


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(-(n - 1), Window.currentRow)


def full(count_in_window: Column, n: int, value: Column) -> Column:
    """``value`` where all ``n`` inputs of the window are non-NULL, else NULL."""
    return F.when(count_in_window == F.lit(n), value)


def sum_type(dtype: T.DataType) -> T.DataType:
    """Type of running totals: exact decimal for integers, double otherwise."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return T.DecimalType(38, 0) if not isinstance(dtype, T.DecimalType) else EXACT
    return T.DoubleType()


def totals(name: str, value: Column, dtype: T.DataType, w: WindowSpec, squares: bool = False) -> dict[str, Column]:
    """Running count and sum (and sum of squares) of ``value`` as named columns.

    Totals start at 0, not NULL, so a window difference is defined even when
    the key's first values are NULL.
    """
    r = running(w)
    t = sum_type(dtype)
    out = {f"_n_{name}": F.count(value).over(r), f"_s_{name}": F.coalesce(F.sum(value.cast(t)).over(r), F.lit(0).cast(t))}
    if squares:
        d = value.cast(FINE)
        out[f"_s_{name}"] = F.coalesce(F.sum(d).over(r), F.lit(0).cast(FINE))
        out[f"_q_{name}"] = F.coalesce(F.sum(d * d).over(r).cast(FINE_SQUARES), F.lit(0).cast(FINE_SQUARES))
    return out


def product_totals(name: str, factor: Column, w: WindowSpec) -> dict[str, Column]:
    """Running totals that give the product of ``factor`` over any window."""
    r = running(w)
    return {
        f"_n_{name}": F.count(factor).over(r),
        f"_lg_{name}": F.coalesce(F.sum(F.when(factor != 0, F.log(F.abs(factor)))).over(r), F.lit(0.0)),
        f"_z_{name}": F.sum(F.when(factor == 0, 1).otherwise(0)).over(r),
        f"_ng_{name}": F.sum(F.when(factor < 0, 1).otherwise(0)).over(r),
    }


def back(total: str, n: int, w: WindowSpec) -> Column:
    """The running total ``total`` over the last ``n`` rows."""
    return F.col(total) - F.lag(total, n, 0).over(w)


def window_count(name: str, n: int, w: WindowSpec) -> Column:
    return back(f"_n_{name}", n, w)


def window_sum(name: str, n: int, w: WindowSpec) -> Column:
    return back(f"_s_{name}", n, w)


def window_square_sum(name: str, n: int, w: WindowSpec) -> Column:
    return back(f"_q_{name}", n, w)


def variance_from(count: Column, s: Column, q: Column, n: int, ddof: int) -> Column:
    """Variance of ``n`` values from exact sums ``s`` and ``q`` (sum of squares)."""
    s, q = s.cast(FINE), q.cast(T.DecimalType(31, 16))
    num = F.lit(n).cast(T.DecimalType(4, 0)) * q - s * s
    var = num.cast("double") / F.lit(float(n) * float(n - ddof))
    return F.greatest(var, F.lit(0.0))


def product_from(zeros: Column, negatives: Column, logs: Column) -> Column:
    """Product of a window's factors from its zero count, negative count and log sum."""
    sign = F.when(negatives % 2 == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(zeros > 0, F.lit(0.0)).otherwise(sign * F.exp(F.coalesce(logs, F.lit(0.0))))


def sliding(agg: Column, w: WindowSpec, n: int) -> Column:
    """A native sliding-frame aggregate over the last ``n`` rows."""
    return agg.over(trailing(w, n))


#: Rows covered by an extreme level grow by this factor from one level to the next.
LEVEL_STEP = 4


def extreme_levels(df, columns: dict[str, str], w: WindowSpec, longest: int):
    """Add ``_{kind}{k}_{column}``: the extreme (``kind`` is ``max`` or ``min``)
    over the last ``4**k`` rows, for every ``k`` with ``4**k <= longest``.

    Each level combines four stretches of the previous one with ``lag``, so an
    extreme over ``n`` rows costs ``log4(n)`` cheap window stages instead of
    ``n`` updates per row in a sliding frame. NULLs are skipped like in
    ``max``/``min``; use :func:`full` with a window count for pandas semantics.
    """
    df = df.withColumns({f"_{kind}0_{c}": F.col(c) for c, kind in columns.items()})
    k = 1
    while LEVEL_STEP ** k <= longest:
        df = df.withColumns({f"_{kind}{k}_{c}": _stretches(c, kind, k - 1, LEVEL_STEP ** k, w) for c, kind in columns.items()})
        k += 1
    return df


def _stretches(column: str, kind: str, k: int, n: int, w: WindowSpec) -> Column:
    """Extreme over the last ``n`` rows from stretches of ``4**k`` rows, which may overlap."""
    level, rows = f"_{kind}{k}_{column}", LEVEL_STEP ** k
    starts = sorted({*range(0, n - rows, rows), n - rows})
    parts = [F.lag(level, s).over(w) if s else F.col(level) for s in starts]
    return (F.greatest if kind == "max" else F.least)(*parts) if len(parts) > 1 else parts[0]


def window_extreme(column: str, n: int, w: WindowSpec, kind: str = "max") -> Column:
    """Extreme over the last ``n`` rows from the levels of :func:`extreme_levels`."""
    k = 0
    while LEVEL_STEP ** (k + 1) <= n:
        k += 1
    return _stretches(column, kind, k, n, w)
