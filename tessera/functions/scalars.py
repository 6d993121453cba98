"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Division uses ``try_divide`` because ANSI mode raises on a zero divisor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strings that stand for a missing value and are read as NULL (exact, case-sensitive).
MISSING_STRINGS = ("NaT", "NaN", "nan", "<NA>", "null", "N/A", "None")

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(a: ColumnLike, b: ColumnLike) -> Column:
    """``100 * a / b``; NULL when ``b`` is 0 or either side is NULL."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double")) * F.lit(100.0)


def finite(c: ColumnLike) -> Column:
    """The value, or NULL when it is NaN or infinite."""
    x = col(c)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)


def nullify_sentinels(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NaN and infinities in floating columns, and the missing-value strings
    in string columns, become NULL; every other value is unchanged."""
    names = set(columns or df.columns)
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in names and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast(f.dataType)).otherwise(c)
        elif f.name in names and isinstance(f.dataType, T.StringType):
            c = F.when(c.isin(*MISSING_STRINGS), F.lit(None).cast("string")).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def floor_to_integer(c: ColumnLike, dtype: T.DataType = T.LongType()) -> Column:
    """The largest integer not above the value (2.5 -> 2, -2.5 -> -3); NULL stays NULL."""
    return F.floor(col(c).cast("double")).try_cast(dtype)


def fill_key_nulls(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """NULL values of string key columns become ``''``; other values stay."""
    string_keys = {f.name for f in df.schema.fields if f.name in key_columns and isinstance(f.dataType, T.StringType)}
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in string_keys else F.col(c) for c in df.columns])


def utc_wall_clock(c: ColumnLike) -> Column:
    """A zoned instant as its UTC wall-clock time without zone (``timestamp_ntz``).

    Independent of the session time zone. A value that already has no zone
    is returned as it is.
    """
    return clock_time(F.unix_micros(col(c)))


def clock_time(micros: ColumnLike) -> Column:
    """The time without zone that lies so many microseconds after 1970 began."""
    passed = F.make_dt_interval(secs=(col(micros).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + passed


def clock_micros(c: ColumnLike) -> Column:
    """The microseconds from the start of 1970 to a time without zone."""
    seconds = F.unix_date(col(c).cast("date")).cast("bigint") * 86_400 + F.hour(col(c)) * 3_600 + F.minute(col(c)) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), col(c)) * 1_000_000).cast("bigint")


def stored_symbol(c: ColumnLike) -> Column:
    """Raw six-character code to its stored form, ``'A'`` + code."""
    return F.concat(F.lit("A"), col(c))


def raw_symbol(c: ColumnLike) -> Column:
    """Stored code back to the raw six characters (its last six)."""
    return F.right(col(c), F.lit(6))


def integer_par(c: ColumnLike) -> Column:
    """Par value text as an integer; NULL for the no-par marker or other text."""
    return F.expr(f"try_cast({c} AS BIGINT)") if isinstance(c, str) else c.try_cast("bigint")


def _cast_to(field_type: T.DataType, source_type: T.DataType, c: Column) -> Column:
    """Cast one column for a target type with the conformance rules."""
    if isinstance(source_type, (T.DoubleType, T.FloatType)):
        c = F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast(source_type)).otherwise(c)
    if isinstance(source_type, T.StringType):
        c = F.when(c.isin(*MISSING_STRINGS), F.lit(None).cast("string")).otherwise(c)
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(field_type, integral) and isinstance(source_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.floor(c).try_cast(field_type)
    if isinstance(field_type, integral) and isinstance(source_type, T.StringType):
        return F.floor(c.try_cast("double")).try_cast(field_type)
    if isinstance(field_type, T.DateType) and isinstance(source_type, T.TimestampType):
        return F.to_date(utc_wall_clock(c))
    if isinstance(field_type, T.TimestampNTZType) and isinstance(source_type, T.TimestampType):
        return utc_wall_clock(c)
    if isinstance(field_type, T.StringType) and isinstance(source_type, T.StringType):
        return c
    if type(field_type) is type(source_type) and not isinstance(field_type, T.DecimalType):
        return c
    return c.try_cast(field_type)


def conform_to_schema(df: DataFrame, target: T.StructType, key_columns: Sequence[str] = ()) -> DataFrame:
    """Fit a frame to a target schema in one ``select``.

    Keeps the columns the target also has, in target order; extra columns are
    dropped and missing ones are not added. Each is cast to the target type:
    NaN and infinities become NULL, values bound for integer columns are
    floored, text that does not parse becomes NULL, zoned timestamps become
    UTC, and NULL string keys become ``''``. Rows are neither added nor removed.
    """
    source = {f.name: f.dataType for f in df.schema.fields}
    keys = set(key_columns)
    out = []
    for f in target.fields:
        if f.name not in source:
            continue
        c = _cast_to(f.dataType, source[f.name], F.col(f.name))
        if f.name in keys and isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(""))
        out.append(c.alias(f.name, metadata=f.metadata) if f.metadata else c.alias(f.name))
    return df.select(*out)
