"""Reading tables and the read-side table helpers.

Each helper is a plain DataFrame expression that Catalyst plans: predicates
and projections reach the Parquet scan, versions are resolved with a partial
aggregate, counts and extremes are ordinary aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tessera.sources.schemas import INPUT_SCHEMAS, key_columns, version_columns

ColumnLike = Column | str


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from folder ``root`` with its explicit schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def register_inputs(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Register input tables as temporary views under their names."""
    frames = {}
    for name in names or INPUT_SCHEMAS:
        df = read_input(spark, root, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def register_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Register an input table with the columns and types that its files have.

    Only the declared key is added, as field metadata.
    """
    stored = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    declared = set(key_columns(INPUT_SCHEMAS[name]))
    df = stored.select(*[F.col(c).alias(c, metadata={"key": True}) if c in declared else F.col(c) for c in stored.columns])
    df.createOrReplaceTempView(name)
    return df


def _as_column(expr: ColumnLike) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr


def combine_predicates(predicates: Sequence[ColumnLike | None] | ColumnLike | None, operator: str = "AND") -> Column | None:
    """Combine predicates with AND or OR; ``None`` and empty strings are ignored."""
    if predicates is None:
        return None
    if isinstance(predicates, (str, Column)):
        predicates = [predicates]
    parts = [_as_column(p) for p in predicates if p is not None and not (isinstance(p, str) and not p.strip())]
    if not parts:
        return None
    op = operator.strip().upper()
    if op not in ("AND", "OR"):
        raise ValueError(f"operator must be AND or OR, not {operator!r}")
    return reduce((lambda a, b: a & b) if op == "AND" else (lambda a, b: a | b), parts)


def predicate_filter(df: DataFrame, predicates, operator: str = "AND") -> DataFrame:
    """Filter by predicates combined with ``operator``; no predicate keeps every row."""
    cond = combine_predicates(predicates, operator)
    return df if cond is None else df.where(cond)


def sort_columns(order_by: Sequence[ColumnLike] | None) -> list[Column]:
    """Sort keys with NULLs last: ``'col'`` ascends, ``'col DESC'`` descends."""
    out = []
    for item in order_by or []:
        if isinstance(item, Column):
            out.append(item)
            continue
        parts = item.strip().split()
        name = parts[0]
        desc = len(parts) > 1 and parts[1].upper() == "DESC"
        out.append(F.col(name).desc_nulls_last() if desc else F.col(name).asc_nulls_last())
    return out


def order_rows(df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Multi-column sort with a direction per column and NULLs last."""
    return df.orderBy(*sort_columns(order_by))


def table_scan(
    df: DataFrame,
    columns: Sequence[ColumnLike] | None = None,
    where=None,
    where_operator: str = "AND",
    distinct: bool = False,
    order_by: Sequence[ColumnLike] | None = None,
) -> DataFrame:
    """Filtered, projected, optionally distinct and ordered read.

    ``columns`` may hold names or SQL expressions; none means all columns.
    Predicates combine with ``where_operator``; empty ones are ignored.
    """
    out = predicate_filter(df, where, where_operator)
    if columns:
        out = out.select(*[F.col(c) if isinstance(c, str) and c.isidentifier() else _as_column(c) for c in columns])
    if distinct:
        out = out.distinct()
    if order_by:
        out = out.orderBy(*sort_columns(order_by))
    return out


def versioned_scan(
    df: DataFrame,
    key: Sequence[str] | None = None,
    version: Sequence[str] | None = None,
    where=None,
    where_operator: str = "AND",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Newest version of each key of an append-only versioned table.

    With ``columns`` only these are returned, and only these, the key and the
    version are read; ``where`` may use no others.

    The newest row per key is the one with the greatest ``version`` tuple
    (later columns break ties). It is picked with ``max_by`` over a struct,
    an aggregate that Spark combines map-side, so a key with very many
    versions never gathers in one task. Filters apply after the choice, so
    an older version never reappears.
    """
    key = list(key or key_columns(df.schema))
    version = list(version or version_columns(df.schema))
    if not key or not version:
        raise ValueError("a versioned scan needs key and version columns")
    cols = list(columns or df.columns)
    if columns:
        df = df.select(*dict.fromkeys([*key, *version, *columns]))
    rest = [c for c in df.columns if c not in key]
    latest = (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*rest), F.struct(*version)).alias("_row"))
        .select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest])
    )
    return predicate_filter(latest, where, where_operator).select(*cols)


def sql_query(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run a caller's SQL over the registered tables and views."""
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def count_rows(df: DataFrame, columns: Sequence[str] | None = None, where=None, where_operator: str = "AND",
               versioned: bool = False) -> DataFrame:
    """Filtered ``COUNT(*)``, or ``COUNT(col)`` per column; on a versioned
    table only the newest row of each key is counted."""
    base = versioned_scan(df) if versioned else df
    base = predicate_filter(base, where, where_operator)
    if not columns:
        return base.agg(F.count(F.lit(1)).alias("count"))
    return base.agg(*[F.count(c).alias(f"count_{c}") for c in columns])


def min_max(df: DataFrame, columns: Sequence[str], where=None, where_operator: str = "AND",
            is_max: bool = True, is_min: bool = True) -> DataFrame:
    """Filtered maximum and/or minimum of each column, maximum first."""
    if not (is_max or is_min):
        raise ValueError("ask for the maximum, the minimum or both")
    base = predicate_filter(df, where, where_operator)
    aggs = []
    for c in columns:
        if is_max:
            aggs.append(F.max(c).alias(f"max_{c}"))
        if is_min:
            aggs.append(F.min(c).alias(f"min_{c}"))
    return base.agg(*aggs)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None, where=None,
                  order_by: Sequence[ColumnLike] | None = None) -> DataFrame:
    """Distinct combinations of ``columns`` (all columns when none)."""
    out = predicate_filter(df, where)
    out = (out.select(*columns) if columns else out).distinct()
    return out.orderBy(*sort_columns(order_by)) if order_by else out


def find_table(spark: SparkSession, name: str) -> str:
    """Resolve a table name to exactly one catalog entry.

    A qualified name must exist. An unqualified name may match a temporary
    view or tables in several databases; no match or more than one match is
    an error rather than an empty answer.
    """
    if "." in name:
        if not spark.catalog.tableExists(name):
            raise ValueError(f"table {name} does not exist")
        return name
    matches = []
    for t in spark.catalog.listTables():
        if t.name == name and t.isTemporary:
            matches.append(name)
    for db in spark.catalog.listDatabases():
        for t in spark.catalog.listTables(db.name):
            if t.name == name and not t.isTemporary:
                matches.append(f"{db.name}.{name}")
    if not matches:
        raise ValueError(f"table {name} does not exist")
    if len(matches) > 1:
        raise ValueError(f"table name {name} is ambiguous: {sorted(set(matches))}")
    return matches[0]


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Column positions, names, Spark SQL type names and key flags of a table.

    The key comes from the field metadata the table was created with, or from
    a ``primary_key`` table property (comma-separated) when it has none.
    """
    qualified = find_table(spark, name)
    schema = spark.table(qualified).schema
    keys = set(key_columns(schema))
    if not keys:
        try:
            props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
            keys = {k.strip() for k in props.get("primary_key", "").split(",") if k.strip()}
        except AnalysisException:
            keys = set()
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.name in keys) for i, f in enumerate(schema.fields)]
    out_schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
            T.StructField("is_key", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, out_schema)


def project_rename(df: DataFrame, columns: Sequence[str] | None = None, renames: dict[str, str] | None = None,
                   prefix: str | None = None, prefixed: Sequence[str] | None = None) -> DataFrame:
    """Select ``columns`` (all when none), rename by ``renames`` and put
    ``prefix`` in front of the ``prefixed`` columns (all selected ones when
    none are named)."""
    out = df.select(*columns) if columns else df
    if renames:
        out = out.withColumnsRenamed(renames)
    if prefix:
        names = set(prefixed or out.columns)
        out = out.select(*[F.col(c).alias(f"{prefix}{c}") if c in names else F.col(c) for c in out.columns])
    return out
