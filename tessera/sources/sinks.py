"""Writing tables: create, append, keyed upsert and versioned insert.

A table is a folder of Parquet files. Partitioned writes are rebalanced by the
partition column first: small partitions get one file each, and adaptive
execution spreads a large one over several tasks and files.
The schema, with key and version columns flagged in the field metadata, is
kept in the hidden ``_schema``
subfolder (Spark skips names starting with ``_`` when reading data), so an
empty table still knows its columns and key. Writes go through Spark only, so
any Hadoop-compatible shared file system works.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalars import conform_to_schema, stored_symbol
from tessera.sources.schemas import key_columns, version_columns, with_roles

SCHEMA_DIR = "_schema"
#: Version 2 pages store whole numbers and decimals as differences, which are small within a key's ordered rows.
COMPACT = {"compression": "zstd", "parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return fs.getFileStatus(p).isFile()


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (staging areas only)."""
    p, fs = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{SCHEMA_DIR}")


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    return spark.read.parquet(f"{path.rstrip('/')}/{SCHEMA_DIR}").schema


def create_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    key: Sequence[str] = (),
    version: Sequence[str] = (),
    partition_by: str | None = None,
) -> bool:
    """Create the table at ``path`` if it does not exist; True when created.

    ``key`` and ``version`` default to the columns flagged in ``schema``.
    ``partition_by`` names a column the data files are partitioned by.
    """
    if table_exists(spark, path):
        return False
    roles = with_roles(schema, key or key_columns(schema), version or version_columns(schema))
    if partition_by:
        fields = [T.StructField(f.name, f.dataType, f.nullable, {**f.metadata, "partition": True})
                  if f.name == partition_by else f for f in roles.fields]
        roles = T.StructType(fields)
    spark.createDataFrame([], roles).coalesce(1).write.mode("error").parquet(f"{path.rstrip('/')}/{SCHEMA_DIR}")
    return True


def _partition_column(schema: T.StructType) -> str | None:
    for f in schema.fields:
        if f.metadata.get("partition"):
            return f.name
    return None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read every row of a table created by :func:`create_table`."""
    return spark.read.schema(table_schema(spark, path)).parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append rows as they are: nothing is merged or removed."""
    writer = (df.hint("rebalance", partition_by) if partition_by else df).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def append_to_table(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append ``df`` to a created table, columns matched by name."""
    schema = table_schema(spark, path)
    part = _partition_column(schema)
    append_rows(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), path, part)


def _merge_folder(path: str) -> str:
    return f"{path.rstrip('/')}-merges"


def _replace(spark: SparkSession, path: str, merge: str) -> None:
    """Put a staged merge in place of what it replaces, and mark it as applied.

    Doing it again gives the same table.
    """
    schema = spark.read.parquet(f"{merge}/schema").schema
    part = _partition_column(schema)
    writer = spark.read.schema(schema).parquet(f"{merge}/rows").write.mode("overwrite")
    if part:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(part)
    writer.parquet(path)
    if not table_exists(spark, path):  # an unpartitioned table is overwritten as a whole
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{path.rstrip('/')}/{SCHEMA_DIR}")
    spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(f"{merge}/applied")


def finish_merges(spark: SparkSession, path: str) -> None:
    """Apply merges that were staged in full when their process stopped."""
    folder, fs = _fs_path(spark, _merge_folder(path))
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        merge = status.getPath().toString()
        if path_exists(spark, f"{merge}/ready/_SUCCESS") and not path_exists(spark, f"{merge}/applied/_SUCCESS"):
            _replace(spark, path, merge)


def upsert_by_key(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: Sequence[str] | None = None,
    version: Sequence[str] | None = None,
    key_decides_partition: bool = False,
) -> None:
    """Merge ``batch`` into the table at ``path`` by key.

    With ``version`` columns, each key keeps its newest row among the table's
    row and the batch's rows (rows with NULL versions are oldest), so applying
    a batch twice, or an older batch later, changes nothing. Without them the
    batch must hold one row per key and replaces the table's rows.

    Only the partitions of the batch's rows are rewritten. A row that would move
    its key to another partition is an error; to find one, the keys of the
    whole table are read, unless ``key_decides_partition`` says that a key's
    partition follows from the key. The merged rows are staged in full before any is replaced; after
    a stop in between, the next merge or :func:`finish_merges` completes it.
    """
    finish_merges(spark, path)
    schema = table_schema(spark, path)
    key = list(key or key_columns(schema))
    version = list(version or version_columns(schema))
    part = _partition_column(schema)
    cols = [f.name for f in schema.fields]
    merge = f"{_merge_folder(path)}/{uuid.uuid4().hex[:12]}"
    batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).write.parquet(f"{merge}/batch")
    batch = spark.read.schema(schema).parquet(f"{merge}/batch")
    keys = batch.select(*key).distinct()
    target = read_table(spark, path)
    if part:
        if not key_decides_partition and part not in key:
            places = target.select(*key, F.col(part).alias("_place")).join(batch.select(*key, part), key)
            if not places.where(~F.col("_place").eqNullSafe(F.col(part))).isEmpty():
                raise ValueError(f"the batch moves a key to another {part}; a key must keep its partition")
        target = target.join(batch.select(part).distinct(), part, "left_semi")
    if version:
        candidates = target.join(keys, key, "left_semi").unionByName(batch)
        order = F.struct(*[F.struct(F.col(v).isNotNull(), F.col(v)) for v in version])
        winners = (
            candidates.groupBy(*key)
            .agg(F.max_by(F.struct(*[c for c in cols if c not in key]), order).alias("_row"))
            .select(*key, "_row.*")
            .select(*cols)
        )
    else:
        if not batch.groupBy(*key).count().where("count > 1").isEmpty():
            raise ValueError("the batch holds more than one row for a key; give version columns or reduce it")
        winners = batch
    merged = target.join(keys, key, "left_anti").unionByName(winners)
    (merged.hint("rebalance", part) if part else merged).write.parquet(f"{merge}/rows")
    for name in ("schema", "ready"):
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{merge}/{name}")
    _replace(spark, path, merge)
    remove_own_path(spark, merge)


def versioned_insert(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    schema: T.StructType,
    run_ts: dt.datetime,
    partition_by: str | None = "trade_month",
    prefix_symbol: bool = True,
) -> int:
    """Create the versioned table if absent, conform the batch to it, stamp
    every row with ``run_ts`` and append it; return the rows written.

    Older versions stay; the newest version of each key wins on read
    (:func:`tessera.sources.tables.versioned_scan`). The row count comes from
    an observation of the write itself, not a second pass. Partitioned data
    files are only created for rows, so an empty batch writes nothing.

    A table created without a partition column stays so; its rows are written
    where they were computed, so rows of many columns are not shuffled again.
    """
    full_schema = schema
    if partition_by and partition_by not in schema.fieldNames():
        full_schema = T.StructType(schema.fields + [T.StructField(partition_by, T.DateType(), True)])
    create_table(spark, path, full_schema, partition_by=partition_by)
    stored = table_schema(spark, path)
    rows = batch
    if prefix_symbol and "symbol" in rows.columns:
        rows = rows.withColumn("symbol", stored_symbol("symbol"))
    rows = rows.withColumn("_ts", F.lit(run_ts).cast("timestamp"))
    if _partition_column(stored) == "trade_month":
        rows = rows.withColumn("trade_month", F.trunc("trade_date", "month"))
    conformed = conform_to_schema(rows, stored, key_columns(stored))
    observation = Observation("versioned_insert")
    observed = conformed.observe(observation, F.count(F.lit(1)).alias("rows"))
    part = _partition_column(stored)
    writer = (observed.hint("rebalance", part) if part else observed).write.mode("append").options(**COMPACT)
    if part:
        writer = writer.partitionBy(part)
    writer.parquet(path)
    return int(observation.get.get("rows", 0))
