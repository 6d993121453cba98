"""Two-pass external shuffle of a corpus into training shards.

The first pass scatters the records uniformly over buckets of bounded size by
a seeded hash of their id and text. The second shuffles each bucket in memory (Spark's
``shuffle`` is a Fisher-Yates shuffle) and writes it. Laid end to end, the
buckets are one random order of all records, which is cut into shards whose
row counts differ by one at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.staging import read_table, staged
from tessera.session import new_work_path


def shuffle_into_shards(records: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                        seed: int = 17, bucket_bytes: int = 16 << 20) -> DataFrame:
    """The records in random order with their ``shard`` and gapless ``slot`` in it.

    All rows are kept: repeated rows, null texts (counted as one byte) and an
    empty table need no special care. Rows that share an id, null included,
    are spread by their texts; only rows that repeat both share a bucket. Input columns named ``shard`` or ``slot`` are replaced.
    """
    records = records.drop("shard", "slot")
    stored_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)) + 1
    total_bytes, total = records.agg(F.sum(stored_bytes.cast("long")), F.count(F.lit(1))).first()
    buckets = max(1, math.ceil((total_bytes or 0) / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(buckets)).cast("int")

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(
        records.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
        .select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")),
        "bucket-starts",
    )
    shuffled = (
        records.select(bucket.alias("bucket"), F.struct(*records.columns).alias("record"))
        .repartitionById(buckets, F.col("bucket"))
        .groupBy("bucket").agg(F.collect_list("record").alias("records"))
        .join(starts, "bucket")
        .select("start", F.posexplode(F.shuffle("records", seed)).alias("offset", "record"))
        .withColumn("position", F.col("start") + F.col("offset"))
    )
    return in_shards(shuffled, total, shards).select("record.*", "shard", "slot")


def in_shards(placed: DataFrame, total: int, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows whose ``position`` (long) counts from 0 to ``total``."""
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(cast(shard AS long) * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("position") - first)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write one folder per shard, rows in slot order within each file, and read it back."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shuffle all documents into 16 shards, write them, and list where each one went."""
    documents = read_table(spark, tables, "documents")
    written = write_shards(shuffle_into_shards(documents), new_work_path(spark, "document-shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
