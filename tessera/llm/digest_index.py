"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, with one row for each
distinct text seen so far. A batch is reduced to one row per digest first, so
however many copies a text has, the merge join with the index meets it once.
Digests that the index lacks are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import attach_groups, read_table, staged
from tessera.session import new_work_path
from tessera.sources.sinks import path_exists

#: Deleted before texts are compared: space, tab, line feed, vertical tab,
#: form feed, carriage return.
IGNORED_CHARACTERS = " \t\n\x0b\x0c\r"

#: The row that stays for each document, for DuckDB over a ``documents`` view.
KEPT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id,
       first(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first(doc_id) OVER w AS kept,
       text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""


class DigestIndex:
    """A table of text digests, each with the id of the row that stays for it.

    The files under ``path`` are the index; ``table`` is only the name by which
    a session knows them. Where the catalog lacks the name, as after a restart
    with Spark's default catalog, it is given to the files again. ``buckets``
    counts for a new index only; an old one keeps its own number.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = 64):
        self.spark, self.table, self.path = spark, table, path
        layout = f"{path}/_layout"  # hidden from readers of the index
        if not path_exists(spark, f"{layout}/_SUCCESS"):
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("overwrite").parquet(layout)
        self.buckets = spark.read.parquet(layout).first()["buckets"]
        if not spark.catalog.tableExists(table):
            spark.sql(
                f"CREATE TABLE {table} (text_sha256 STRING, keep_id BIGINT) USING parquet CLUSTERED BY (text_sha256) "
                f"SORTED BY (text_sha256) INTO {self.buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, batch: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Deduplicate a batch against the index and within itself, then append its new texts.

        Returns for every row its id, ``keep_id`` (the row that stays for its
        text), ``group_size`` (rows of the batch with that text), ``kept`` and
        ``text_sha256``. Of the copies in a batch the one with the most
        characters stays, then the smallest id; a null id stays only where no
        copy has one. A text that the index holds already keeps its old owner.
        Null texts count as empty. Rows that repeat an id and a text are all
        marked alike. Ids are integers.
        """
        text = F.coalesce(text_col, F.lit(""))
        digests = staged(
            batch.select(
                F.col(id_col).alias("id"),
                F.char_length(text).alias("n"),
                F.sha2(F.translate(text, IGNORED_CHARACTERS, "").cast("binary"), 256).alias("text_sha256"),
            ),
            "text-digests",
        )
        best = F.min(F.struct(-F.col("n"), F.col("id").isNull(), F.col("id").alias("id")))
        groups = digests.groupBy("text_sha256").agg(best["id"].alias("owner"), F.count(F.lit(1)).alias("group_size"))
        fresh = groups.join(self.rows().hint("merge"), "text_sha256", "left_anti")
        (
            fresh.select("text_sha256", F.col("owner").cast("long").alias("keep_id"))
            .repartition(self.buckets, "text_sha256")
            .write.mode("append").bucketBy(self.buckets, "text_sha256").sortBy("text_sha256").saveAsTable(self.table)
        )
        sizes = digests.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"))
        owners = staged(sizes.join(self.rows().hint("merge"), "text_sha256"), "text-owners")
        return attach_groups(digests, owners, "text_sha256", "group_size").select(
            F.col("id").alias(id_col), "keep_id", "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
        )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the shared work folder."""
    name = f"text_digests_{uuid.uuid4().hex[:12]}"
    return DigestIndex(spark, name, new_work_path(spark, name))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return new_index(spark).add(read_table(spark, tables, "documents"))
