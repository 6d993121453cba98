"""Search for benchmark items inside documents.

An item counts as leaked into a document that holds at least ``threshold`` of
its distinct five-word shingles; an item of fewer words is one shingle. The search keeps MinHash sketches of the
items, which are short, and looks for their values among the shingle hashes of
the documents, which may be long. Items are partitioned by size, and each size
class has a sketch of more values than an item of that class may miss. So a
document that holds enough of an item holds at least one value of its sketch,
and the search loses nothing. Candidates are verified on the shingles' text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import read_table, staged

SHINGLE_WORDS = 5

#: The containment of each item in each document, for DuckDB over ``documents``
#: and ``benchmark`` views; for small tables, as it compares every shingle.
LEAKED_ITEMS_SQL = r"""
WITH w AS (
  SELECT 'd' AS side, doc_id AS id, list_filter(regexp_split_to_array(lower(text), '\s+'), lambda x: x <> '') AS words FROM documents
  UNION ALL
  SELECT 'b', item_id, list_filter(regexp_split_to_array(lower(text), '\s+'), lambda x: x <> '') FROM benchmark),
k AS (SELECT DISTINCT least(5, len(words)) AS k FROM w WHERE side = 'b' AND len(words) > 0),
s AS (
  SELECT DISTINCT side, id, array_to_string(words[i:i + k - 1], ' ') AS shingle
  FROM w, k, unnest(range(1, len(words) - k + 2)) AS r(i)
  WHERE side = 'd' OR k = least(5, len(words))),
n AS (SELECT id, count(*) AS n FROM s WHERE side = 'b' GROUP BY id)
SELECT d.id AS doc_id, b.id AS item_id, count(*) / any_value(n.n) AS containment
FROM s d JOIN s b ON d.shingle = b.shingle AND d.side = 'd' AND b.side = 'b' JOIN n ON n.id = b.id
GROUP BY d.id, b.id HAVING count(*) >= 0.8 * any_value(n.n)
"""


def _words(text_col: str):
    return F.filter(F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"\s+"), lambda w: w != "")


def _runs(words, combine, size: int):
    """One value per run of so many words; texts with fewer words have none."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: combine(*(F.get(words, i + k) for k in range(size))))


def _joined(*words):
    return F.concat_ws(" ", *words)


def leaked_items(documents: DataFrame, items: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                 item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per document and item it holds: both ids and ``containment``.

    Words are compared in lower case, split at white space. Items with fewer
    than five words match where their words stand in a row. Texts without
    words never match, nor do null texts. Rows that share an id are read as one text each, and rows
    without an id never match.
    """
    item_shingles = staged(
        items.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), _words(text_col).alias("words"))
        .where(F.size("words") > 0).select("item", F.explode(
            F.when(F.size("words") < SHINGLE_WORDS, F.array(_joined("words"))).otherwise(_runs(F.col("words"), _joined, SHINGLE_WORDS))
        ).alias("shingle")).distinct(),
        "item-shingles",
    )
    sizes = [r["size"] for r in item_shingles.select(F.size(F.split("shingle", " ")).alias("size")).distinct().collect()]

    def shingles(combine):
        """The runs of a document's words that are as long as some item's shingles: five lengths at most."""
        return F.explode(F.concat(F.array().cast("array<string>" if combine is _joined else "array<bigint>"),
                                  *(_runs(F.col("words"), combine, size) for size in sizes)))

    # A missing word leaves a hash as it is.
    of_item = F.collect_list(F.xxhash64(*(F.get(F.split("shingle", " "), k) for k in range(SHINGLE_WORDS))))
    sized = item_shingles.groupBy("item").agg(F.array_sort(of_item).alias("hashes")).withColumn("n", F.size("hashes"))
    class_limit = F.pow(F.lit(2), F.ceil(F.log2("n")))
    sketch_size = (F.floor(class_limit * (1 - threshold) + 1e-9) + 1).cast("int")
    sketches = staged(
        sized.select("item", F.explode(F.slice("hashes", F.lit(1), sketch_size)).alias("hash")), "item-sketches"
    )

    texts = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hashed = texts.select("id", _words("text").alias("words")).select(
        "id", shingles(F.xxhash64).alias("hash"))
    candidates = staged(
        hashed.join(sketches, "hash").groupBy("id").agg(F.collect_set("item").alias("items")), "leak-candidates"
    )

    suspect = texts.join(candidates, "id").select("id", "items", _words("text").alias("words")).select(
        "id", "items", shingles(_joined).alias("shingle"))
    held = (
        suspect.join(item_shingles, "shingle").where(F.array_contains("items", F.col("item")))
        .groupBy("id", "item").agg(F.countDistinct("shingle").alias("held"))
    )
    return (
        held.join(sized.select("item", "n"), "item")
        .where(F.col("held") >= F.col("n") * threshold - 1e-9)
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), (F.col("held") / F.col("n")).alias("containment"))
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """All benchmark items found in the documents."""
    return leaked_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
