"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept, and calls one
operator of ``tessera.llm``: bad documents go, then exact copies, near copies
and documents that hold benchmark items; what stays is encoded. ``run`` writes
every stage's result to the shared work folder and reads it again, so a lost
executor repeats one stage at most. Stages tell rows apart by a number of their
own, so ids may be missing or shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, digest_index, quality, simhash, subwords
from tessera.llm.staging import read_table, staged


#: Numbers the rows from the first stage to the last but one.
ROW = "corpus_row"


#: Marks the column in the schema, which Parquet keeps, as another one may have its name.
IS_NUMBER = {"numbers_rows": True}


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique number each, in the order of their ids; rows without an id come last.

    A column of that name that the documents bring along is replaced.
    """
    if ROW in docs.columns and docs.schema[ROW].metadata == IS_NUMBER:
        return docs
    order = [F.col("doc_id").asc_nulls_last(), F.col(ROW)]
    by_id = docs.withColumn(ROW, F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    number = F.monotonically_increasing_id().alias(ROW, metadata=IS_NUMBER)
    return staged(by_id.drop(ROW).select("*", number), "numbered-documents")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose number is not in ``dropped``."""
    return docs.join(staged(dropped.select(ROW).distinct(), "dropped-documents"), ROW, "left_anti").select(docs.columns)


def drop_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what the quality classifier accepts."""
    docs = _numbered(docs)
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.bad_probability(F.col("text"), model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    docs = _numbered(docs)
    return _without(docs, digest_index.new_index(spark).add(docs, id_col=ROW).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    docs = _numbered(docs)
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_bits=2, id_col=ROW)
    return _without(docs, groups.where(F.col(ROW) != F.col("component_id")))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    docs = _numbered(docs)
    return _without(docs, decontaminate.leaked_items(docs, read_table(spark, sf_dir, "benchmark"), id_col=ROW))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return subwords.encode_documents(docs.drop(ROW), subwords.vocabulary_file())


STAGES = [
    ("quality", drop_bad),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
