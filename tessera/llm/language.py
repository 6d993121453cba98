"""Language identification by nearest centroid.

A text is a vector of hashed three-byte sequences with TF-IDF weights and unit
length. Each language has several centroids, found by clustering; a text gets
the language of the nearest one by cosine. A text further from its centroid
than almost all training texts is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import read_table
from tessera.session import ship_package

DIMENSIONS = 4096
UNDETERMINED = "und"
#: Texts held as vectors at once, and bytes hashed at once.
TEXT_BLOCK, BYTE_BLOCK = 256, 1 << 20
#: ASCII bytes that are not letters become spaces.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def count_vector(text: str | None) -> np.ndarray:
    """How often each hashed sequence of three bytes occurs in the lower-cased text."""
    data = np.frombuffer(f" {(text or '').lower()} ".encode().translate(LETTERS), np.uint8)
    counts = np.zeros(DIMENSIONS, np.int64)
    for start in range(0, len(data) - 2, BYTE_BLOCK):
        part = data[start:start + BYTE_BLOCK + 2].astype(np.uint32)
        code = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(code >> 20, minlength=DIMENSIONS)
    return counts


def _blocks(texts: list) -> Iterator[np.ndarray]:
    for i in range(0, len(texts), TEXT_BLOCK):
        yield np.array([count_vector(t) for t in texts[i:i + TEXT_BLOCK]], np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]  # of each centroid
    least: np.ndarray  # cosine below which a text is rejected, per centroid

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def predict(self, texts: list) -> pd.DataFrame:
        """Language, score from 0 to 1 (the cosine) and rejection of each text."""
        out = []
        for i, counts in enumerate(_blocks(texts)):
            cosines = self.vectors(counts) @ self.centroids.T
            best = cosines.argmax(axis=1)
            for text, k, cosine in zip(texts[i * TEXT_BLOCK:], best, cosines.max(axis=1)):
                if text is None or not any(map(str.isalpha, text)):
                    out.append((UNDETERMINED, 0.0, True))
                else:
                    out.append((self.languages[k], float(np.clip(cosine, 0, 1)), bool(cosine < self.least[k])))
        return pd.DataFrame(out, columns=["language", "score", "rejected"])


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids by cosine and each vector's own, from spread-out starts."""
    centroids = [vectors.mean(axis=0)]
    for _ in range(min(clusters, len(vectors)) - 1):
        centroids.append(vectors[(vectors @ _unit(np.array(centroids)).T).max(axis=1).argmin()])
    centroids = _unit(np.array(centroids))
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        kept = np.unique(own)
        centroids = _unit(np.array([vectors[own == k].mean(axis=0) for k in kept]))
    return centroids, (vectors @ centroids.T).argmax(axis=1)


def _sequence_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of the task's texts each hashed sequence occurs."""
    total = np.zeros(DIMENSIONS, np.int64)
    for batch in batches:
        for counts in _blocks(batch.column(0).to_pylist()):
            total += (counts > 0).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS)), pa.array(total)], ["sequence", "texts"])


def fit(training: DataFrame, text_col: str, language_col: str, clusters: int = 4, sample_per_language: int = 600,
        reject_share: float = 0.002) -> LanguageModel | None:
    """Learn a model from the rows that have a text and a language; None if there are none.

    Document frequencies cover all these rows. The centroids are fitted on a
    random sample of about ``sample_per_language`` texts of each language.
    """
    spark = training.sparkSession
    ship_package(spark)
    known = training.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")).dropna()
    sizes = {r["language"]: r["count"] for r in known.groupBy("language").count().collect()}
    if not sizes:
        return None
    texts = known.select("text").mapInArrow(_sequence_texts, "sequence long, texts long").groupBy("sequence").agg(F.sum("texts"))
    frequency = np.zeros(DIMENSIONS)
    for sequence, count in texts.collect():
        frequency[sequence] = count
    idf = np.log((1 + sum(sizes.values())) / (1 + frequency)) + 0.1

    @F.pandas_udf("binary")
    def packed(column: pd.Series) -> pd.Series:
        return pd.Series([count_vector(t).astype(np.uint32).tobytes() for t in column], dtype=object)

    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_per_language / n))))
    drawn = known.where(F.rand(seed=11) < F.element_at(share, F.col("language")))
    rows = drawn.select("language", packed("text").alias("counts")).toPandas()
    model = LanguageModel(idf.astype(np.float32), np.empty((0, DIMENSIONS), np.float32), [], np.empty(0))
    for language, group in rows.groupby("language"):
        counts = np.array([np.frombuffer(c, np.uint32) for c in group["counts"]], np.float32)
        vectors = model.vectors(counts)
        centroids, own = _cluster(vectors, clusters)
        near = (vectors * centroids[own]).sum(axis=1)
        model.centroids = np.vstack([model.centroids, centroids])
        model.languages += [language] * len(centroids)
        model.least = np.append(model.least, [np.quantile(near[own == k], reject_share) if (own == k).any() else 0.0 for k in range(len(centroids))])
    return model


def identified(texts: Column, model: LanguageModel | None) -> Column:
    """Language, score and rejection of a text column.

    Null texts and texts without letters are undetermined with score 0, and so
    is every text if there was nothing to learn from.
    """

    @F.pandas_udf("language string, score double, rejected boolean")
    def identify(column: pd.Series) -> pd.DataFrame:
        if model is None or not model.languages:
            return pd.DataFrame({"language": [UNDETERMINED] * len(column), "score": 0.0, "rejected": True})
        return model.predict(column.tolist())

    return identify.asNondeterministic()(texts)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    documents = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(documents.where(~held_out), "text", "lang")
    found = documents.select("doc_id", held_out.alias("held_out"), identified(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected")
