"""Removal of passages that repeat across documents.

Texts are cut into units at line ends and sentence ends. The digests of all
normalised units are grouped over the whole corpus, and each unit belongs to
the document with the smallest id that holds it; every other occurrence is
removed. Units of one or two words repeat by chance, so they are compared
together with their neighbours, as runs of many words. What stays keeps its
offsets in the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import read_table, staged
from tessera.session import ship_package

#: After a line end, or after the last of the signs that end a sentence.
UNIT_END = re.compile(r"(?<=\n)|(?<=[.!?。！？])(?![.!?。！？])")
#: Shorter units repeat by chance and are compared in runs only.
MIN_UNIT_WORDS = 3
#: So many characters count as a word at least, for text written without spaces.
WORD_CHARACTERS = 8
OUTPUT_ROWS = 50_000


class Unit(NamedTuple):
    start: int
    end: int
    words: int
    digest: int


def units(text: str) -> Iterator[Unit]:
    """The units of a text in order; together they cover it.

    Case and white space do not matter to the digest. It has 64 bits: over
    10^12 distinct units, a given unit meets a wrong equal with a chance of
    about one in ten million.
    """
    start = 0
    for piece in UNIT_END.split(text):
        words = piece.lower().split()
        joined = " ".join(words)
        size = max(len(words), len(joined) // WORD_CHARACTERS)
        yield Unit(start, start + len(piece), size, xxhash.xxh64_intdigest(joined) - (1 << 63))
        start += len(piece)


def compared(parts: list[Unit], min_words: int) -> Iterator[tuple[int, int, int]]:
    """First unit, end (exclusive) and digest of each stretch of a text that is compared.

    A unit with enough words is a stretch by itself. A shorter one is in two:
    the shortest of ``min_words`` words that starts with it, and the shortest
    that ends with it. So whatever its neighbours, it is found in every
    repeated run of that many words.
    """
    worded = [i for i, part in enumerate(parts) if part.words]
    total = [0, *accumulate(parts[i].words for i in worded)]
    digests = b"".join(parts[i].digest.to_bytes(8, "big", signed=True) for i in worded)
    for k, i in enumerate(worded):
        if parts[i].words >= MIN_UNIT_WORDS:
            yield i, i + 1, parts[i].digest
            continue
        ahead = k, bisect_left(total, total[k] + min_words)
        behind = bisect_right(total, total[k + 1] - min_words) - 1, k + 1
        for first, end in (ahead, behind):
            if first >= 0 and end < len(total):
                yield worded[first], worded[end - 1] + 1, xxhash.xxh64_intdigest(digests[8 * first:8 * end], 1) - (1 << 63)


def _stretch_rows(min_words: int):
    """Per document and distinct stretch: digest, id, and whether the document repeats it."""
    names, kinds = ["digest", "id", "again"], [pa.int64(), pa.int64(), pa.bool_()]

    def flush(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for number, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                first_end: dict[int, int] = {}
                again: set[int] = set()
                for start, end, digest in compared(list(units(text.as_py() or "")), min_words):
                    if start >= first_end.setdefault(digest, end):
                        again.add(digest)
                rows.extend((digest, number, digest in again) for digest in first_end)
                if len(rows) >= OUTPUT_ROWS:
                    yield flush(rows)
                    rows = []
        if rows:
            yield flush(rows)

    return read


def cut(text: str, owners: dict[int, int], own_id: int, min_words: int) -> dict:
    """Remove every repeated stretch but those that ``own_id`` itself keeps.

    ``owners`` maps the digests of repeated stretches to the document that
    keeps them; there, the first place stays, and what overlaps it.
    """
    parts = list(units(text))
    kept_in: list[int | None] = [None] * len(parts)
    first_end: dict[int, int] = {}
    for start, end, digest in compared(parts, min_words):
        later = start >= first_end.setdefault(digest, end)
        if digest in owners and (later or owners[digest] != own_id):
            for i in range(start, end):
                kept_in[i] = owners[digest] if kept_in[i] is None else min(kept_in[i], owners[digest])
    removed: list[dict] = []
    joins = False  # whether only white space lies between the last removed unit and this one
    for part, owner in zip(parts, kept_in):
        if owner is None:
            joins = joins and not part.words
        elif joins and removed[-1]["kept_in"] == owner:
            removed[-1]["end"] = part.end
        else:
            removed.append({"start": part.start, "end": part.end, "kept_in": owner})
            joins = True
    edges = [0, *(x for r in removed for x in (r["start"], r["end"])), len(text)]
    kept = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2]) if a < b]
    return {"text": "".join(text[k["start"]:k["end"]] for k in kept), "removed": removed, "kept": kept}


def without_repeated_passages(documents: DataFrame, min_words: int = 20, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """The documents that lose a passage, with what stays of each.

    Repeated lines and sentences go one by one; ``min_words`` is the length
    from which a repeated run goes whose units have one or two words each.
    Returns the id, ``text`` (what stays), ``removed`` (start, end and
    ``kept_in``, the first document that holds the passage) and ``kept`` (start and
    end in the original text), all in characters. Documents without repeated
    passages, null texts and rows without an id are not in the result. Ids are
    integers; rows that share an id are one document to the comparison.
    """
    ship_package(documents.sparkSession)
    texts = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    held = staged(texts.mapInArrow(_stretch_rows(min_words), "digest long, id long, again boolean"), "passage-units")
    repeated = (
        held.groupBy("digest").agg(F.min("id").alias("owner"), F.count(F.lit(1)).alias("n"), F.max("again").alias("again"))
        .where("n > 1 OR again").select("digest", "owner")
    )
    to_cut = staged(
        held.join(repeated, "digest").where("id <> owner OR again")
        .groupBy("id").agg(F.collect_list(F.struct("digest", "owner")).alias("owners"))
        .select("id", "owners.digest", "owners.owner"),
        "repeated-units",
    )
    span = "struct<start:int,end:int>"

    @F.pandas_udf(f"text string, removed array<struct<start:int,end:int,kept_in:long>>, kept array<{span}>")
    def rest(number: pd.Series, text: pd.Series, digest: pd.Series, owner: pd.Series) -> pd.DataFrame:
        rows = [cut(t or "", dict(zip(d.tolist(), o.tolist())), n, min_words) for n, t, d, o in zip(number, text, digest, owner)]
        return pd.DataFrame(rows, columns=["text", "removed", "kept"])

    parts = texts.join(to_cut, "id").select("id", rest.asNondeterministic()("id", "text", "digest", "owner").alias("rest"))
    return parts.where(F.size("rest.removed") > 0).select(F.col("id").alias(id_col), "rest.*")


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """All documents that repeat a passage of an earlier one, without it."""
    return without_repeated_passages(read_table(spark, tables, "documents"))
