"""Subword encoding and decoding of texts with a given byte-pair vocabulary.

The distinct words of many texts are encoded together: an index maps each pair
of neighbouring symbols to all its positions, the pairs that have a rank are
merged in ascending order of rank, and each merge updates the entries of its
neighbours. The words of each text are then looked up. Results equal those of the tokenizer
that the vocabulary file describes, with special tokens read in the text and
none added.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.staging import read_table
from tessera.session import ship_package

#: White space to Python's split() but not to Unicode.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
#: Letters and digits that Unicode added after version 16, which splits as this vocabulary does: to it they are other characters.
LATER_CHARACTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF
18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD
323B0-33479 3D000-3FC3F
"""
#: The capitals of Unicode 16 and 17, which Python's lower() may not know yet.
NEW_CAPITALS = "1C89 A7CB-A7CC A7CE A7D2 A7D4 A7DA A7DC 10D50-10D65 16EA0-16EB8"
#: A private-use character: neither letter nor digit.
OTHER = "\ue000"
#: Bytes of the texts whose distinct words are encoded together.
BLOCK_BYTES = 4 << 20
#: Symbols entered into the index at once.
ENTRY_BLOCK = 1 << 18


def blocks(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Start and length of runs of rows with about ``limit`` in total, or of one larger row."""
    start = total = 0
    for i, size in enumerate(sizes.tolist()):
        total += size
        if total >= limit or i + 1 == len(sizes):
            yield start, i + 1 - start
            start, total = i + 1, 0


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def _characters(ranges: str) -> re.Pattern:
    """Matches the characters of space-separated hexadecimal code points and ranges."""
    return re.compile("[" + "".join("-".join(chr(int(c, 16)) for c in r.split("-")) for r in ranges.split()) + "]")


def _small_forms(capitals: str) -> dict[int, str]:
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x20000))))
    small = "".join(regex.findall(r"\p{Ll}", every))
    return {ord(c): regex.search(c, small, regex.IGNORECASE)[0] for c in _characters(capitals).findall(every)}


class SubwordVocabulary:
    """A byte-level vocabulary with word ends, lower case and dropped white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, ids = spec["model"], spec["model"]["vocab"]
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], np.int64)
        self.left, self.right, self.merged = pairs.T
        keys = self.left << 32 | self.right
        self.rank_of_key = np.argsort(keys)
        self.keys = keys[self.rank_of_key]
        symbols = _byte_symbols()
        self.inner = np.array([ids[s] for s in symbols])
        self.last = np.array([ids[s + model["end_of_word_suffix"]] for s in symbols])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.token = {i: t for t, i in [*ids.items(), *self.special.items()]}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.new_capitals = _small_forms(NEW_CAPITALS)
        self.later = _characters(LATER_CHARACTERS)
        self.piece = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))

    def pieces(self, word: str) -> list[str]:
        """Normalise a word and split it at changes between letters, digits and other characters."""
        if word.isascii():
            return [word.lower()] if word.isalpha() else self.piece.findall(word.lower())
        # Letters are lowered one by one, so a final capital sigma has no special form.
        text = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        if text.isprintable():  # nothing that is new to Python
            return self.piece.findall(text)
        text = text.translate(self.new_capitals)
        known = self.later.sub(OTHER, text)
        return [text[slice(*found.span())] for found in self.piece.finditer(known)]

    def merge(self, words: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and where each word's begin.

        All words are merged at once over one index from each pair's rank to
        the places of its left symbols.
        """
        pieces = [piece.encode() for word in words for piece in word]
        ends = np.cumsum([len(piece) for piece in pieces], dtype=np.int64)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        symbol = self.inner[data]
        symbol[ends - 1] = self.last[data[ends - 1]]
        after = np.arange(1, len(data) + 1)
        before = after - 2
        after[ends - 1] = -1
        before[np.concatenate([[0], ends[:-1]])[:len(ends)]] = -1
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(left: np.ndarray) -> None:
            left = left[after[left] >= 0]
            key = symbol[left] << 32 | symbol[after[left]]
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[found] == key
            left, rank = left[known], self.rank_of_key[found[known]]
            order = np.argsort(rank, kind="stable")
            left, rank = left[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            starts = [0, *cuts.tolist()] if len(rank) else []
            for start, end, r in zip(starts, [*starts[1:], len(rank)], rank[starts].tolist() if starts else []):
                if r in places:
                    places[r].append(left[start:end])
                else:
                    places[r] = [left[start:end]]
                    heapq.heappush(active, r)

        for start in range(0, len(data), ENTRY_BLOCK):
            enter(np.arange(start, min(start + ENTRY_BLOCK, len(data))))
        while active:
            rank = heapq.heappop(active)
            a, b = self.left[rank], self.right[rank]
            at = np.unique(np.concatenate(places.pop(rank)))
            at = at[(symbol[at] == a) & (after[at] >= 0)]
            at = at[symbol[after[at]] == b]  # elsewhere a merge has changed the pair since
            if a == b and len(at) > 1:  # of overlapping pairs the left one counts
                taken, free = [], -1
                for i, j in zip(at.tolist(), after[at].tolist()):
                    if i != free:
                        taken.append(i)
                        free = j
                at = np.array(taken)
            gone = after[at]
            symbol[at], symbol[gone] = self.merged[rank], -1
            after[at] = following = after[gone]
            before[following[following >= 0]] = at[following >= 0]
            previous = before[at]
            enter(np.concatenate([at, previous[previous >= 0]]))

        kept = symbol >= 0
        ids_before = np.concatenate([[0], np.cumsum(kept)])
        last_pieces = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        word_ends = np.concatenate([[0], ends])[last_pieces]
        return symbol[kept], np.concatenate([[0], ids_before[word_ends]])

    def words(self, text: str) -> list[str]:
        """The text at white space; a special token is a word of its own."""
        parts = self.special_pattern.split(text) if "<|" in text else [text]
        split = regex.compile(r"\p{White_Space}+").split if SEPARATORS.search(text) else str.split
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else split(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. All distinct words of the texts are encoded together."""
        place: defaultdict[str, int] = defaultdict(count().__next__)
        orders = [np.fromiter(map(place.__getitem__, self.words(text)), np.int32) for text in texts]
        ids, starts = self.merge([[] if word in self.special else self.pieces(word) for word in place])
        sizes, starts = np.diff(starts), starts[:-1]
        for token, number in self.special.items():
            if token in place:
                sizes[place[token]], starts[place[token]] = 1, len(ids)
                ids = np.append(ids, number)
        ids = ids.astype(np.int32)

        def of(order: np.ndarray) -> np.ndarray:
            size = sizes[order]
            shift = starts[order] - np.cumsum(size) + size
            return ids[np.repeat(shift, size) + np.arange(size.sum())]

        return list(map(of, orders))

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens with a space between each two, special ones included."""
        return " ".join(map(self.token.__getitem__, ids))


@lru_cache(maxsize=1)
def _vocabulary(name: str) -> SubwordVocabulary:
    return SubwordVocabulary(SparkFiles.get(name))


def _ship(spark: SparkSession, path: str) -> str:
    """Send the vocabulary file to all executors and return its name there."""
    ship_package(spark)
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def _with_column(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    kept = [i for i, n in enumerate(batch.schema.names) if n != name]
    return pa.RecordBatch.from_arrays(
        [*(batch.column(i) for i in kept), column], [*(batch.schema.names[i] for i in kept), name])


def _encode_batches(vocabulary_name: str, text_col: str, ids_col: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(vocabulary_name)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False)
            for start, length in blocks(sizes, BLOCK_BYTES):
                part = batch.slice(start, length)
                ids = vocabulary.encode([text or "" for text in part[text_col].to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield _with_column(part, ids_col, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))))

    return encode


def _decode_batches(vocabulary_name: str, ids_col: str, text_col: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(vocabulary_name)
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch[ids_col]), 0).to_numpy(zero_copy_only=False)
            for start, length in blocks(sizes, BLOCK_BYTES // 16):
                part = batch.slice(start, length)
                texts = [None if not ids.is_valid else vocabulary.decode(ids.values.to_numpy().tolist()) for ids in part[ids_col]]
                yield _with_column(part, text_col, pa.array(texts, pa.string()))

    return decode


def _fields(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in df.schema.fields if f.name != name), T.StructField(name, kind)])


def encode_documents(documents: DataFrame, vocabulary_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """The documents with the token ids of their text in ``ids_col``, which replaces a column of that name.

    Null texts count as empty and have no ids.
    """
    name = _ship(documents.sparkSession, vocabulary_path)
    schema = _fields(documents, ids_col, T.ArrayType(T.IntegerType()))
    return documents.mapInArrow(_encode_batches(name, text_col, ids_col), schema)


def decode_documents(encoded: DataFrame, vocabulary_path: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """The rows with the text of their token ids in ``text_col``, which replaces a column of that name."""
    name = _ship(encoded.sparkSession, vocabulary_path)
    return encoded.mapInArrow(_decode_batches(name, ids_col, text_col), _fields(encoded, text_col, T.StringType()))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _digest_batches(id_col: str, text_col: str, ids_col: str):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [_digest(" ".join(map(str, row.values.to_numpy().tolist()))) for row in batch[ids_col]]
            texts = [_digest(text.as_py()) for text in batch[text_col]]
            n_tokens = pc.list_value_length(batch[ids_col]).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch[id_col], n_tokens, pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    return digest


def round_trip_digests(documents: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text, and give the digests of its ids and of the text made from them.

    Everything happens in one Python pass, so ids and texts don't travel back.
    Ids are digested as decimal numbers with a space between each two.
    """
    name = _ship(documents.sparkSession, vocabulary_path)
    encode, decode = _encode_batches(name, text_col, "token_ids"), _decode_batches(name, "token_ids", text_col)
    digest = _digest_batches(id_col, text_col, "token_ids")
    schema = T.StructType([documents.schema[id_col]]).add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return documents.select(id_col, text_col).mapInArrow(lambda batches: digest(decode(encode(batches))), schema)


def vocabulary_file() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document, and give digests of both results."""
    return round_trip_digests(read_table(spark, tables, "documents"), vocabulary_file())
