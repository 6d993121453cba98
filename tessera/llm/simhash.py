"""Near-duplicate groups by SimHash fingerprints.

Each text gets a 64-bit fingerprint of its word shingles; texts link when
their fingerprints differ in a few bits. The comparison is exact and tiled:
fingerprints lie in tiles by the number of bits set in each of their four
16-bit words, and two tiles meet only if these counts differ by no more than
the radius in total, since every differing bit changes one count by one.
A crowded tile is cut into cells of bounded size, which many tasks compare.
Inside a cell NumPy compares blocks with exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.staging import attach_groups, read_table, staged
from tessera.session import ship_package

HASH_SEED = 42
WORDS = 4
WORD_BITS = 16
#: Shingles whose bits are counted at once, and fingerprints compared at once.
SHINGLE_BLOCK = 1 << 15
ROW_BLOCK, COLUMN_BLOCK = 512, 4096
#: Fingerprints on each side of a cell, on average, and the bits of a side's number.
CELL_ROWS, CELL_BITS = 1 << 15, 21
SIDE_MASK = (1 << CELL_BITS) - 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as an unsigned 64-bit number.

    A-Z is lower-cased and words end at ASCII white space. A bit is set if
    over half of all shingle hashes have it, repeated shingles included. A
    text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digests = [xxhash.xxh64_digest(b" ".join(run), HASH_SEED) for run in runs]
    votes = np.zeros(64, np.int64)
    for start in range(0, len(digests), SHINGLE_BLOCK):
        block = np.frombuffer(b"".join(digests[start:start + SHINGLE_BLOCK]), np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(votes * 2 > len(digests)).tobytes(), "big")


def fingerprints(texts, shingle_words: int):
    """The signed 64-bit fingerprint column of a text column."""

    @F.pandas_udf("long")
    def simhash(column: pd.Series) -> pd.Series:
        bits = np.array([fingerprint(text, shingle_words) for text in column], np.uint64)
        return pd.Series(bits.view(np.int64))

    return simhash(texts)


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    found = parent[nodes]
    while (parent[found] != found).any():
        found = parent[found]
    return found


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of every pair (a, b), the smaller index becoming the root."""
    while len(a):
        root_a, root_b = _roots(parent, a), _roots(parent, b)
        apart = root_a != root_b
        a, b, root_a, root_b = a[apart], b[apart], root_a[apart], root_b[apart]
        np.minimum.at(parent, np.maximum(root_a, root_b), np.minimum(root_a, root_b))


def _link_cell(own: np.ndarray, bits: np.ndarray, nodes: np.ndarray, radius: int,
               among_own: bool) -> tuple[np.ndarray, np.ndarray]:
    """Compare a cell's own fingerprints with the others in it, and with each other if ``among_own``.

    Returns a forest with the same connected groups as all links found, so
    that a dense group yields one link per member and not one per pair.
    """
    order = np.argsort(~own, kind="stable")
    bits, nodes, n_own = bits[order], nodes[order], int(own.sum())
    parent = np.arange(len(bits))
    for i in range(0, n_own, ROW_BLOCK):
        rows = bits[i:min(i + ROW_BLOCK, n_own)]
        for j in range(i if among_own else n_own, len(bits), COLUMN_BLOCK):
            a, b = np.nonzero(np.bitwise_count(rows[:, None] ^ bits[None, j:j + COLUMN_BLOCK]) <= radius)
            _unite(parent, a + i, b + j)
    root = _roots(parent, np.arange(len(bits)))
    linked = root != np.arange(len(bits))
    return nodes[linked], nodes[root[linked]]


def _link_cells(radius: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cells() -> Iterator[tuple[np.ndarray, ...]]:
            """Whole cells, from batches sorted by cell."""
            held: list[list[np.ndarray]] = []
            for batch in batches:
                cell, own, bits, node = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                cuts = np.flatnonzero(np.diff(cell)) + 1
                for start, end in zip([0, *cuts], [*cuts, len(cell)]):
                    if held and start < end and cell[start] != held[-1][0][-1]:
                        yield tuple(map(np.concatenate, zip(*held)))
                        held = []
                    if start < end:
                        held.append([x[start:end] for x in (cell, own, bits, node)])
            if held:
                yield tuple(map(np.concatenate, zip(*held)))

        for cell, own, bits, node in cells():
            if len(bits) > 1 and own.any():
                row, column = int(cell[0]) >> CELL_BITS & SIDE_MASK, int(cell[0]) & SIDE_MASK
                a, b = _link_cell(own, bits.view(np.uint64), node, radius, row == column)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)

    return link


def _neighbour_steps(radius: int) -> list[tuple[int, ...]]:
    """Half of all count differences within the radius, so that two tiles meet once."""
    steps = product(range(-radius, radius + 1), repeat=WORDS)
    return [s for s in steps if sum(map(abs, s)) <= radius and s > (0,) * WORDS]


def _in_cells(sent: DataFrame, cell_rows: int) -> DataFrame:
    """Cut each tile into a grid of cells so that every pair to compare meets in one cell.

    A tile's rows are dealt into parts by hash. Cell (r, c) holds its own
    fingerprints of part r and compares them with part c. The tiles are
    combinations of four bit counts, so their table is small at any input size.
    """
    parts = sent.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / cell_rows).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)

    def cell(row, column, own: bool):
        number = F.shiftleft("tile", 2 * CELL_BITS) + F.shiftleft(row.cast("long"), CELL_BITS) + column
        return F.struct(number.alias("cell"), F.lit(own).alias("own"))

    as_row = F.transform(every, lambda column: cell(part, column, True))
    # Two fingerprints of the tile itself meet once, in the row of the smaller part.
    rows_met = F.when(F.col("own"), F.filter(every, lambda row: row < part)).otherwise(every)
    as_column = F.transform(rows_met, lambda row: cell(row, part, False))
    cells = F.when(F.col("own"), F.concat(as_row, as_column)).otherwise(as_column)
    return (
        sent.join(F.broadcast(parts.where("parts > 1")), "tile", "left").fillna(1, ["parts"])
        .select(F.explode(cells).alias("cell"), "bits", "node").select("cell.*", "bits", "node")
    )


def link_fingerprints(distinct: DataFrame, radius: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (a, b) whose connected groups are those of all fingerprints within ``radius`` bits.

    ``distinct`` has one row per fingerprint: ``bits`` (long) and ``node``
    (long), the value that stands for it in the links.
    """
    ship_package(distinct.sparkSession)
    counts = [F.bit_count(F.shiftrightunsigned("bits", WORD_BITS * i).bitwiseAND(0xFFFF)) for i in range(WORDS)]
    side = WORD_BITS + 1 + 2 * radius

    def tile(step):
        number = F.lit(0)
        for count, move in zip(counts, step):
            number = number * side + count + F.lit(move + radius)
        return number.cast("long")

    homes = [F.struct(tile(s).alias("tile"), F.lit(not any(s)).alias("own")) for s in [(0,) * WORDS, *_neighbour_steps(radius)]]
    sent = distinct.select(F.explode(F.array(*homes)).alias("home"), "bits", "node").select("home.*", "bits", "node")
    cells = _in_cells(sent, cell_rows)
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_link_cells(radius), "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Each row's id, ``bits`` (signed fingerprint) and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    differing bits reach, the row's own included. Ids are integers. Null texts
    count as empty; all texts without words share fingerprint 0. A row with a
    null id takes part through its fingerprint only, so its component is null
    if no row with an id has the same one.
    """
    ship_package(documents.sparkSession)
    prints = staged(
        documents.select(F.col(id_col).cast("long").alias("id"), fingerprints(F.col(text_col), shingle_words).alias("bits")),
        "fingerprints",
    )
    distinct = staged(
        prints.groupBy("bits").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct-fingerprints"
    )
    components = connected_components(link_fingerprints(distinct.where("node IS NOT NULL").select("bits", "node"), max_bits))
    groups = staged(
        distinct.join(components, "node", "left").select("bits", "copies", F.coalesce("component", "node").alias("component_id")),
        "fingerprint-groups",
    )
    return attach_groups(prints, groups, "bits", "copies").select(F.col("id").alias(id_col), "bits", "component_id")


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of three-word shingles of all documents, grouped at two differing bits."""
    groups = near_duplicate_groups(read_table(spark, tables, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
