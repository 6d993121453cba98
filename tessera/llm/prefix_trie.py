"""The trie of conversation openings: which turns conversations share from the start.

Every distinct sequence of first turns is a node. Conversations are sorted by
their turns, so those that share an opening are neighbours, and the longest
common opening of two neighbours is an edge between them. Uniting the
conversations along these edges, the deepest first, builds the trie from below:
each merge of components at a new depth is a node where openings branch.

Sorted conversations lie in partitions, each of which builds the forest of its
own part and knows the nearest conversation on either side. A node that these
neighbours have too is open: the partition contracts what it knows of the node
into one row, and the rows of all partitions are merged. All measures of a node
are sums over its conversations and edges, so nothing else crosses a boundary.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import attach_groups, staged
from tessera.session import ship_package

#: Bytes of a digest.
WIDTH = 16
#: Turns of a partition, on average; its forest is held in memory.
PART_TURNS = 1_000_000
OUTPUT_ROWS = 50_000
ROOT = bytes(WIDTH)


def _read_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace role and text of each turn by their digest and the number of words."""
    for batch in batches:
        conv_id, turn, role, text = batch.columns
        digests, words = [], []
        for r, t in zip(role, text):
            said = (t.as_py() or "").encode()
            # The length of the role keeps it apart from the text.
            name = (r.as_py() or "").encode()
            digests.append(hashlib.blake2b(b"%d:%b%b" % (len(name), name, said), digest_size=WIDTH).digest())
            words.append(len(said.split()))  # at ASCII white space
        yield pa.RecordBatch.from_arrays(
            [conv_id, turn, pa.array(digests, pa.binary()), pa.array(words, pa.int64())], ["conv_id", "turn", "digest", "words"])


def _chain_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the digests of a conversation's turns into digests of its openings, one after another."""
    for batch in batches:
        paths = []
        for turns in batch.column("digests"):
            opening, path = b"", []
            for turn in turns.as_py():
                opening = hashlib.blake2b(opening + turn, digest_size=WIDTH).digest()
                path.append(opening)
            paths.append(b"".join(path))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(paths, pa.binary()), batch.column("words")], ["conv_id", "path", "words"])


def common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two conversations share; openings that differ once differ from there on."""
    shorter = min(len(a), len(b)) // WIDTH
    if a[:shorter * WIDTH] == b[:shorter * WIDTH]:
        return shorter
    return bisect_right(range(shorter), False, key=lambda i: a[i * WIDTH:(i + 1) * WIDTH] != b[i * WIDTH:(i + 1) * WIDTH])


class _Forest:
    """The nodes of sorted conversations, as lists with an entry per node.

    The first nodes are the conversations' own ends. ``children`` counts the
    branches below a node, ``shared`` the words that its conversations share
    with their left neighbours.
    """

    def __init__(self, conv_id: list[int], length: list[int], leaf: list[int]):
        n = len(conv_id)
        self.depth, self.least, self.leaves = length, conv_id, leaf
        self.first, self.last = list(range(n)), list(range(n))
        self.size, self.shared, self.children = [1] * n, [0] * n, [0] * n
        self.parent: list[int] = [-1] * n
        self.is_copy = [False] * n  # of an end that another entry stands for
        self._left = list(range(n))  # toward the first conversation of a component
        self._top = list(range(n))  # the top node of a component, by its first conversation

    def _find(self, i: int) -> int:
        left = self._left
        while left[i] != i:
            left[i] = i = left[left[i]]
        return i

    def _branch_above(self, child: int, depth: int) -> int:
        """A new node at ``depth`` that so far has one child and all that the child has."""
        for values in (self.least, self.leaves, self.first, self.last, self.size, self.shared):
            values.append(values[child])
        self.depth.append(depth)
        self.children.append(1)
        self.parent.append(-1)
        self.is_copy.append(False)
        self.parent[child] = len(self.depth) - 1
        return self.parent[child]

    def unite(self, i: int, depth: int, words: int) -> None:
        """Join conversation ``i`` and its left neighbour, which share ``depth`` turns of ``words`` words.

        Edges come deepest first and, at one depth, from left to right. So the
        right component's top is deeper, unless it is a copy of its neighbour.
        """
        left, right = self._find(i - 1), self._find(i)
        node, joined = self._top[left], self._top[right]
        if self.depth[node] > depth:
            node = self._branch_above(node, depth)
        if self.depth[joined] > depth:
            self.parent[joined] = node
            self.children[node] += 1
        else:
            self.is_copy[joined] = True
        self.least[node] = min(self.least[node], self.least[joined])
        self.last[node] = self.last[joined]
        self.leaves[node] += self.leaves[joined]
        self.size[node] += self.size[joined]
        self.shared[node] += self.shared[joined] + words
        self._left[right] = left
        self._top[left] = node


def _part_nodes(part: pa.Table) -> Iterator[pa.RecordBatch]:
    """All nodes of one partition's conversations, each depth between two branches being a node of its own."""
    own = part["own"].to_numpy()
    paths = part["path"].to_pylist()
    beside = [-1, *(common_turns(a, b) for a, b in zip(paths, paths[1:])), -1]
    start = int(not own[0])
    n = int(own.sum())
    part, paths, beside = part.slice(start, n), paths[start:start + n], np.array(beside[start:start + n + 1])
    before, after = int(beside[0]), int(beside[-1])  # turns shared with the neighbouring partitions; -1: there is none

    length = np.array([len(path) // WIDTH for path in paths])
    offset = np.concatenate([[0], np.cumsum(length)])
    running = np.concatenate([[0], np.cumsum(np.concatenate([w.values.to_numpy() for w in part["words"]] or [[]]), dtype=np.int64)])

    def words_of_first(turns: np.ndarray, row: np.ndarray) -> np.ndarray:
        return running[offset[row] + turns] - running[offset[row]]

    shared_words = words_of_first(np.maximum(beside[:-1], 0), np.arange(n))
    forest = _Forest(part["conv_id"].to_pylist(), length.tolist(), (beside[1:] < length).astype(int).tolist())
    edges = np.arange(1, n)
    for i in edges[np.argsort(-beside[1:-1], kind="stable")].tolist():
        forest.unite(i, int(beside[i]), int(shared_words[i]))

    depth, least, first, last, size, shared, leaves, children, parent = map(np.array, (
        forest.depth, forest.least, forest.first, forest.last, forest.size, forest.shared, forest.leaves, forest.children, forest.parent))
    above = np.where(parent >= 0, depth[parent], -1)

    def is_open(node: np.ndarray, at: np.ndarray) -> np.ndarray:
        return (first[node] == 0) & (at <= before) | (last[node] == n - 1) & (at <= after)

    digests = pa.array([ROOT, b"".join(paths)]).buffers()[2]
    digests = pa.FixedSizeBinaryArray.from_buffers(pa.binary(WIDTH), 1 + int(offset[-1]), [None, digests])

    def opening(row: np.ndarray, turns: np.ndarray) -> pa.Array:
        return digests.take(pa.array(np.where(turns > 0, offset[row] + turns, 0))).cast(pa.binary())

    kept = np.flatnonzero(~np.array(forest.is_copy))
    ends = np.cumsum(depth[kept] - above[kept])
    for begin in range(0, int(ends[-1]), OUTPUT_ROWS):
        row = np.arange(begin, min(begin + OUTPUT_ROWS, int(ends[-1])))
        at = np.searchsorted(ends, row, side="right")
        node = kept[at]
        d = depth[node] - (ends[at] - 1 - row)
        spans_left = (first[node] == 0) & (before >= d)
        upper = np.where(d == above[node] + 1, parent[node], node)  # the entry that the next higher node belongs to
        no_parent = d == 0
        yield pa.RecordBatch.from_arrays([
            opening(first[node], d),
            pa.array(opening(first[node], np.maximum(d - 1, 0)).to_pylist(), pa.binary(), mask=no_parent),
            pa.array(d),
            pa.array(least[node]),
            pa.array(least[upper], mask=no_parent | is_open(upper, d - 1)),
            pa.array(size[node]),
            pa.array(np.where(d == depth[node], children[node], 1) - (spans_left & (before > d))),
            pa.array(leaves[node]),
            pa.array(shared[node] + np.where(spans_left, shared_words[0], 0)),
            pa.array(words_of_first(np.maximum(d - 1, 0), first[node])),
            pa.array(is_open(node, d)),
        ], [name for name, _ in NODE_COLUMNS])


NODE_COLUMNS = [
    ("node", "binary"), ("parent", "binary"), ("depth", "long"), ("conv_id", "long"), ("parent_conv_id", "long"),
    ("n_convs", "long"), ("n_children", "long"), ("n_leaves", "long"), ("shared", "long"), ("words_above", "long"), ("is_open", "boolean"),
]


def _build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each partition, from rows sorted by partition and path."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column("part").to_numpy()
        cuts = (np.flatnonzero(np.diff(part)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(part)]):
            if held and start < end and held[-1].column("part")[0].as_py() != part[start]:
                yield from _part_nodes(pa.Table.from_batches(held).combine_chunks())
                held = []
            if start < end:
                held.append(batch.slice(start, end - start))
    if held:
        yield from _part_nodes(pa.Table.from_batches(held).combine_chunks())


class PrefixTrie(NamedTuple):
    """``nodes`` has a row for each node, ``ends`` the node at which each conversation ends.

    A node has a digest (``node``) and that of its parent, its ``depth`` in
    turns, the smallest ids of its and its parent's conversations, the numbers
    of its conversations, children and leaves, and ``saved_tokens``: the words
    that need no second reading if every node at and below it is read once.
    """

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, part_turns: int = PART_TURNS) -> PrefixTrie:
    """Build the trie of ``turns``: conv_id (integer), turn, role and text.

    Turns are ordered by ``turn``, null first; of equal ones the order is
    fixed but arbitrary, and repeated rows are turns each. Null roles and texts
    count as empty. Rows without a conv_id are left out. ``conversations`` may
    list ids that have no turns; they end at the root. Without any
    conversation there are no nodes. A conversation's turns must fit in a
    task's memory at about 30 bytes each, whatever the length of their texts.
    """
    spark = turns.sparkSession
    ship_package(spark)
    number = F.col("conv_id").cast("long").alias("conv_id")
    read = turns.where("conv_id IS NOT NULL").select(number, F.col("turn").cast("long").alias("turn"), "role", "text").mapInArrow(
        _read_turns, "conv_id long, turn long, digest binary, words long")
    if conversations is not None:
        read = read.unionByName(conversations.where("conv_id IS NOT NULL").select(number).distinct(), allowMissingColumns=True)
    said = F.when(F.col("digest").isNotNull(), F.struct("turn", "digest", "words"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))
    paths = staged(
        whole.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.words").alias("words"))
        .mapInArrow(_chain_turns, "conv_id long, path binary, words array<long>"), "conversation-paths")

    parts = 1 + (paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0) // part_turns
    in_order = staged(
        paths.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
        .withColumn("part", F.spark_partition_id()), "sorted-conversations")
    row = F.struct("path", "conv_id", "words")
    by_part = Window.orderBy("part")  # one row per partition
    edges = in_order.groupBy("part").agg(F.min(row).alias("low"), F.max(row).alias("high"))
    beside = edges.select("part", F.array(F.lag("high").over(by_part), F.lead("low").over(by_part)).alias("rows"))
    neighbours = beside.select("part", F.explode(F.array_compact("rows")).alias("row")).select("part", "row.*")
    to_build = in_order.withColumn("own", F.lit(True)).unionByName(neighbours.withColumn("own", F.lit(False)))
    found = staged(
        to_build.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "path", "conv_id")
        .mapInArrow(_build_forests, ", ".join(" ".join(c) for c in NODE_COLUMNS)), "partition-forests")

    sums = ["n_convs", "n_children", "n_leaves", "shared"]
    merged = staged(
        found.where("is_open").groupBy("node", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"), F.min("words_above").alias("words_above"), *(F.sum(c).alias(c) for c in sums)),
        "open-nodes")
    columns = ["node", "parent", "depth", "conv_id", "words_above", *sums]
    closed = found.where("NOT is_open")
    placed = closed.where("parent_conv_id IS NOT NULL OR parent IS NULL").select(*columns, "parent_conv_id").unionByName(
        merged.where("parent IS NULL"), allowMissingColumns=True)
    below_open = staged(
        closed.where("parent_conv_id IS NULL AND parent IS NOT NULL").select(columns).unionByName(merged.where("parent IS NOT NULL")),
        "nodes-below-open-ones")
    upper = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("n_below"))
    nodes = placed.unionByName(attach_groups(below_open, upper, "parent", "n_below").drop("n_below")).select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("shared") - (F.col("n_convs") - 1) * F.col("words_above")).alias("saved_tokens"),
    )
    end = F.when(F.length("path") > 0, F.substring("path", -WIDTH, WIDTH)).otherwise(F.lit(ROOT))
    return PrefixTrie(nodes, in_order.select(end.alias("node"), "conv_id"))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, hashlib.sha256()
    for batch in batches:
        nodes, digests = [], []
        for node, number in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node != current:
                if current is not None:
                    nodes.append(current)
                    digests.append(digest.hexdigest())
                current, digest = node, hashlib.sha256(b"%d" % number)
            else:
                digest.update(b",%d" % number)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None, part_turns: int = PART_TURNS) -> DataFrame:
    """The nodes of :func:`prefix_trie`, each with a digest of the conversations that end there.

    The digest is the SHA-256 of their ids in ascending order, joined by
    commas. A task reads a node's ids as a stream, so their number doesn't
    matter to its memory.
    """
    trie = prefix_trie(turns, conversations, part_turns)
    ended = trie.ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(
        _digest_ids, "node binary, ends_sha256 string")
    return trie.nodes.join(ended, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
