"""Scan of texts for secrets.

Three patterns find secrets by their form. Besides, every long run of token
characters is measured by the Shannon entropy of a sliding window, with a
threshold for the window's character class; counts are updated as it moves.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import read_table
from tessera.session import ship_package

#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
KINDS = (*(p[0] for p in PATTERNS), "entropy")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Character class, how many of lower case, upper case and digits a window must
#: mix, and its least entropy in bits. Of random windows, 1 % have less than the
#: classes that mix kinds ask for. Words run together look alike, so windows of
#: fewer kinds need more.
CLASSES = tuple((re.compile("[%s]{%d,}" % (characters, WINDOW)), kinds, bits) for characters, kinds, bits in (
    ("0-9A-F", 2, 2.9), ("0-9A-Fa-f", 3, 3.1), ("0-9A-Fa-f", 1, 3.2),
    ("0-9a-z", 2, 3.4), ("0-9A-Z", 2, 3.4),
    ("A-Za-z0-9+/_=-", 3, 3.64), ("A-Za-z0-9+/_=-", 0, 4.0),
))
#: Runs that only look random: alphabets, digit series and placeholders.
ALLOWED = (r"(?i)abcdefgh", r"01234567|12345678", r"(?i)example|placeholder|changeme|xxxxxx")

#: c * log2(c) for each possible count.
_TERMS = [0.0, *(c * math.log2(c) for c in range(1, WINDOW + 1))]


def _kind(character: str) -> int:
    return 0 if character.islower() else 1 if character.isupper() else 2 if character.isdigit() else 3


def random_spans(run: str, least_bits: float, kinds: int = 0) -> Iterator[tuple[int, int]]:
    """The parts of a run that windows of at least ``least_bits`` entropy cover.

    Only windows count that mix ``kinds`` of lower case, upper case and digits.
    """
    counts: dict[str, int] = {}
    of_kind = [0] * 4
    total = 0.0  # sum of c * log2(c); the entropy is log2(WINDOW) - total / WINDOW
    most = (math.log2(WINDOW) - least_bits) * WINDOW + 1e-9
    start = end = -1
    for i, new in enumerate(run):
        c = counts.get(new, 0)
        total += _TERMS[c + 1] - _TERMS[c] if c < WINDOW else 0.0
        counts[new] = c + 1
        of_kind[_kind(new)] += 1
        if i + 1 < WINDOW:
            continue
        first = i + 1 - WINDOW
        if total <= most and sum(map(bool, of_kind[:3])) >= kinds:
            if first > end:
                if end >= 0:
                    yield start, end
                start = first
            end = i + 1
        c = counts[run[first]]
        total -= _TERMS[c] - _TERMS[c - 1]
        counts[run[first]] = c - 1
        of_kind[_kind(run[first])] -= 1
    if end >= 0:
        yield start, end


def without_allowed(run: str, allowed: re.Pattern) -> str:
    """The run with spaces in place of what ``allowed`` matches, up to the next sign that is no letter or digit."""
    shown, done = [], 0
    for m in allowed.finditer(run):
        start, end = m.span()
        if start == end or end <= done:
            continue
        while start > done and run[start - 1].isalnum():
            start -= 1
        while end < len(run) and run[end].isalnum():
            end += 1
        start = max(start, done)
        shown += [run[done:start], " " * (end - start)]
        done = end
    return "".join(shown) + run[done:]


def random_parts(run: str, allowed: re.Pattern) -> list[tuple[int, int]]:
    """The parts of a run that look random in any character class, in order and apart."""
    shown = without_allowed(run, allowed)
    found = sorted(
        (part.start() + start, part.start() + end)
        for characters, kinds, bits in CLASSES for part in characters.finditer(shown)
        for start, end in random_spans(part.group(), bits, kinds)
    )
    apart: list[tuple[int, int]] = []
    for start, end in found:
        if apart and start <= apart[-1][1]:
            apart[-1] = apart[-1][0], max(end, apart[-1][1])
        else:
            apart.append((start, end))
    return apart


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in characters) of all secrets, by start and then kind.

    Entropy adds spans in what the patterns leave; it never changes the others.
    """
    found = [
        (m.start(), rank, m.end())
        for rank, (_, pattern, group, least) in enumerate(PATTERNS)
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    rest, done = [], 0
    for start, _, end in sorted(found):
        if end > done:
            start = max(start, done)
            rest += [text[done:start], " " * (end - start)]
            done = end
    for m in CANDIDATE.finditer("".join(rest) + text[done:]):
        found += [(m.start() + start, len(PATTERNS), m.start() + end) for start, end in random_parts(m.group(), allowed)]
    return [(KINDS[rank], start, end) for start, rank, end in sorted(found)]


def secret_spans(text, allow_list: Sequence[str] = ALLOWED):
    """The column of secrets in a text column: an array of kind, start and end.

    Null and empty texts have none. ``allow_list`` holds patterns; letters
    and digits joined to what one of them matches are not reported for their
    entropy.
    """
    allowed = re.compile("|".join(f"(?:{p})" if not p.startswith("(?i)") else f"(?i:{p[4:]})" for p in allow_list) or r"(?!)")

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([
            [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t or "", allowed)] for t in texts
        ], dtype=object)

    return spans.asNondeterministic()(text)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    ship_package(spark)
    found = read_table(spark, tables, "documents").select("doc_id", secret_spans(F.col("text")).alias("spans"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "entropy")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
