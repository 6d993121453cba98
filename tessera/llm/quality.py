"""Quality classifier trained from weak labels.

Simple labellers each look for one sign of a bad document: symbol noise,
shouting, table debris, stutter, insults. Their votes overlap and err.
Expectation-maximisation over the vote patterns of the whole corpus estimates
how often each labeller fires on good and on bad documents; reviewed labels,
where there are any, fix the class of their documents. The resulting posterior
labels train a linear scorer over hashed features, which judges all documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import read_table, staged
from tessera.session import ship_package

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
STEM_BYTES = 4
#: The measure of ``shape`` from which each labeller fires.
LABELLERS = {
    "symbols": 0.1, "symbol_runs": 0.2,  # noise
    "upper": 0.3, "exclaimed": 0.2,  # shouting
    "bars": 0.1, "lone_signs": 0.15,  # table debris
    "stutter": 0.2, "few_words": 0.7,  # repetition
}
#: Hashed features that mark insults come in pairs, a word and its stem.
INSULTS = {"insult": 2, "insults": 4}
VOTES = (*LABELLERS, *INSULTS)
#: Fewer words say little about the shape of a text. Its symbols are measured
#: all the same, as if so many clean characters stood beside them.
MIN_SHAPE_WORDS, CLEAN_BYTES = 10, 60

NOISE = [*b"!#$%&*+/<=>@\\^_`{|}~"]
SIGN = np.array([not (b >= 128 or chr(b).isalnum() or chr(b).isspace()) for b in range(256)])


def shape(text: str, words: np.ndarray) -> dict[str, float]:
    """Measures of a text from 0 to 1 that are near 0 in prose; ``words`` has a hash of each word."""
    n = len(words)
    data = np.frombuffer(f" {text} ".encode(), np.uint8)
    count = np.bincount(data, minlength=256)
    if n < MIN_SHAPE_WORDS:
        return dict.fromkeys(LABELLERS, 0.0) | {"symbols": float(count[NOISE].sum() / (len(data) + CLEAN_BYTES))}
    upper, lower = count[65:91].sum(), count[97:123].sum()
    signs = np.flatnonzero(SIGN[data])
    before, here, after = data[signs - 1], data[signs], data[signs + 1]
    measures = (
        count[NOISE].sum() / len(data),
        (here == after).sum() / n,
        upper / max(1, upper + lower),
        count[33] / n,
        count[124] / n,
        ((before == 32) & (after == 32)).sum() / n,
        (words[1:] == words[:-1]).sum() / n,
        1 - len(np.unique(words)) / min(n, 100),
    )
    return {name: min(1.0, max(0.0, float(m))) for name, m in zip(LABELLERS, measures)}


#: Bytes of a text hashed at once.
TEXT_BLOCK = 1 << 18
BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    factors = np.full(TEXT_BLOCK + 3, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


#: Words end at every ASCII character that is no letter.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
POWERS, INVERSE_POWERS = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and of the stems of those with enough letters.

    A word's hash is a difference of running sums of byte * BASE^position,
    divided by BASE^start, so that it doesn't depend on the word's place.
    """
    space = data == 32
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * POWERS[:len(data)], out=sums[1:])
    shift = INVERSE_POWERS[starts]
    words = (sums[ends] - sums[starts]) * shift
    long = ends - starts >= STEM_BYTES
    stems = (sums[starts[long] + STEM_BYTES] - sums[starts[long]]) * shift[long]
    return words, stems


def _as_features(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ hashes >> np.uint64(29)) * np.uint64(BASE) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def read_features(text: str | None) -> tuple[np.ndarray, dict[str, float]]:
    """The hashed features of a text, with repeats, and its measures.

    Features are the text's words, their first letters, the tenth in which each
    measure lies and all that it passes, so that a text worse than all known
    ones has their features too.
    """
    text = text or ""
    data = text.lower().encode().translate(WORD_BYTES)
    hashed, start = [], 0
    while start < len(data) or not hashed:
        end = start + TEXT_BLOCK
        if end < len(data):
            end = data.rfind(b" ", start, end) + 1 or end
        hashed.append(_hash_words(np.frombuffer(b" " + data[start:end] + b" ", np.uint8)))
        start = end
    words, stems = map(np.concatenate, zip(*hashed))
    measures = shape(text, words)
    high = np.array([
        xxhash.xxh32_intdigest(feature) % FEATURES
        for name, value in measures.items() if value >= 0.1
        for feature in (f"{name} {int(value * 10)}", *(f"{name} from {tenth}" for tenth in range(1, int(value * 10) + 1)))
    ], np.int32)
    return np.concatenate([_as_features(words), _as_features(stems + np.uint64(1)), high]), measures


def votes(features: np.ndarray, measures: dict[str, float], insulting: np.ndarray) -> int:
    """The labellers that fire, as bits in the order of ``VOTES``."""
    insults = len(np.unique(features[insulting[features]]))
    fired = [*(measures[name] >= least for name, least in LABELLERS.items()), *(insults >= least for least in INSULTS.values())]
    return sum(1 << i for i, on in enumerate(fired) if on)


def _weighted_rows(rows: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """The summed weight of the rows that have each feature; no feature repeats in a row."""
    total = np.zeros(FEATURES)
    for row, weight in zip(rows, weights):
        if weight:
            total[row] += weight
    return total


def insult_features(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Marks features that reviewed toxic documents have and others almost never.

    A feature must occur in so many toxic documents that chance would give it
    to them alone less than once in a million.
    """
    in_toxic, in_other = (_weighted_rows(rows, toxic == t) for t in (1, 0))
    share = (toxic == 1).sum() / max(1, (toxic >= 0).sum())
    least = math.log(1e6) / -math.log(share) if 0 < share < 1 else math.inf
    return (in_toxic >= least) & (in_toxic >= 20 * in_other)


def estimate_bad(patterns: np.ndarray, known: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, pd.DataFrame]:
    """Posterior probability of each row's vote pattern to be bad, and the labellers' rates.

    ``known`` is 1 for reviewed bad, 0 for reviewed good, -1 for unreviewed.
    The start takes labellers at their word; the rates are smoothed by a few
    imagined documents on which they are right. Where documents were reviewed
    as good, a labeller fires on good ones no more often than on these.
    """
    fired = (patterns[:, None] >> np.arange(len(VOTES)) & 1).astype(float)
    bad = np.where(known >= 0, known, np.where(patterns > 0, 0.9, 0.05)).astype(float)
    rates = np.empty((2, len(VOTES)))
    good = counts * (known == 0)
    most_on_good = ((good[:, None] * fired).sum(axis=0) + 1) / (good.sum() + 2)
    for _ in range(rounds):
        prior = ((bad * counts).sum() + 1) / (counts.sum() + 2)
        for side, weight in enumerate((counts * (1 - bad), counts * bad)):
            rates[side] = ((weight[:, None] * fired).sum(axis=0) + (0.01, 0.5)[side]) / (weight.sum() + 1)
        rates[0] = np.minimum(rates[0], most_on_good)
        likelihood = fired @ np.log(rates).T + (1 - fired) @ np.log1p(-np.minimum(rates, 1 - 1e-9)).T
        odds = likelihood[:, 1] - likelihood[:, 0] + math.log(prior / (1 - prior))
        bad = np.where(known >= 0, known, 1 / (1 + np.exp(-np.clip(odds, -50, 50))))
    unreviewed = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return unreviewed, pd.DataFrame({"labeller": VOTES, "fires_on_good": rates[0], "fires_on_bad": rates[1]})


@dataclass
class QualityModel:
    weights: np.ndarray  # of each hashed feature
    bias: float
    labellers: pd.DataFrame

    def score(self, features: np.ndarray) -> float:
        """Probability that a document with these features is bad; repeats count once."""
        used = np.unique(features[self.weights[features] != 0])
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.bias + float(self.weights[used].sum())))))


def _train(rows: list[np.ndarray], bad: np.ndarray, rounds: int = 150, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression over the features that clearly differ between the classes."""
    seen, in_bad = _weighted_rows(rows, np.ones(len(rows))), _weighted_rows(rows, bad)
    share = np.clip(bad.mean(), 1e-6, 1 - 1e-6)
    apart = np.abs(in_bad - seen * share) / np.sqrt(np.maximum(seen, 1) * share * (1 - share))
    chosen = np.flatnonzero((apart > 5) & (seen >= 4))
    weights = np.zeros(FEATURES, np.float32)
    bias = math.log(share / (1 - share))
    if not len(chosen):
        return weights, bias
    place = np.full(FEATURES, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    columns = [c[c >= 0] for c in (place[row] for row in rows)]
    column, owner = np.concatenate(columns), np.repeat(np.arange(len(rows), dtype=np.int32), [len(c) for c in columns])
    inner, speed = np.zeros(len(chosen)), np.zeros(len(chosen))
    bias_speed = 0.0
    for _ in range(rounds):  # AdaGrad on the whole sample
        margin = bias + np.bincount(owner, weights=inner[column], minlength=len(rows))
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - bad
        slope = np.bincount(column, weights=error[owner], minlength=len(chosen)) / len(rows) + decay * inner
        speed += slope ** 2
        inner -= 0.8 * slope / np.sqrt(speed + 1e-12)
        bias_speed += error.mean() ** 2
        bias -= 0.8 * error.mean() / math.sqrt(bias_speed + 1e-12)
    weights[chosen] = inner
    return weights, bias


def fit(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        sample_rows: int = 10_000) -> QualityModel:
    """Learn a model from the documents and any reviewed labels.

    ``labels`` has the id, ``quality`` (0: bad) and ``toxic`` (1: bad). The
    insult words and the scorer are learned from about ``sample_rows`` random
    documents; the votes are counted over all. An empty table gives a model
    that finds nothing bad.
    """
    ship_package(documents.sparkSession)
    reviewed = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max("toxic").alias("toxic"), F.max(F.greatest(F.col("toxic"), 1 - F.col("quality"))).alias("bad"))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    total = texts.count()

    @F.pandas_udf("features array<int>, measures array<double>")
    def read(column: pd.Series) -> pd.DataFrame:
        found = [read_features(text) for text in column]
        return pd.DataFrame({"features": [np.unique(f) for f, _ in found], "measures": [list(m.values()) for _, m in found]})

    drawn = staged(
        texts.where(F.rand(seed=5) < sample_rows / max(total, 1)).select("id", read.asNondeterministic()("text").alias("r"))
        .select("id", "r.*"), "quality-sample")
    sample = drawn.join(reviewed, "id", "left").select(
        "features", "measures", *(F.coalesce(c, F.lit(-1)).alias(c) for c in ("toxic", "bad"))).toPandas()
    rows = [np.asarray(f, np.int32) for f in sample["features"]]
    insulting = insult_features(rows, sample["toxic"].to_numpy())

    @F.pandas_udf("int")
    def pattern(column: pd.Series) -> pd.Series:
        return pd.Series([votes(*read_features(text), insulting) for text in column], dtype="int32")

    voted = staged(texts.select("id", pattern("text").alias("pattern")), "quality-votes")
    counted = (
        voted.join(reviewed, "id", "left").groupBy("pattern", F.coalesce("bad", F.lit(-1)).alias("known")).count().toPandas()
    )
    if not rows or counted.empty:
        return QualityModel(np.zeros(FEATURES, np.float32), -50.0, pd.DataFrame())
    posterior, labellers = estimate_bad(*(counted[c].to_numpy() for c in ("pattern", "known", "count")))
    of_pattern = dict(zip(counted["pattern"], posterior))
    own = [votes(f, dict(zip(LABELLERS, m)), insulting) for f, m in zip(rows, sample["measures"])]
    bad = np.array([of_pattern.get(p, 0.0) if known < 0 else known for p, known in zip(own, sample["bad"])], float)
    return QualityModel(*_train(rows, bad), labellers)


def bad_probability(texts: Column, model: QualityModel) -> Column:
    """Probability of each text to be bad; null texts are read as empty."""

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series([model.score(read_features(text)[0]) for text in column], dtype=float)

    return score.asNondeterministic()(texts)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the probability that it is bad, and whether it is kept."""
    documents = read_table(spark, tables, "documents")
    model = fit(documents, read_table(spark, tables, "labels"))
    scored = documents.select("doc_id", bad_probability(F.col("text"), model).alias("bad_probability"))
    return scored.withColumn("kept", F.col("bad_probability") < 0.5)
