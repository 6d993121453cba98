"""Sums of long vectors that tasks have added up for their own rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Numbers of a vector that travel in one row.
PART_VALUES = 1 << 15


def parts(vector: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """A vector's parts, numbered."""
    for number, start in enumerate(range(0, len(vector), PART_VALUES)):
        yield number, vector[start:start + PART_VALUES]


def sum_parts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add up the arrays ``v`` of each key. A task holds two of them at a time, however many a key has."""
    key = list(key)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, total = None, None
        for batch in batches:
            for *own, v in batch[[*key, "v"]].itertuples(index=False, name=None):
                if own == current:
                    total += v
                    continue
                if current is not None:
                    yield pd.DataFrame([(*current, total)], columns=[*key, "v"])
                current, total = own, np.array(v)
        if current is not None:
            yield pd.DataFrame([(*current, total)], columns=[*key, "v"])

    rows = rows.select(*key, "v")
    return rows.repartition(*key).sortWithinPartitions(*key).mapInPandas(add_up, rows.schema)
