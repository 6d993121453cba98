"""Duplicate-key audit of the financial statement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.keyed import duplicate_keys
from tessera.sources.schemas import FILING_KEY


def duplicate_audit(filings: DataFrame, key=FILING_KEY, value: str = "sort_order") -> DataFrame:
    """Audit keys (no NULL part) with two or more non-NULL sort orders, repeats
    counted, with that count and the key's row count. Keys compare exactly:
    blanks, case and Unicode form all matter.

    The grouping key is the full ten-column audit key, so even the company
    with the most lines spreads over many groups."""
    return duplicate_keys(filings, list(key), value).select(
        *key, F.col("n_values").alias("n_sort_orders"), "n_rows"
    )
