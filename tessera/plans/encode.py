"""Label encoding of category columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_codes(df: DataFrame, column: str) -> DataFrame:
    """Each distinct non-NULL value of ``column`` with its 0-based position in
    ascending code-point order. The distinct values form a small dictionary,
    so one ordered window over it is cheap."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    ordered = Window.orderBy(F.col(column).cast("binary"))
    return values.select(column, (F.row_number().over(ordered) - 1).cast("int").alias("code"))


def encode(df: DataFrame, column: str, codes: DataFrame, name: str | None = None) -> DataFrame:
    """Replace values of ``column`` by their codes (as ``name``)."""
    mapping = codes.select(F.col(column).alias("_value"), F.col("code").alias(name or f"{column}_code"))
    return df.join(mapping, df[column] == mapping["_value"], "left").drop("_value")
