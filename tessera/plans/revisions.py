"""Merging late price revisions into the daily bar table (batch form).

Revisions are an append-only log keyed by (trade_date, symbol) and versioned
by (ingested_at, revision_id). The bar table is kept as a partitioned table
(by month of trade_date) so that a batch of revisions rewrites only the
months it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans.market import distinct_prices
from tessera.sources import sinks
from tessera.sources.schemas import PRICE_NAMES, PRICES
from tessera.sources.tables import versioned_scan

PRICE_KEY = ["trade_date", "symbol"]
REVISION_VERSION = ["ingested_at", "revision_id"]
MONTH = "trade_month"


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """One revision per key: the latest ``ingested_at``, ties to the larger id."""
    return versioned_scan(revisions, PRICE_KEY, REVISION_VERSION)


def bar_table_schema(versioned: bool) -> T.StructType:
    fields = list(PRICES.fields)
    if versioned:
        fields += [
            T.StructField("_version_ts", T.TimestampType(), True, {"version": True}),
            T.StructField("_version_id", T.LongType(), True, {"version": True}),
        ]
    return T.StructType(fields + [T.StructField(MONTH, T.DateType(), True)])


def create_bar_table(spark: SparkSession, prices: DataFrame, path: str, versioned: bool = False) -> None:
    """Create a bar table at ``path`` holding the distinct bars of ``prices``."""
    sinks.create_table(spark, path, bar_table_schema(versioned), key=PRICE_KEY, partition_by=MONTH)
    rows = distinct_prices(prices).withColumn(MONTH, F.trunc("trade_date", "month"))
    if versioned:
        rows = rows.withColumns({"_version_ts": F.lit(None).cast("timestamp"), "_version_id": F.lit(None).cast("bigint")})
    sinks.append_to_table(spark, rows, path)


def revision_rows(revisions: DataFrame, versioned: bool) -> DataFrame:
    cols = [F.col(c) for c in PRICE_NAMES]
    if versioned:
        cols += [F.col("ingested_at").alias("_version_ts"), F.col("revision_id").alias("_version_id")]
    return revisions.select(*cols).withColumn(MONTH, F.trunc("trade_date", "month"))


def upsert_revisions(spark: SparkSession, path: str, revisions: DataFrame) -> None:
    """Replace each revised bar with its newest revision (batch reduced first)."""
    batch = revision_rows(latest_revisions(revisions), versioned=False)
    sinks.upsert_by_key(spark, path, batch, key=PRICE_KEY, version=[], key_decides_partition=True)


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """The bar table's eleven columns."""
    return sinks.read_table(spark, path).select(*PRICE_NAMES)


def new_price_rows(revisions: DataFrame, prices: DataFrame) -> DataFrame:
    """Revisions with no equal bar in all eleven columns (NULL equals NULL)."""
    from tessera.operators.keyed import new_rows

    batch = revisions.select("revision_id", *PRICE_NAMES)
    return new_rows(batch, prices.select(*PRICE_NAMES), PRICE_NAMES)
