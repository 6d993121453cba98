"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import staged


def _toward_least(links: DataFrame) -> DataFrame:
    """Replace each link (u, v) by (v, m) and (u, m), m being the least neighbour of u or u itself."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = links.join(least, "u")
    return moved.select(F.explode(F.array(
        F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
        F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
    )).alias("link")).select("link.*").where("u <> v")


def connected_components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node, but for that least node itself.

    ``links`` has two columns of the same orderable type, one row per link in
    either direction. Returns ``node`` and ``component``. Each round hangs
    all neighbours of a node under the least of them, first over both
    directions of every link and then downward only, until nothing changes;
    long chains shrink geometrically. Every round is one staged table.
    """
    a, b = links.columns
    current = staged(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "links"
    )
    seen = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        wide = _toward_least(both).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        current = staged(_toward_least(wide).distinct(), "links")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
