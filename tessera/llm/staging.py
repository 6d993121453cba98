"""Helpers that the corpus operators share: table reads, staged intermediate
tables, and joins back from group results to rows that survive hot groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_work_path

#: A group counts as hot from this share of all rows, so at most
#: 1 / HOT_SHARE groups are hot and a broadcast of them has a fixed bound.
HOT_SHARE = 0.001


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage (a lost executor costs no recomputation of what lies
    before), and gives the planner the true size of the table, so that it
    broadcasts the table in a later join only when it is small.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, copies: str) -> DataFrame:
    """Join each row to its group's single row without piling a hot group into one task.

    ``groups`` has one row per ``key`` value and its number of rows in
    ``copies``. Groups with over ``HOT_SHARE`` of all rows (at most 1,000 of
    them) are broadcast; the rest join by shuffle. Both inputs are read twice
    and should be staged tables.
    """
    total = rows.count()
    is_hot = F.col(copies) > F.lit(max(1.0, total * HOT_SHARE))
    hot = groups.where(is_hot)
    return (
        rows.join(F.broadcast(hot), key)
        .unionByName(rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(groups.where(~is_hot), key))
    )
