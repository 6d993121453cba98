"""Sinks, keyed merges, the revision stream and incremental refresh."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import compare, spark_rows
from tessera import jobs
from tessera.plans import revisions as RV
from tessera.sources import sinks
from tessera.sources import tables as TB
from tessera.sources.schemas import PRICE_NAMES
from tessera.streaming import revisions as SR


@pytest.fixture()
def work(spark):
    return tempfile.mkdtemp(prefix="tessera-test-")


def _rows(df):
    return spark_rows(df)[0]


def test_upsert_is_idempotent(spark, data_dir, work):
    root = f"{data_dir}/odd"
    prices, revisions = (TB.read_input(spark, root, n) for n in ("prices", "price_revisions"))
    path = f"{work}/bars"
    RV.create_bar_table(spark, prices, path)
    RV.upsert_revisions(spark, path, revisions)
    once = _rows(RV.read_bars(spark, path))
    RV.upsert_revisions(spark, path, revisions)
    assert compare(_rows(RV.read_bars(spark, path)), once) == []
    keys = prices.select("trade_date", "symbol").distinct().count()
    new_keys = RV.latest_revisions(revisions).join(prices.select("trade_date", "symbol").distinct(),
                                                   ["trade_date", "symbol"], "left_anti").count()
    assert len(once) == keys + new_keys


def test_upsert_without_versions_rejects_duplicate_keys(spark, work):
    df = spark.createDataFrame([(1, "a", dt.date(2024, 1, 1))], "k int, v string, m date")
    sinks.create_table(spark, f"{work}/t", df.schema, key=["k"], partition_by="m")
    sinks.append_to_table(spark, df, f"{work}/t")
    batch = spark.createDataFrame([(2, "b", dt.date(2024, 1, 1)), (2, "c", dt.date(2024, 1, 1))], df.schema)
    with pytest.raises(ValueError):
        sinks.upsert_by_key(spark, f"{work}/t", batch, key=["k"])


def test_stream_merge_resumes_and_replays(spark, data_dir, work):
    root = f"{data_dir}/odd"
    prices, revisions = (TB.read_input(spark, root, n) for n in ("prices", "price_revisions"))
    source = f"{work}/revisions"
    ordered = revisions.withColumn("_part", F.ntile(3).over(Window.orderBy("revision_id")))
    for part in (1, 2, 3):
        ordered.where(F.col("_part") == part).drop("_part").write.mode("append").parquet(source)
    target, progress = f"{work}/bars", f"{work}/progress"
    RV.create_bar_table(spark, prices, target, versioned=True)
    q = SR.merge_revision_stream(spark, SR.revision_stream(spark, source, max_files_per_trigger=1), target, progress)
    q.awaitTermination()
    first = _rows(RV.read_bars(spark, target))
    # A restart from the saved progress finds nothing new and changes nothing.
    q = SR.merge_revision_stream(spark, SR.revision_stream(spark, source, max_files_per_trigger=1), target, progress)
    q.awaitTermination()
    assert compare(_rows(RV.read_bars(spark, target)), first) == []
    # Replaying a micro-batch (all revisions again) is idempotent.
    SR.apply_revision_batch(spark, target, revisions)
    assert compare(_rows(RV.read_bars(spark, target)), first) == []
    batch_path = f"{work}/batch"
    RV.create_bar_table(spark, prices, batch_path)
    RV.upsert_revisions(spark, batch_path, revisions)
    assert compare(first, _rows(RV.read_bars(spark, batch_path))) == []


def test_describe_table_errors(spark, data_dir):
    TB.register_inputs(spark, f"{data_dir}/sf0.001", ["prices"])
    rows = TB.describe_table(spark, "prices").collect()
    assert [r["column_name"] for r in rows if r["is_key"]] == ["trade_date", "symbol"]
    assert [r["data_type"] for r in rows][:3] == ["date", "string", "double"]
    with pytest.raises(ValueError):
        TB.describe_table(spark, "no_such_table")


def test_conform_to_schema_rules(spark):
    from pyspark.sql import types as T

    from tessera.functions.scalars import conform_to_schema

    # Values made up for the test, covering every cleaning rule.
    src = spark.createDataFrame(
        [(None, 2.5, "nan", float("nan"), "x"), ("k", -2.5, "12", float("inf"), "y")],
        "key string, rank double, text string, value double, extra string",
    )
    target = T.StructType([T.StructField("key", T.StringType()), T.StructField("rank", T.IntegerType()),
                           T.StructField("text", T.LongType()), T.StructField("value", T.DoubleType())])
    out = conform_to_schema(src, target, ["key"]).collect()
    assert [tuple(r) for r in out] == [("", 2, None, None), ("k", -3, 12, None)]


def test_feature_table_holds_the_panel(spark, data_dir):
    from tessera import jobs

    root = f"{data_dir}/sf0.001"
    columns = {r["column_name"]: r for r in jobs.create_feature_table(spark, root).collect()}
    panel, prices = jobs.adjusted_panel(spark, root).selectExpr("count(*)", "count(adj_close)").first()
    assert panel > 0 and all(r["n_values"] == panel for r in columns.values() if r["is_key"] or r["is_version"])
    assert {c for c, r in columns.items() if r["is_key"]} == {"trade_date", "symbol"}
    assert columns["macd"]["n_values"] == 0 and columns["adj_close"]["n_values"] == prices > 0
