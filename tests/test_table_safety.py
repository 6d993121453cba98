"""Tables keep their rows through interrupted merges, large partitions and folder inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import compare, spark_rows
from tessera import jobs
from tessera.plans import revisions as RV
from tessera.session import new_work_path
from tessera.sources import sinks
from tessera.sources import tables as TB
from tessera.streaming import revisions as SR

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
SCHEMA = "k int, v string, m date"


def _table(spark, rows, partition_by="m"):
    path = new_work_path(spark, "safety")
    df = spark.createDataFrame(rows, SCHEMA)
    sinks.create_table(spark, path, df.schema, key=["k"], partition_by=partition_by)
    sinks.append_to_table(spark, df, path)
    return path


def _rows(spark, path):
    return sorted((r["k"], r["v"]) for r in sinks.read_table(spark, path).collect())


def test_upsert_keeps_an_unpartitioned_table(spark):
    path = _table(spark, [(1, "a", JAN), (2, "b", JAN)], partition_by=None)
    sinks.upsert_by_key(spark, path, spark.createDataFrame([(2, "c", FEB), (3, "d", FEB)], SCHEMA))
    assert sinks.table_exists(spark, path)
    assert _rows(spark, path) == [(1, "a"), (2, "c"), (3, "d")]


def test_upsert_refuses_to_move_a_key(spark):
    path = _table(spark, [(1, "a", JAN)])
    with pytest.raises(ValueError, match="partition"):
        sinks.upsert_by_key(spark, path, spark.createDataFrame([(1, "b", FEB)], SCHEMA))
    assert _rows(spark, path) == [(1, "a")]


def test_stopped_merge_is_completed(spark, monkeypatch):
    path = _table(spark, [(1, "a", JAN), (2, "b", FEB)])

    def stop(session, table, merge):
        # What a stop between deleting and renaming a month leaves behind.
        sinks.remove_own_path(session, f"{table}/m={JAN}")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "_replace", stop)
        with pytest.raises(RuntimeError):
            sinks.upsert_by_key(spark, path, spark.createDataFrame([(3, "c", JAN)], SCHEMA))
    assert _rows(spark, path) == [(2, "b")]
    sinks.finish_merges(spark, path)
    assert _rows(spark, path) == [(1, "a"), (2, "b"), (3, "c")]


def test_a_large_month_is_written_as_several_files(spark):
    path = new_work_path(spark, "month")
    rows = spark.range(200_000).select(F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("v"), F.lit(JAN).alias("m"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        sinks.append_rows(rows, path, "m")
    finally:
        spark.conf.set(size, before)
    assert spark.read.parquet(path).select(F.input_file_name()).distinct().count() > 3


def test_stream_reads_a_file_and_a_folder_alike(spark, data_dir):
    root, folder = f"{data_dir}/sf0.001", new_work_path(spark, "inputs")
    for name in ("prices", "price_revisions"):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    columns = TB.read_input(spark, root, "prices").columns
    one, many, batch = (
        spark_rows(df.select(*columns))[0]
        for df in (jobs.price_revisions_stream_merge(spark, root), jobs.price_revisions_stream_merge(spark, folder),
                   jobs.price_revisions_upsert(spark, root))
    )
    assert compare(one, many) == [] and compare(one, batch) == []
    with pytest.raises(FileNotFoundError):
        SR.revision_stream(spark, f"{folder}/absent.parquet")


def test_versioned_scan_reads_only_what_is_asked_for(spark, data_dir):
    revisions = TB.read_input(spark, f"{data_dir}/sf0.001", "price_revisions")
    narrow = TB.versioned_scan(revisions, RV.PRICE_KEY, RV.REVISION_VERSION, columns=["symbol", "close"])
    plan = narrow._jdf.queryExecution().executedPlan().toString()
    assert "close" in plan and "traded_value" not in plan
    assert compare(spark_rows(narrow)[0], spark_rows(RV.latest_revisions(revisions).select("symbol", "close"))[0]) == []


def test_describe_table_shows_the_stored_columns(spark):
    folder = new_work_path(spark, "described")
    spark.createDataFrame([(1, "x")], "other int, symbol string").write.parquet(f"{folder}/prices.parquet")
    got = [tuple(r) for r in jobs.describe_table(spark, folder).collect()]
    assert got == [(1, "other", "int", False), (2, "symbol", "string", True)]
