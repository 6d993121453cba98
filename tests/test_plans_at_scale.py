"""Plans and files of steps whose cost would otherwise outgrow their tables."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import jobs
from tessera.operators import ridge
from tessera.operators.series import sliding_arrays
from tessera.plans import features as FE
from tessera.plans import forecast as FC
from tessera.plans.market import with_bars


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_feature_table_is_shuffled_by_symbol_once(spark, data_dir):
    plan = _plan(FE.daily_features(*jobs._market(spark, f"{data_dir}/sf0.001"), jobs.CONFIG))
    assert plan.count("Exchange hashpartitioning(symbol") == 2  # the rows, and the list of listed symbols
    assert "SortMergeJoin" not in plan


def test_bars_meet_listed_days(spark):
    d1, d2, d3 = (dt.date(2024, 1, d) for d in (2, 3, 4))
    listed = spark.createDataFrame([(d1, "a", 1), (d2, "a", 2), (d2, "a", 2), (d3, "a", 3), (d1, None, 4)], "trade_date date, symbol string, n int")
    bars = spark.createDataFrame([(d1, "a", 1.0, 10), (d2, "a", None, 20), (d1, "b", 3.0, 30), (d1, None, 4.0, 40)],
                                 "trade_date date, symbol string, close double, volume int")
    got = sorted(tuple(r) for r in with_bars(listed, bars).select("n", "symbol", "close", "volume").collect())
    assert got == [(1, "a", 1.0, 10), (2, "a", None, 20), (2, "a", None, 20), (3, "a", None, None), (4, None, None, None)]


def test_windows_are_slices_of_their_block(spark):
    rows = spark.range(20).select(F.lit("a").alias("k"), F.col("id").alias("j"))
    out = sliding_arrays(rows, ["k"], "j", {"v": F.col("j")}, 3, F.lit(17), block_rows=8)
    assert "Window" not in _plan(out)
    assert {r["start"]: r["v"] for r in out.collect()} == {s: [s, s + 1, s + 2] for s in range(18)}


def test_a_task_predicts_one_series_at_a_time(spark):
    windows = spark.createDataFrame([("a", [[1.0], [2.0]]), ("b", [[1.0], [None]])], "series_id string, x array<array<double>>")
    models = spark.createDataFrame([(s, [1.0, 10.0], [0.5]) for s in "ab"], "series_id string, w array<double>, b array<double>")
    out = ridge.predict_windows(windows, models, 1, 1)
    assert "FlatMapGroupsInPandas" in _plan(out)
    assert sorted(map(tuple, out.collect())) == [("a", 1, 0, 21.5), ("b", 1, 0, None)]


def test_batch_files_hold_repeated_rows_compactly(spark, tmp_path):
    windows = spark.range(64).select(F.lit("a").alias("series_id"), F.lit("test").alias("split"), F.col("id").alias("window_id"),
                                     F.transform(F.sequence("id", F.col("id") + 99), F.sin).alias("x"))
    assert FC.write_training_batches(windows, str(tmp_path / "b"), 32, 1).count() == 2
    values = [pq.ParquetFile(f).metadata.row_group(0).column(k) for f in (tmp_path / "b").rglob("*.parquet") for k in range(3)]
    assert values and all(c.compression == "ZSTD" for c in values)
