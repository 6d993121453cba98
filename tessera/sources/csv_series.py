"""Reading folders of CSV files that hold one series each.

The files share their columns but not the order of them, so every file is read
by its own header. Spark's CSV reader takes columns by position; here the lines
are read as text and each takes its cells by name, from the places that its
file's header gives.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_work_path
from tessera.sources.schemas import METER_CHANNELS, METER_TARGET
from tessera.sources.tables import project_rename


def _unescaped(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def series_of_file(path: Column) -> Column:
    """The series a file belongs to: the value of its ``series_id=`` folder, else its name without extension."""
    folder = F.regexp_extract(path, r"/series_id=([^/]+)/[^/]*$", 1)
    name = F.regexp_extract(path, r"([^/]+?)(?:\.[^./]*)?$", 1)
    # Folder names are escaped once by the writer and once in the path.
    return F.when(folder != "", _unescaped(_unescaped(folder))).otherwise(_unescaped(name))


def _cells(line: Column, width: int) -> Column:
    """The cells of a CSV line as an array, quotes resolved."""
    names = [f"c{i}" for i in range(width)]
    parsed = F.from_csv(line, ", ".join(f"{n} string" for n in names), {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"})
    return F.array(*(parsed[n] for n in names))


def _headers(lines: DataFrame, spark: SparkSession) -> tuple[DataFrame, int]:
    """Each file's first line with its cells, and the largest number of cells.

    Within a file's first block, row ids follow the order of lines.
    """
    numbered = lines.withColumn("row", F.monotonically_increasing_id()).where("start = 0")
    firsts = numbered.groupBy("file").agg(F.min_by("line", "row").alias("header"))
    width = F.size(F.split("header", ","))
    path = new_work_path(spark, "csv-headers")
    firsts.withColumn("width", width).write.parquet(path)
    found = spark.read.parquet(path)
    widest = found.agg(F.max("width")).first()[0] or 1
    return found.select("file", "header", _cells(F.ltrim("header", F.lit("\ufeff")), widest).alias("names")), widest


def read_csv_series(
    spark: SparkSession,
    path: str,
    channels: Sequence[str] = METER_CHANNELS,
    target: str = METER_TARGET,
    time_column: str = "date",
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per data line of all CSV files under ``path``: series_id, time, channels.

    The time is wall-clock time without zone; the channels are numbers, the
    target last. Cells are found by the header of their own file; an empty
    cell is null, and other columns are ignored. ``renames`` gives columns new
    names (default: the time column becomes ``ts``). A file that lacks a wanted
    column is an error, raised before any data line is read. Text that is no
    time or number is an error too. Files are split like any text file, so
    their size does not matter.

    Headers take a pass of their own over the lines, which parses nothing.
    """
    wanted = [time_column, *(c for c in channels if c != target), target]
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"),
    ).where("trim(line) <> ''")
    headers, width = _headers(lines, spark)
    missing = F.filter(F.array(*map(F.lit, wanted)), lambda name: F.array_position("names", name) == 0)
    lacking = headers.select("file", missing.alias("missing")).where(F.size("missing") > 0).limit(5).collect()
    if lacking:
        raise ValueError("columns missing: " + "; ".join(f"{r['file']}: {', '.join(r['missing'])}" for r in lacking))

    places = headers.select("file", "header", *(F.array_position("names", c).cast("int").alias(f"at_{i}") for i, c in enumerate(wanted)))
    rows = lines.join(places, "file").where("line <> header").withColumn("cells", _cells(F.col("line"), width))
    cell = {c: F.get("cells", F.col(f"at_{i}") - 1) for i, c in enumerate(wanted)}
    read = rows.select(
        series_of_file(F.col("file")).alias("series_id"),
        *(cell[c].cast("timestamp_ntz" if c == time_column else "double").alias(c) for c in wanted),
    )
    return project_rename(read, renames={time_column: "ts"} if renames is None else dict(renames))
