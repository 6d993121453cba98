"""Streaming merge of price revisions into the bar table.

Revisions are read as a file stream with an explicit schema and applied per
micro-batch with ``foreachBatch``. Each micro-batch is an idempotent,
version-aware upsert: a key keeps the newest of its stored revision and the
batch's revisions, so replaying a micro-batch after a failure, or receiving
an old revision after a newer one, leaves the table unchanged. Progress is
kept in the checkpoint folder, so a restarted query resumes after the last
committed micro-batch. There is no watermark: a revision is never too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.revisions import PRICE_KEY, revision_rows
from tessera.sources import sinks
from tessera.sources.schemas import PRICE_REVISIONS


def revision_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of revision rows from ``path``, a Parquet file or a folder of them.

    A path that does not exist is an error.
    """
    if not sinks.path_exists(spark, path):
        raise FileNotFoundError(f"no revisions at {path}")
    reader = spark.readStream.schema(PRICE_REVISIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if sinks.is_file(spark, path):  # a stream reads folders only
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def apply_revision_batch(spark: SparkSession, target: str, batch: DataFrame) -> None:
    """Merge one micro-batch of revisions into the versioned bar table."""
    sinks.upsert_by_key(spark, target, revision_rows(batch, versioned=True), key=PRICE_KEY,
                        version=["_version_ts", "_version_id"], key_decides_partition=True)


def merge_revision_stream(
    spark: SparkSession,
    stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the merge of ``stream`` into ``target``; returns the query.

    ``available_now`` processes what is there in one or more micro-batches
    and stops; otherwise the query runs with ``processing_time`` triggers.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_revision_batch(spark, target, batch)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
