"""Sinks for streaming jobs.

Row outputs (scores, first arrivals, typed lines) go to Spark's Parquet file
sink, which records committed files in its own log and so gives exactly-once
output across restarts.  Running aggregates are kept in the query's state
store and written after each micro-batch as a full snapshot below
``epoch=<n>``.  Each attempt writes to a folder of its own, which counts once
Spark has marked it complete; a replayed micro-batch that has a complete
attempt is skipped, and readers take the newest epoch that has one.  Nothing is
deleted.

Every part of a query's state is a task in each micro-batch, and each of these
tasks reports on all parts, so a job says how many parts suit its state instead
of taking the session's number of shuffle partitions.  A restarted query keeps
the number that its checkpoint began with.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from labelwise.sources.storage import list_files, path_exists

_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def _state_in_parts(spark: SparkSession, parts: int | None) -> Iterator[None]:
    """Queries started meanwhile keep their state in so many parts; None leaves the session's number."""
    before = spark.conf.get(_PARTITIONS)
    if parts is not None:
        spark.conf.set(_PARTITIONS, parts)
    try:
        yield
    finally:
        spark.conf.set(_PARTITIONS, before)


def _complete_attempt(spark: SparkSession, epoch: str) -> str | None:
    """The first attempt at an epoch's snapshot that was written to its end."""
    attempts = (f"{epoch}/{name}" for name in list_files(spark, epoch) if name.startswith("attempt="))
    return next((attempt for attempt in attempts if path_exists(spark, f"{attempt}/_SUCCESS")), None)


def snapshot_writer(path: str, shape: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing the complete result of each epoch to its own folder."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        folder = f"{path}/epoch={epoch_id:012d}"
        spark = batch.sparkSession
        if _complete_attempt(spark, folder):
            return
        out = shape(batch) if shape is not None else batch
        out.write.parquet(f"{folder}/attempt={uuid.uuid4().hex}")

    return write


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete snapshot written by ``snapshot_writer``, or None."""
    for name in reversed(list_files(spark, path)):
        if name.startswith("epoch=") and (attempt := _complete_attempt(spark, f"{path}/{name}")):
            return spark.read.parquet(attempt)
    return None


def start_snapshot(
    agg: DataFrame, path: str, checkpoint: str, shape=None, trigger: dict | None = None, state_parts: int | None = None
) -> StreamingQuery:
    writer = agg.writeStream.outputMode("complete").foreachBatch(snapshot_writer(path, shape)).option("checkpointLocation", checkpoint)
    with _state_in_parts(agg.sparkSession, state_parts):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_append(
    rows: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, mode: str = "append", state_parts: int | None = None
) -> StreamingQuery:
    writer = rows.writeStream.outputMode(mode).format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    with _state_in_parts(rows.sparkSession, state_parts):
        return writer.trigger(**(trigger or {"availableNow": True})).start()
