"""Keyed upserts of batches into a Parquet table, repeatable and resumable.

Layout of a target folder:

* ``deltas/batch=<id>/``  the rows of each merged batch;
* ``_batches/<id>`` or ``_batches/<id>=<rows>``  ledger entry, written after
  the batch's rows.

Merging a batch writes only that batch (cost proportional to the batch, not to
the table).  The current table is, per key, the row with the latest ordering
value over all merged batches; a later batch wins a tie, so "a batch row
replaces the target row when it arrived later or at the same time" holds.  A
batch already in the ledger is skipped, so re-applying it changes nothing, and
after a stop the next run goes on from the first batch not in the ledger (a
batch whose rows were written but not its ledger entry is written again).
Batches may be merged in any order.  Nothing is ever deleted.

Resolving the current table is one aggregation per key with map-side partial
aggregation; keys are event ids, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.sources.storage import list_files, write_marker

ORDER_COL = "_batch"


def merged_batches(spark: SparkSession, target: str) -> set[str]:
    return {entry.split("=")[0] for entry in list_files(spark, f"{target}/_batches")}


def _resolve(rows: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    latest = rows.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(F.col(order), F.col(ORDER_COL))).alias("_row")
    )
    return latest.select("_row.*")


def current(spark: SparkSession, target: str, key: str = "event_id", order: str = "arrived_at") -> DataFrame | None:
    """The merged table: latest row per key over all merged batches; None when empty."""
    batches = sorted(merged_batches(spark, target))
    if not batches:
        return None
    rows = spark.read.parquet(*[f"{target}/deltas/batch={b}" for b in batches])
    columns = rows.columns
    batch_of_file = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=([^/]+)/", 1)
    return _resolve(rows.withColumn(ORDER_COL, batch_of_file), key, order, columns)


def upsert(target: str, batch: DataFrame, batch_id: str, key: str, order: str) -> bool:
    """Merge one batch; returns False when the batch was merged before.

    Batch ids must sort in merge order (for example zero-padded period
    numbers).  The batch's rows are written to their own folder, then the
    ledger entry.
    """
    spark = batch.sparkSession
    if batch_id in merged_batches(spark, target):
        return False
    # Appending keeps whatever an interrupted earlier attempt committed; repeated rows of a batch
    # collapse under the latest-row rule.
    batch.write.mode("append").parquet(f"{target}/deltas/batch={batch_id}")
    write_marker(spark, f"{target}/_batches/{batch_id}", batch_id)
    return True


def upsert_batches(target: str, batches: Iterable[tuple[str, DataFrame]], key: str, order: str) -> DataFrame:
    """Merge batches in the given order, skipping those already merged; return the merged table."""
    spark = None
    for batch_id, batch in batches:
        spark = batch.sparkSession
        upsert(target, batch, batch_id, key, order)
    if spark is None:
        raise ValueError("no batches to merge")
    return current(spark, target, key, order)


def period_id(time_col: str, period_seconds: int) -> F.Column:
    """Zero-padded number of the ``period_seconds``-long period holding the timestamp."""
    period = F.floor(F.unix_seconds(F.col(time_col)) / F.lit(period_seconds)).cast("bigint")
    return F.lpad(period.cast("string"), 12, "0")


def upsert_periods(
    df: DataFrame, target: str, time_col: str, period_seconds: int, key: str = "event_id", order: str = "arrived_at"
) -> DataFrame:
    """Merge every arrival period of ``df`` that is new or has another number of rows than when it was merged.

    The ledger has the number of rows of each merged period, so rows that are
    listed after their period was merged are merged by the next run.  Rows that
    have arrived don't change: a correction is a new row with a later
    ``order``, and so belongs to a later period.  All
    pending periods are written in one partitioned job, then their ledger
    entries.  Rows written again are absorbed by the latest-row rule.  Returns
    the merged table.
    """
    spark = df.sparkSession
    tagged = df.withColumn("batch", period_id(time_col, period_seconds))
    entries = {r["batch"]: f"{r['batch']}={r['count']}" for r in tagged.groupBy("batch").count().collect()}
    merged = set(list_files(spark, f"{target}/_batches"))
    pending = sorted(batch for batch, entry in entries.items() if entry not in merged)
    if pending:
        rows = tagged.where(F.col("batch").isin(*pending))
        rows.write.mode("append").partitionBy("batch").parquet(f"{target}/deltas")
        for batch in pending:
            write_marker(spark, f"{target}/_batches/{entries[batch]}")
    return current(spark, target, key, order)
