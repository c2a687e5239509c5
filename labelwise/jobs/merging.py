"""Upsert the labelled table into an event-keyed table, batch by arrival period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelwise.jobs.preparation import COLUMNS
from labelwise.jobs.tables import collisions
from labelwise.operators import merge
from labelwise.sources.storage import output_path

DAY_SECONDS = 24 * 3600


def merge_collisions_by_event(
    spark: SparkSession, data_dir: str, period_seconds: int = DAY_SECONDS, target: str | None = None
) -> DataFrame:
    """Apply arrival-ordered batches (one per arrival day) to the event-keyed table at ``target``.

    Each batch replaces an event's row when it arrived later or at the same
    time; repeated deliveries leave exactly one row per event.  A run resumes from what ``target`` has;
    without one, it starts an empty table in a new folder.
    """
    rows = collisions(spark, data_dir, COLUMNS)
    return merge.upsert_periods(rows, target or output_path(spark, "merged"), "arrived_at", period_seconds)


MERGE_COLLISIONS_BY_EVENT_SQL = (
    "SELECT " + ", ".join(COLUMNS) + " FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at DESC) AS rn "
    "FROM collisions) WHERE rn = 1"
)
