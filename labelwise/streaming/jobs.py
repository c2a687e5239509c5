"""Incremental jobs over landing folders, as Structured Streaming queries.

Every job takes a streaming DataFrame (see ``sources``), an output path and a
checkpoint folder, and returns the started query.  Progress and state live
in the checkpoint, so a stopped job restarted with the same checkpoint goes
on where it stopped without losing or repeating rows.  Results are read back
with ``sinks.read_snapshot`` (running aggregates) or as Parquet (rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelwise.functions.columns import FEATURES, LABEL, finite_or_null, usable
from labelwise.operators import rawlines
from labelwise.operators.models import score_margin
from labelwise.operators.reshape import stat_name, stats_to_long
from labelwise.streaming import sinks

#: Parts of a state that holds a counter for each label or hour: these are few, however many rows there are.
COUNTER_PARTS = 4


def hour_of(ts: str) -> F.Column:
    """Event time truncated to the hour in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def class_counts(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running row count per label value (null its own value); repeats count each time."""
    agg = stream.groupBy(LABEL).agg(F.count(F.lit(1)).alias("count"))
    return sinks.start_snapshot(agg, out, checkpoint, trigger=trigger, state_parts=COUNTER_PARTS)


def _with_hour_share(batch: DataFrame) -> DataFrame:
    total = F.sum("count").over(Window.partitionBy("hour"))
    return batch.select("hour", LABEL, "count", (F.col("count") / total).alias("share"))


def hourly_class_counts(stream: DataFrame, out: str, checkpoint: str, event_time: str = "recorded_at", trigger: dict | None = None) -> StreamingQuery:
    """Rows per event-time hour and label, late rows included, with each label's share of its hour.

    The state holds one counter per (hour, label), so it grows with the time
    span covered, not with the rows.
    """
    agg = stream.groupBy(hour_of(event_time).alias("hour"), LABEL).agg(F.count(F.lit(1)).alias("count"))
    return sinks.start_snapshot(agg, out, checkpoint, shape=_with_hour_share, trigger=trigger, state_parts=COUNTER_PARTS)


def hourly_counts_watermarked(
    stream: DataFrame, out: str, checkpoint: str, event_time: str = "recorded_at", delay: str = "2 hours", trigger: dict | None = None
) -> StreamingQuery:
    """Hourly event-time counts; an hour is final once the watermark passes it, later rows are dropped.

    Append mode emits each hour once, when it closes, and its state is then
    released; hours still open when the input ends stay unreported.
    """
    agg = (
        stream.withWatermark(event_time, delay)
        .groupBy(F.window(event_time, "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("hour"), "count")
    )
    return sinks.start_append(agg, out, checkpoint, trigger=trigger, state_parts=COUNTER_PARTS)


def dedupe_events(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    key: str = "event_id",
    trigger: dict | None = None,
    state_parts: int = 32,
) -> StreamingQuery:
    """Emit each event's first delivery only.

    There is no watermark: files may be read in any order, and a repeat may
    come at any time, so every key is kept in the query's state.  For large key
    volumes run the session with the RocksDB state store provider
    (``spark.sql.streaming.stateStore.providerClass``), which keeps state on
    local disk instead of the executor heap.  The keys are dealt over
    ``state_parts`` tasks; a cluster with more cores than that can use more.
    """
    return sinks.start_append(stream.dropDuplicates([key]), out, checkpoint, trigger=trigger, state_parts=state_parts)


def _summary_long(batch: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    return stats_to_long(batch, [LABEL], features, ["n", "mean", "std"]).drop("position")


def feature_summary_by_class(stream: DataFrame, out: str, checkpoint: str, features: Sequence[str] = FEATURES, trigger: dict | None = None) -> StreamingQuery:
    """Running count, mean and sample deviation of finite feature values per label (null labels left out)."""
    aggs = []
    for f in features:
        v = finite_or_null(f)
        aggs += [F.count(v).alias(stat_name(f, "n")), F.avg(v).alias(stat_name(f, "mean")), F.stddev_samp(v).alias(stat_name(f, "std"))]
    agg = stream.where(F.col(LABEL).isNotNull()).groupBy(LABEL).agg(*aggs)
    return sinks.start_snapshot(agg, out, checkpoint, shape=lambda b: _summary_long(b, features), trigger=trigger, state_parts=COUNTER_PARTS)


def score_fixed_logistic(stream: DataFrame, out: str, checkpoint: str, margin: F.Column, trigger: dict | None = None) -> StreamingQuery:
    """Score usable rows with a fixed linear margin as they arrive and append the scores."""
    scored = score_margin(stream.where(usable()), margin)
    return sinks.start_append(scored.select("event_id", "arrived_at", LABEL, "score", "prediction"), out, checkpoint, trigger=trigger)


def ingest_lines(stream_files: DataFrame, out: str, checkpoint: str, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Typed rows of every non-blank line of each landed shard file, appended exactly once."""
    from labelwise.sources.shard_files import split_lines

    typed = rawlines.parse_lines(split_lines(stream_files, root))
    return sinks.start_append(typed, out, checkpoint, trigger=trigger)
