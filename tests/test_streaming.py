"""Streaming jobs over a small landing folder, stopped and restarted between two drops of files."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from support import assert_same

from labelwise.functions.columns import FEATURES
from labelwise.operators import metrics, profile
from labelwise.streaming import jobs, sinks, sources

SCHEMA = (
    "event_id long, run_no long, shard string, recorded_at timestamp, arrived_at timestamp, label double, "
    + ", ".join(f"{f} double" for f in FEATURES)
)


def _rows(start: int, count: int, day: int) -> list[tuple]:
    # Made-up events for the test: repeats, a null label and non-finite values included.
    base = dt.datetime(2026, 1, 5 + day, 8, 0, 0)
    out = []
    for i in range(start, start + count):
        feats = [((i * (j + 3)) % 17) / 4.0 for j in range(len(FEATURES))]
        if i % 11 == 0:
            feats[2] = float("nan")
        if i % 13 == 0:
            feats[5] = float("inf")
        label = None if i % 19 == 0 else float(i % 2)
        rec = base + dt.timedelta(minutes=7 * (i - start))
        out.append((i, 1 + i % 3, "s1", rec, rec + dt.timedelta(minutes=30), label, *feats))
    out += out[:3]
    return out


@pytest.fixture()
def landing(spark, tmp_path):
    root = str(tmp_path / "landing")
    drops = [spark.createDataFrame(_rows(0, 60, 0), SCHEMA), spark.createDataFrame(_rows(60, 60, 2), SCHEMA)]
    return root, drops, tmp_path


def _run(spark, landing, start_job):
    root, drops, tmp_path = landing
    schema = drops[0].schema
    for drop in drops:
        drop.write.mode("append").parquet(root)
        time.sleep(0.05)
        start_job(sources.landed_tables(spark, root, schema), str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    whole = drops[0].unionByName(drops[1])
    return whole, str(tmp_path / "out")


def test_stream_class_counts_equal_batch(spark, landing):
    whole, out = _run(spark, landing, jobs.class_counts)
    assert_same(sinks.read_snapshot(spark, out), [tuple(r) for r in profile.class_counts(whole).collect()])


def test_stream_dedupe_keeps_first_arrivals_across_restart(spark, landing):
    whole, out = _run(spark, landing, jobs.dedupe_events)
    got = spark.read.parquet(out)
    assert got.count() == whole.select("event_id").distinct().count() == 120
    assert_same(got, [tuple(r) for r in whole.dropDuplicates().collect()])


def test_stream_dedupe_keeps_first_arrivals_of_files_in_any_order(spark, tmp_path):
    root, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))
    for day in (9, 3, 6, 0):
        spark.createDataFrame(_rows(day * 10, 10, day), SCHEMA).coalesce(1).write.mode("append").parquet(root)
    stream = sources.landed_tables(spark, root, spark.createDataFrame([], SCHEMA).schema, files_per_batch=1)
    jobs.dedupe_events(stream, out, checkpoint).awaitTermination()
    assert spark.read.parquet(out).count() == 40


def test_half_written_snapshots_are_not_read(spark, tmp_path):
    path = str(tmp_path / "snapshots")
    rows = spark.range(3)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/epoch={0:012d}/attempt=a")
    assert sinks.read_snapshot(spark, path) is None
    for _ in range(2):  # a replayed epoch is written once
        sinks.snapshot_writer(path)(rows, 0)
    assert sinks.read_snapshot(spark, path).count() == 3


def test_stream_feature_summary_equals_batch(spark, landing):
    whole, out = _run(spark, landing, jobs.feature_summary_by_class)
    want = profile.finite_summary_by(whole.where(F.col("label").isNotNull()), "label")
    assert_same(sinks.read_snapshot(spark, out), [tuple(r) for r in want.collect()])


def test_stream_hourly_counts_share_per_hour(spark, landing):
    whole, out = _run(spark, landing, jobs.hourly_class_counts)
    got = sinks.read_snapshot(spark, out)
    assert got.agg(F.sum("count")).first()[0] == whole.count()
    shares = got.groupBy("hour").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-12 for r in shares)


def test_stream_scoring_equals_batch(spark, landing):
    margin = F.lit(-1.0) + F.lit(0.5) * F.col("f1") - F.lit(0.25) * F.col("f7")
    whole, out = _run(spark, landing, lambda s, o, c: jobs.score_fixed_logistic(s, o, c, margin))
    from labelwise.functions.columns import usable
    from labelwise.operators.models import score_margin

    want = score_margin(whole.where(usable()), margin).select("event_id", "arrived_at", "label", "score", "prediction")
    assert_same(spark.read.parquet(out), [tuple(r) for r in want.collect()])
    assert metrics.accuracy(spark.read.parquet(out)).first()[0] is not None


@pytest.mark.parametrize(
    "job, parts",
    [
        (jobs.hourly_counts_watermarked, jobs.COUNTER_PARTS),
        (jobs.hourly_class_counts, jobs.COUNTER_PARTS),
        (jobs.class_counts, jobs.COUNTER_PARTS),
        (jobs.feature_summary_by_class, jobs.COUNTER_PARTS),
        (jobs.dedupe_events, 32),
    ],
)
def test_state_parts_do_not_follow_shuffle_partitions(spark, landing, job, parts):
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    _run(spark, landing, job)
    assert len(list((landing[2] / "ckpt" / "state" / "0").glob("[0-9]*"))) == parts
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffled
