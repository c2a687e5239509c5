"""The standard tables of a study folder and their common projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.sources.tables import read_named

COLLISIONS = "collisions"
RAW_LINES = "raw_lines"
SCORED_EVENTS = "scored_events"
RESULTS_LOG = "results_log"
MODEL_PRESETS = "model_presets"
FEATURE_CATALOG = "feature_catalog"


def collisions(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The typed labelled table: event_id, run_no, shard, times, label, f1..f18."""
    return read_named(spark, data_dir, COLLISIONS, columns)


def scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions with ``score`` (class-1 probability) and ``raw_score`` (class-1 raw value)."""
    df = read_named(spark, data_dir, SCORED_EVENTS)
    return df.select(
        "eval_id",
        "model",
        "event_id",
        "label",
        "prediction",
        F.col("probability")[1].alias("score"),
        F.col("raw_prediction")[1].alias("raw_score"),
    )


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, RAW_LINES)


def results_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, RESULTS_LOG)


def model_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, MODEL_PRESETS)
