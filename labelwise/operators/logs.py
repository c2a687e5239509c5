"""Cleaning and summarising the results log of model runs.

The log arrives as text: header lines may appear as data, whole runs may be
appended twice, and metric fields may be empty, padded or unreadable.
Cleaning never fails a job: unreadable numbers become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelwise.functions.parsing import parse_decimal
from labelwise.sources.results_log import LOG_COLUMNS, METRIC_COLUMNS, TEXT_COLUMNS, is_header_row


def coerce_log(df: DataFrame) -> DataFrame:
    """Every row kept; metric text becomes doubles (decimal literals only), anything else null."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in TEXT_COLUMNS], *[parse_decimal(c).alias(c) for c in METRIC_COLUMNS])


def clean_log(df: DataFrame) -> DataFrame:
    """Drop header lines read as data; metric text becomes doubles (decimal literals only)."""
    return coerce_log(df.where(~is_header_row(df)))


def dedupe_log(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in all ten text fields, then clean."""
    return clean_log(df.select(*LOG_COLUMNS).distinct())


def normalised(df: DataFrame) -> DataFrame:
    """Model names trimmed and lower-cased; run times parsed (space or 'T' separator)."""
    model = F.lower(F.regexp_replace(F.col("model"), r"^\s+|\s+$", ""))
    run = F.expr("try_cast(trim(run_time) AS timestamp_ntz)")
    return df.withColumn("model", model).withColumn("run_ts", run)


def leaderboard(df: DataFrame) -> DataFrame:
    """Per (mode, model): runs, best ROC area, mean accuracy, last run and rank within the mode."""
    agg = normalised(dedupe_log(df)).groupBy("mode", "model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("roc_auc").alias("best_roc_auc"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.max("run_ts").alias("last_run"),
    )
    order = Window.partitionBy("mode").orderBy(F.col("best_roc_auc").desc_nulls_last(), F.col("model"))
    return agg.withColumn("rank", F.row_number().over(order).cast("int"))


def train_time_summary(df: DataFrame) -> DataFrame:
    """Per (mode, model): count, mean, min and max of logged training seconds."""
    return (
        normalised(dedupe_log(df))
        .groupBy("mode", "model")
        .agg(
            F.count("train_seconds").alias("n"),
            F.avg("train_seconds").alias("mean_seconds"),
            F.min("train_seconds").alias("min_seconds"),
            F.max("train_seconds").alias("max_seconds"),
        )
    )


def metric_changes(df: DataFrame) -> DataFrame:
    """Each run's ROC area next to that of the run before it, by mode and model.

    Rows of the same mode, model and time are one run, with the highest area
    among them.  Rows without a readable time or an area from 0 to 1 are left out.
    """
    rows = normalised(clean_log(df)).where("run_ts IS NOT NULL AND roc_auc BETWEEN 0 AND 1")
    runs = rows.groupBy("mode", "model", F.col("run_ts").alias("run_time")).agg(F.max("roc_auc").alias("roc_auc"))
    previous = F.lag("roc_auc").over(Window.partitionBy("mode", "model").orderBy("run_time"))
    runs = runs.withColumn("previous_roc_auc", previous)
    return runs.withColumn("change", F.col("roc_auc") - F.col("previous_roc_auc"))
