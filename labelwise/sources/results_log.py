"""The append-only results log of model runs, kept as a CSV folder.

Each append adds new part files and never rewrites earlier ones.  The first
append creates the log and writes its header; later appends write data lines
only.  Reading therefore takes every line as data and drops the lines that
are the header, which also makes the reader robust to header lines left in
the middle of a log by other writers.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.sources.storage import path_exists

log = logging.getLogger(__name__)

TEXT_COLUMNS = ["run_time", "mode", "model"]
METRIC_COLUMNS = [
    "train_seconds",
    "accuracy",
    "f1",
    "weightedPrecision",
    "weightedRecall",
    "roc_auc",
    "pr_auc",
]
LOG_COLUMNS = TEXT_COLUMNS + METRIC_COLUMNS

TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOG_COLUMNS])

RUN_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def is_header_row(df: DataFrame) -> F.Column:
    """True for a row whose fields all equal the column names."""
    cond = F.lit(True)
    for c in LOG_COLUMNS:
        cond = cond & F.coalesce(F.col(c).cast("string") == F.lit(c), F.lit(False))
    return cond


def to_log_row(df: DataFrame) -> DataFrame:
    """Put rows in the log's column order with ISO text run times."""
    run_time = F.col("run_time")
    if isinstance(df.schema["run_time"].dataType, (T.TimestampType, T.TimestampNTZType)):
        run_time = F.date_format(run_time, RUN_TIME_FORMAT)
    return df.select(
        run_time.cast("string").alias("run_time"),
        F.col("mode").cast("string"),
        F.col("model").cast("string"),
        *[F.col(c).cast("double") for c in METRIC_COLUMNS],
    )


def append_results(df: DataFrame, path: str) -> bool:
    """Append metric rows to the log at ``path`` as one file; never deduplicates.

    Only the first file of a log has a header line.

    Writes nothing when there are no rows.  Returns whether anything was
    written.
    """
    rows = to_log_row(df)
    if rows.isEmpty():
        return False
    spark = df.sparkSession
    is_new = not path_exists(spark, path)
    (
        rows.coalesce(1).write.mode("append")
        .option("header", is_new)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return True


def read_results(spark: SparkSession, path: str) -> DataFrame | None:
    """Read every data line of a log as text, or None when the log is missing.

    A missing log is reported and skipped, not an error.
    """
    if not path_exists(spark, path):
        log.warning("results log %s is missing; skipped", path)
        return None
    raw = spark.read.schema(TEXT_SCHEMA).option("header", False).option("multiLine", True).option("mode", "PERMISSIVE").csv(path)
    return raw.filter(~is_header_row(raw))
