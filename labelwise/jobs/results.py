"""Jobs over the results log of model runs (read back as text) and the report export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.jobs.tables import RESULTS_LOG, collisions, results_log
from labelwise.operators import logs
from labelwise.plans import reports
from labelwise.sources.results_log import LOG_COLUMNS, append_results, read_results
from labelwise.sources.storage import output_path, path_exists
from labelwise.sources.tables import table_path


def clean_results_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data row of the log with metric text turned into numbers; header lines dropped."""
    return logs.clean_log(results_log(spark, data_dir))


def append_results_log(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Append the cleaned log to that at ``log_path`` (default: a new one) in two writes and read it back whole."""
    cleaned = logs.clean_log(results_log(spark, data_dir))
    early = F.coalesce(F.col("run_time") < F.lit("2026-02-01"), F.lit(False))
    path = log_path or output_path(spark, "results_log")
    append_results(cleaned.where(early), path)
    append_results(cleaned.where(~early), path)
    back = read_results(spark, path)
    if back is None:
        return cleaned.limit(0)
    return logs.clean_log(back)


def dedupe_results_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each repeated log row, then cleaned."""
    return logs.dedupe_log(results_log(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked within each mode by their best logged ROC area."""
    return logs.leaderboard(results_log(spark, data_dir)).select(
        "mode", "model", "n_rows", "best_roc_auc", "mean_accuracy", "last_run", "rank"
    )


def train_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-time statistics per mode and normalised model name."""
    return logs.train_time_summary(results_log(spark, data_dir)).select(
        "mode", "model", "n", "mean_seconds", "min_seconds", "max_seconds"
    )


def metric_changes_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each logged run of a model compares with the run before it."""
    return logs.metric_changes(results_log(spark, data_dir))


def export_reports(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Write the four dashboard CSV reports below the new folder ``report_path``; return each one's row count."""
    log_path = table_path(data_dir, RESULTS_LOG)
    text = results_log(spark, data_dir) if path_exists(spark, log_path) else None
    return reports.export_reports(spark, collisions(spark, data_dir), text, report_path or output_path(spark, "reports"))


_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_HEADER = " AND ".join(f"coalesce(CAST({c} AS VARCHAR) = '{c}', false)" for c in LOG_COLUMNS)
_NUMS = ", ".join(
    f"CASE WHEN regexp_full_match(trim({c}), {_DEC}) THEN CAST(trim({c}) AS DOUBLE) END AS {c}" for c in LOG_COLUMNS[3:]
)
CLEAN_RESULTS_LOG_SQL = f"SELECT run_time, mode, model, {_NUMS} FROM results_log WHERE NOT ({_HEADER})"
APPEND_RESULTS_LOG_SQL = CLEAN_RESULTS_LOG_SQL
DEDUPE_RESULTS_LOG_SQL = (
    f"SELECT run_time, mode, model, {_NUMS} FROM (SELECT DISTINCT {', '.join(LOG_COLUMNS)} FROM results_log) WHERE NOT ({_HEADER})"
)
_NORMAL = (
    "SELECT mode, lower(regexp_replace(model, '^\\s+|\\s+$', '', 'g')) AS model, "
    "TRY_CAST(replace(trim(run_time), ' ', 'T') AS TIMESTAMP) AS run_ts, train_seconds, accuracy, roc_auc FROM ("
    + DEDUPE_RESULTS_LOG_SQL
    + ")"
)
MODEL_LEADERBOARD_SQL = (
    "SELECT mode, model, n_rows, best_roc_auc, mean_accuracy, last_run, "
    "row_number() OVER (PARTITION BY mode ORDER BY best_roc_auc DESC NULLS LAST, model)::INT AS rank FROM ("
    "SELECT mode, model, count(*)::BIGINT AS n_rows, max(roc_auc) AS best_roc_auc, avg(accuracy) AS mean_accuracy, "
    "max(run_ts) AS last_run FROM (" + _NORMAL + ") GROUP BY mode, model)"
)
TRAIN_TIME_SUMMARY_SQL = (
    "SELECT mode, model, count(train_seconds)::BIGINT AS n, avg(train_seconds) AS mean_seconds, "
    "min(train_seconds) AS min_seconds, max(train_seconds) AS max_seconds FROM (" + _NORMAL + ") GROUP BY mode, model"
)
METRIC_CHANGES_BY_RUN_SQL = (
    "WITH runs AS (SELECT mode, lower(regexp_replace(model, '^\\s+|\\s+$', '', 'g')) AS model, "
    "TRY_CAST(replace(trim(run_time), ' ', 'T') AS TIMESTAMP) AS run_time, max(roc_auc) AS roc_auc FROM ("
    + CLEAN_RESULTS_LOG_SQL
    + ") WHERE roc_auc BETWEEN 0 AND 1 GROUP BY ALL) "
    "SELECT *, roc_auc - previous_roc_auc AS change FROM (SELECT *, "
    "lag(roc_auc) OVER (PARTITION BY mode, model ORDER BY run_time) AS previous_roc_auc FROM runs WHERE run_time IS NOT NULL)"
)
