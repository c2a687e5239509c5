"""Write the four dashboard reports: model metrics, data quality, overall and per-class summaries."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from labelwise.functions.columns import FEATURES, LABEL
from labelwise.operators import logs, profile
from labelwise.sources.reports import export_csv

log = logging.getLogger(__name__)


def export_reports(
    spark: SparkSession, labelled: DataFrame, results_text: DataFrame | None, out_root: str, features: Sequence[str] = FEATURES, replace: bool = False
) -> DataFrame:
    """Write each report as one CSV file; return (report, n_rows) per written report.

    With ``replace`` each becomes the newest version of the report there.

    The three reports over the labelled table come from one aggregation of it.

    ``results_text`` is the log as text (None when the log is missing, in
    which case the metrics report is reported and skipped).  The metrics
    report keeps every log row and only turns the metric text into numbers.
    """
    reports: list[tuple[str, DataFrame, list[str] | None]] = []
    if results_text is None:
        log.warning("results log missing; model_metrics report skipped")
    else:
        reports.append(("model_metrics", logs.coerce_log(results_text), None))
    distribution, overall, by_class = profile.class_profiles(labelled.select(LABEL, *features), LABEL, features)
    reports.append(("data_quality", distribution, [LABEL]))
    reports.append(("feature_summary_overall", overall, None))
    reports.append(("feature_summary_by_class", by_class, None))
    written = []
    for name, df, order in reports:
        path = export_csv(df, f"{out_root}/{name}", order, replace)
        n = spark.read.option("header", True).csv(path).count()
        written.append((name, n))
    return spark.createDataFrame(written, "report string, n_rows bigint")
