"""The whole study in one run, from raw text to reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.functions.columns import FEATURES
from labelwise.plans import compare, ingest, prepare, reports
from labelwise.sources.results_log import read_results
from labelwise.sources.tables import read_table


def run_study(spark: SparkSession, lines: DataFrame, presets: DataFrame, root: str, log_path: str, preset: str = "standard") -> DataFrame:
    """Ingest, prepare, fit and evaluate a suite, log its metrics and write the reports.

    ``typed``, ``sample``, ``prepared`` and ``reports`` below ``root`` get new
    versions, and each step reads what the one before it wrote.  Lines have no
    event id, so their shard and number decide between train and test.  Returns
    the logged rows with ``n_train`` and ``n_test``.
    """
    ingest.ingest_lines(lines, f"{root}/typed", f"{root}/sample", replace=True)
    typed = read_table(spark, f"{root}/typed")
    keyed = typed.withColumn("line_key", F.concat_ws(":", "shard", "line_no"))
    prepare.prepare(keyed, f"{root}/prepared", FEATURES, key="line_key", fit_fraction=1.0, replace=True)
    rows = read_table(spark, f"{root}/prepared")
    sizes = {x["side"]: x["count"] for x in rows.groupBy("side").count().collect()}
    train, test = (
        rows.where(F.col("side") == side).select("label", F.col("scaled_features").alias("features")) for side in ("train", "test")
    )
    train, test = (compare.models.with_vector(x, "features") for x in (train, test))
    suite = compare.suite_from_presets(presets, preset)
    logged = compare.compare_models(train, test, suite, "full", log_path)
    reports.export_reports(spark, typed, read_results(spark, log_path), f"{root}/reports", replace=True)
    return logged.withColumns({f"n_{x}": F.lit(sizes.get(x, 0)).cast("bigint") for x in ("train", "test")})
