"""Jobs that fit models to answer a question about the study, or to score new data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.functions.columns import FEATURES
from labelwise.jobs.tables import collisions, raw_lines
from labelwise.operators import linear, rawlines, validate
from labelwise.plans import experiments
from labelwise.sources.storage import output_path

#: Quantities that the detector measures, and those computed from them.
MEASURED, DERIVED = FEATURES[:8], FEATURES[8:]


def score_incoming_lines(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the baseline on all usable rows, save it at ``model_path``, and score raw lines with the saved copy."""
    path = model_path or output_path(spark, "model")
    linear.save_model(spark, linear.fit_unit_c(validate.usable_rows(collisions(spark, data_dir))), path)
    lines = rawlines.measured_lines(raw_lines(spark, data_dir))
    score = 1 / (1 + F.exp(-linear.log_odds(linear.load_model(spark, path))))
    scored = lines.select("shard", "line_no", score.alias("score"))
    return scored.withColumn("prediction", (F.col("score") > 0.5).cast("double"))


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The penalty that does best in five-fold cross-validation, and its area on held-out rows."""
    return experiments.tune_logistic(collisions(spark, data_dir))


def compare_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the derived features add to the measured ones."""
    groups = {"measured": MEASURED, "derived": DERIVED, "all": FEATURES}
    return experiments.compare_feature_groups(collisions(spark, data_dir), groups)


def retrain_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a model retrained every week does better than one trained once."""
    return experiments.retrain_weekly(collisions(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features the boosted trees rely on."""
    return experiments.feature_importance(collisions(spark, data_dir))
