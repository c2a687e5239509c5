"""Model fitting and comparison jobs over the labelled table.

Usable rows have label 0 or 1 and 18 finite features (repeats included).
The keyed split sends rows with u('split') < 0.2 to test.  Suites come from
the ``model_presets`` table.  Every run appends its rows to the results log at
``log_path``; without one it starts a log below the session's checkpoint
folder.  Runs that share a path share one log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.functions.columns import FEATURES, LABEL
from labelwise.functions.hashing import SPLIT_SALT, STRAT_SALT
from labelwise.jobs.tables import collisions, model_presets
from labelwise.operators import models, sampling, scaling, validate
from labelwise.operators.models import ModelSpec
from labelwise.plans import compare
from labelwise.plans import prepare as prep
from labelwise.sources.storage import newest_version, output_path, scratch_path

HEAD_ROWS = 200_000


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    usable = validate.usable_rows(collisions(spark, data_dir, ["event_id", LABEL] + FEATURES))
    sided = models.with_vector(sampling.keyed_side(usable, "event_id", 0.2, SPLIT_SALT))
    return sampling.split_by_side(sided)


def _fit_and_score(spark: SparkSession, data_dir: str, spec: ModelSpec) -> DataFrame:
    train, test = _split(spark, data_dir)
    train = models.spread(train).cache()
    try:
        model = models.fit(spec, train)
    finally:
        train.unpersist()
    return models.score(model, test).select("event_id", LABEL, "score", "prediction")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (30 iterations, reg 0.01, internal standardisation) scored on test rows."""
    return _fit_and_score(spark, data_dir, ModelSpec("logreg", "logistic", max_iter=30, reg_param=0.01))


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-6 Gini tree (32 bins, seed 42) scored by leaf class shares."""
    return _fit_and_score(spark, data_dir, ModelSpec("tree", "decision_tree", max_depth=6))


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrapped forest of 30 depth-8 trees with sqrt feature subsets, scored on test rows."""
    return _fit_and_score(spark, data_dir, ModelSpec("forest", "random_forest", num_trees=30, max_depth=8, feature_subset="sqrt"))


def fit_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (20 rounds, depth 5, step 0.1, logistic loss) scored on test rows."""
    return _fit_and_score(spark, data_dir, ModelSpec("boosted", "boosted_trees", max_iter=20, max_depth=5))


def fit_baseline_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the unit-C L2 logistic regression on train-side z-scored features."""
    usable = validate.usable_rows(collisions(spark, data_dir, ["event_id", LABEL] + FEATURES))
    sided = sampling.keyed_side(usable, "event_id", 0.2, SPLIT_SALT)
    train = sided.where(F.col("side") == "train")
    fitted = scaling.params(scaling.fit_zscore(train, FEATURES))
    train = models.spread(models.with_vector(scaling.zscore(train, fitted, FEATURES), "scaled")).cache()
    try:
        model = models.baseline_logistic(train.count()).setLabelCol(LABEL).fit(train)
    finally:
        train.unpersist()
    return spark.createDataFrame(models.coefficients(model), "term string, coefficient double")


def _head_usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows of the head sample, written once so that later steps don't order the full table again."""
    head = sampling.head_sample(collisions(spark, data_dir, ["event_id", LABEL] + FEATURES), HEAD_ROWS, "event_id")
    path = scratch_path(spark, "head_sample")
    validate.usable_rows(head).write.parquet(path)
    return spark.read.parquet(path)


def compare_models_sample(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Standard suite on the unscaled head sample, split by key hash; logged with mode 'sample'."""
    sided = models.with_vector(sampling.keyed_side(_head_usable(spark, data_dir), "event_id", 0.2, SPLIT_SALT))
    train, test = sampling.split_by_side(sided)
    suite = compare.suite_from_presets(model_presets(spark, data_dir), "standard")
    return compare.compare_models(train, test, suite, "sample", log_path or output_path(spark, "results_log"))


def _prepared(spark: SparkSession, data_dir: str, path: str | None) -> tuple[DataFrame, DataFrame]:
    """Train and test tables written by the preparation step, with feature vectors; prepared here without a ``path``."""
    if path is None:
        path = scratch_path(spark, "prepared")
        prep.prepare(collisions(spark, data_dir), path, FEATURES, partitions=32)
    path = newest_version(spark, path)
    train = models.with_vector(spark.read.parquet(f"{path}/side=train"), "scaled_features")
    test = models.with_vector(spark.read.parquet(f"{path}/side=test"), "scaled_features")
    return train, test


def _full(
    spark: SparkSession, data_dir: str, preset: str, on_error: str, prepared_path: str | None, log_path: str | None
) -> DataFrame:
    train, test = _prepared(spark, data_dir, prepared_path)
    suite = compare.suite_from_presets(model_presets(spark, data_dir), preset)
    log_path = log_path or output_path(spark, "results_log")
    return compare.compare_models(train, test, suite, "full", log_path, on_error=on_error)


def compare_models_full(
    spark: SparkSession, data_dir: str, prepared_path: str | None = None, log_path: str | None = None
) -> DataFrame:
    """Standard suite on the prepared (scaled) full train and test tables; mode 'full'."""
    return _full(spark, data_dir, "standard", "raise", prepared_path, log_path)


def train_full_simple(
    spark: SparkSession, data_dir: str, prepared_path: str | None = None, log_path: str | None = None
) -> DataFrame:
    """Linear model (40 iterations) and depth-6 tree on the prepared full tables."""
    return _full(spark, data_dir, "full_simple", "raise", prepared_path, log_path)


def train_full_light(
    spark: SparkSession, data_dir: str, prepared_path: str | None = None, log_path: str | None = None
) -> DataFrame:
    """Lighter forest and boosted ensembles on the prepared full tables; a failing member is skipped."""
    return _full(spark, data_dir, "full_light", "skip", prepared_path, log_path)


def baseline_logistic_sample(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """The single-machine baseline at scale: stratified split of the head sample, z-scoring, unit-C logistic."""
    head = _head_usable(spark, data_dir)
    sides = sampling.stratified_split(head.select("event_id", LABEL), LABEL, "event_id", 0.2, STRAT_SALT)
    rows = head.dropDuplicates(["event_id"]).join(sides.select("event_id", "side"), "event_id")
    train = rows.where(F.col("side") == "train")
    fitted = scaling.params(scaling.fit_zscore(train, FEATURES))
    scaled = models.with_vector(scaling.zscore(rows, fitted, FEATURES), "scaled")
    train, test = sampling.split_by_side(scaled)
    return compare.baseline_logistic(train, test, log_path or output_path(spark, "results_log"))
