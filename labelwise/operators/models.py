"""Classifier fitting and scoring with Spark MLlib.

Models train on a DataFrame with ``label`` and a ``features`` vector and are
scored with ``score``, which adds the class-1 probability as ``score``, the
class-1 raw value (margin, vote sum or leaf count) as ``raw_score`` and
``prediction`` = 1.0 when ``score`` > 0.5.  Tree estimators always get an
explicit seed so results do not depend on the Python hash seed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelwise.functions.columns import FEATURES, LABEL

SEED = 42
#: A pass of a fit over a small table is dealt over up to ``SMALL_TASKS`` tasks of ``SMALL_ROWS``; a large one takes
#: tasks of ``LARGE_ROWS``, which fit into an executor's memory.
SMALL_TASKS, SMALL_ROWS, LARGE_ROWS = 8, 10_000, 500_000


@dataclass
class ModelSpec:
    """One member of a model suite: the name written to the log, a family and its parameters."""

    name: str
    family: str
    max_iter: int | None = None
    reg_param: float | None = None
    max_depth: int | None = None
    num_trees: int | None = None
    feature_subset: str | None = None
    extra: dict = field(default_factory=dict)


def estimator(spec: ModelSpec, seed: int = SEED, n_train: int | None = None):
    """The MLlib estimator for a suite member."""
    fam = spec.family
    if fam == "logistic":
        return LogisticRegression(maxIter=spec.max_iter or 100, regParam=spec.reg_param or 0.0, **spec.extra)
    if fam == "decision_tree":
        return DecisionTreeClassifier(maxDepth=spec.max_depth or 5, maxBins=32, impurity="gini", seed=seed, **spec.extra)
    if fam == "random_forest":
        subset = spec.feature_subset or "auto"
        return RandomForestClassifier(
            numTrees=spec.num_trees or 20,
            maxDepth=spec.max_depth or 5,
            featureSubsetStrategy="sqrt" if subset == "auto" else subset,
            impurity="gini",
            seed=seed,
            **spec.extra,
        )
    if fam == "boosted_trees":
        return GBTClassifier(
            maxIter=spec.max_iter or 20,
            maxDepth=spec.max_depth or 5,
            stepSize=0.1,
            lossType="logistic",
            featureSubsetStrategy="all",
            seed=seed,
            **spec.extra,
        )
    if fam == "logistic_unit_c":
        if not n_train:
            raise ValueError("the unit-C logistic model needs the training row count")
        return baseline_logistic(n_train, c=1.0, max_iter=spec.max_iter or 200)
    raise ValueError(f"unknown model family {fam!r}")


def baseline_logistic(n_train: int, c: float = 1.0, max_iter: int = 200, tol: float = 1e-10) -> LogisticRegression:
    """L2 logistic regression minimising sum(log-loss) + |w|^2 / (2C), intercept unpenalised.

    MLlib minimises mean(log-loss) + regParam / 2 * |w|^2, so regParam =
    1 / (C * n_train) gives the same minimiser; features are used as given.
    """
    return LogisticRegression(
        maxIter=max_iter, regParam=1.0 / (c * n_train), elasticNetParam=0.0, standardization=False, tol=tol, fitIntercept=True
    )


def with_vector(df: DataFrame, features: Sequence[str] | str = FEATURES, output: str = "features") -> DataFrame:
    """Add an MLlib vector column from feature columns or from an array column."""
    if isinstance(features, str):
        return df.withColumn(output, array_to_vector(F.col(features)))
    return df.withColumn(output, array_to_vector(F.array(*[F.col(f).cast("double") for f in features])))


def fit_partitions(rows: int) -> int:
    """How many tasks a fit over so many rows is dealt over; the cluster's size plays no part, so results are repeatable."""
    return max(1, min(SMALL_TASKS, math.ceil(rows / SMALL_ROWS)), math.ceil(rows / LARGE_ROWS))


def spread(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Deal ``df``, of so many ``rows`` (counted if not given), evenly over as many tasks as its size asks for.

    Iterative fits scan their input many times; an input that arrives in a
    few partitions (an ordered head sample, one small file) would otherwise
    keep every pass in a few tasks.
    """
    return df.repartition(fit_partitions(df.count() if rows is None else rows))


def fit(spec: ModelSpec, train: DataFrame, seed: int = SEED, n_train: int | None = None):
    return estimator(spec, seed, n_train).setLabelCol(LABEL).setFeaturesCol("features").fit(train)


def fit_logistic(train: DataFrame, max_iter: int = 30, reg_param: float = 0.01):
    """L2 logistic regression with intercept, internal standardisation, threshold 0.5."""
    return fit(ModelSpec("logistic", "logistic", max_iter=max_iter, reg_param=reg_param), train)


def fit_decision_tree(train: DataFrame, max_depth: int = 6, seed: int = SEED):
    """One Gini classification tree with 32 bins per feature."""
    return fit(ModelSpec("tree", "decision_tree", max_depth=max_depth), train, seed)


def fit_random_forest(train: DataFrame, num_trees: int = 30, max_depth: int = 8, feature_subset: str = "auto", seed: int = SEED):
    """Bootstrapped Gini forest; 'auto' tries sqrt(features) per split."""
    spec = ModelSpec("forest", "random_forest", num_trees=num_trees, max_depth=max_depth, feature_subset=feature_subset)
    return fit(spec, train, seed)


def fit_gbt(train: DataFrame, max_iter: int = 20, max_depth: int = 5, seed: int = SEED):
    """Gradient-boosted trees with logistic loss, step 0.1, all features per split."""
    return fit(ModelSpec("boosted", "boosted_trees", max_iter=max_iter, max_depth=max_depth), train, seed)


def fit_baseline_logistic(train: DataFrame, c: float = 1.0, max_iter: int = 200):
    """Unit-C L2 logistic regression on already centred and scaled features."""
    return baseline_logistic(train.count(), c, max_iter).setLabelCol(LABEL).setFeaturesCol("features").fit(train)


def score(model, df: DataFrame) -> DataFrame:
    """Predictions with class-1 probability ``score``, class-1 raw value ``raw_score`` and ``prediction``."""
    out = model.transform(df)
    s = vector_to_array("probability")[1]
    return (
        out.withColumn("score", s)
        .withColumn("raw_score", vector_to_array("rawPrediction")[1])
        .withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))
    )


def score_margin(df: DataFrame, margin: Column) -> DataFrame:
    """Logistic scoring from a linear margin: score, prediction and [1 - score, score]."""
    s = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return (
        df.withColumn("margin", margin)
        .withColumn("score", s)
        .withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))
        .withColumn("probability", F.array(F.lit(1.0) - F.col("score"), F.col("score")))
    )


def coefficients(model, features: Sequence[str] = FEATURES) -> list[tuple[str, float]]:
    """('intercept', b) then (feature, w_j) of a fitted linear model."""
    return [("intercept", float(model.intercept))] + [(f, float(w)) for f, w in zip(features, model.coefficients.toArray())]
