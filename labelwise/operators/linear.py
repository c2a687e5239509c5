"""Logistic models as plain numbers: fitted by MLlib, kept in a small table, applied as column arithmetic.

A model carries the centring and scaling of its features, so it can be saved,
loaded elsewhere and applied to raw features without fitting anything again.
Many models can score one table in a single pass, each its own rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.functions.columns import FEATURES, LABEL
from labelwise.operators import models, scaling
from labelwise.operators.models import ModelSpec
from labelwise.sources.tables import read_table, write_table

INTERCEPT = "intercept"


class LinearModel(NamedTuple):
    """log-odds = intercept + sum of weight * (feature - mean) / scale."""

    features: list[str]
    means: list[float]
    scales: list[float]
    weights: list[float]
    intercept: float


def fit_unit_c(train: DataFrame, features: Sequence[str] = FEATURES) -> LinearModel:
    """The baseline's weakly regularised logistic model, with centring and scaling of these training rows."""
    fitted = scaling.params(scaling.fit_zscore(train, features))
    rows = max((x["n"] for x in fitted.values()), default=0)
    scaled = models.with_vector(scaling.zscore(train, fitted, features), "scaled").select(LABEL, "features")
    scaled = models.spread(scaled, rows).cache()
    try:
        model = models.baseline_logistic(rows).setLabelCol(LABEL).fit(scaled)
    finally:
        scaled.unpersist()
    means, scales = ([float(fitted[f][x]) for f in features] for x in ("mean", "std"))
    weights = [float(w) for w in model.coefficients]
    return LinearModel(list(features), means, [s or 1.0 for s in scales], weights, float(model.intercept))


def fit_penalised(train: DataFrame, reg_param: float, features: Sequence[str] = FEATURES, max_iter: int = 100) -> LinearModel:
    """A logistic model on a ``features`` vector, with a penalty on the weights of features divided by their deviation."""
    spec = ModelSpec("logistic", "logistic", max_iter=max_iter, reg_param=reg_param, extra={"tol": 1e-8})
    model = models.fit(spec, train)
    weights, n = [float(w) for w in model.coefficients], len(features)
    return LinearModel(list(features), [0.0] * n, [1.0] * n, weights, float(model.intercept))


def save_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Write the model as a table of a row a term; it replaces the one that readers find at ``path``."""
    terms = [*zip(model.features, model.means, model.scales, model.weights), (INTERCEPT, None, None, model.intercept)]
    rows = [(i, *term) for i, term in enumerate(terms)]
    write_table(spark.createDataFrame(rows, "position int, term string, mean double, scale double, weight double"), path, 1, replace=True)


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """The model saved last at ``path``; fails when there is none."""
    *terms, last = sorted(read_table(spark, path).collect())
    features, means, scales, weights = ([x[name] for x in terms] for name in ("term", "mean", "scale", "weight"))
    return LinearModel(features, means, scales, weights, last["weight"])


def log_odds(model: LinearModel) -> Column:
    """The model's log-odds of label 1, from its feature columns."""
    terms = zip(model.features, model.means, model.scales, model.weights)
    return sum((((F.col(f) - mean) / scale) * weight for f, mean, scale, weight in terms), F.lit(model.intercept))


def score_by_key(df: DataFrame, key: str, fitted: Mapping[object, LinearModel], features: Sequence[str] = FEATURES) -> DataFrame:
    """Score each row with the model of its ``key``; rows without a model are left out.

    The models travel as a small table, a row each, whatever the number of rows.
    """
    rows = []
    for value, model in fitted.items():
        by_name = {f: w / s for f, w, s in zip(model.features, model.weights, model.scales)}
        offset = model.intercept - sum(by_name[f] * m for f, m in zip(model.features, model.means))
        rows.append((value, offset, [by_name.get(f, 0.0) for f in features]))
    kind = df.schema[key].dataType.simpleString()
    table = df.sparkSession.createDataFrame(rows, f"{key} {kind}, _offset double, _weights array<double>")
    products = F.zip_with(F.array(*features), "_weights", lambda x, w: x * w)
    joined = df.join(F.broadcast(table), key)
    scored = models.score_margin(joined, F.aggregate(products, F.col("_offset"), lambda total, x: total + x))
    return scored.drop("_offset", "_weights", "margin", "probability")
