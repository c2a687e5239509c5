"""Fit, score, evaluate and time a suite of classifiers; log one metrics row per model.

Per member the clock runs from the start of the fit to the end of the
evaluation; loading the tables is not counted.  Predictions are persisted for the two metric aggregations (one
confusion table, one exact cumulative score table, run together as one job)
and released when the member is done; the training and test tables are persisted once for the
whole suite.  One run time, in whole seconds, is taken before the first
fit and shared by all rows of the run.  Rows are appended to the results log
only after the whole suite ran, so with ``on_error="raise"`` a failing member
leaves the log untouched; with ``on_error="skip"`` the failure is reported
and the other members still log.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.functions.columns import LABEL
from labelwise.operators import metrics, models
from labelwise.operators.models import ModelSpec
from labelwise.sources.results_log import append_results

log = logging.getLogger(__name__)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("run_time", T.TimestampType()),
        T.StructField("mode", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("train_seconds", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("weightedPrecision", T.DoubleType()),
        T.StructField("weightedRecall", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("pr_auc", T.DoubleType()),
    ]
)


def suite_from_presets(presets: DataFrame, preset: str) -> list[ModelSpec]:
    """Members of a named preset, in table order (a handful of configuration rows)."""
    rows = presets.withColumn("_order", F.monotonically_increasing_id()).where(F.col("preset") == preset).orderBy("_order")
    specs = []
    for r in rows.collect():
        specs.append(
            ModelSpec(
                name=r["member"],
                family=r["family"],
                max_iter=r["max_iter"],
                reg_param=r["reg_param"],
                max_depth=r["max_depth"],
                num_trees=r["num_trees"],
                feature_subset=r["feature_subset"],
            )
        )
    return specs


EVALUATION_COLUMNS = [
    "accuracy",
    "weighted_f1",
    "weighted_precision",
    "weighted_recall",
    "binary_f1",
    "roc_auc",
    "pr_auc",
    "average_precision",
]


def evaluate_predictions(pred: DataFrame, rank_by: str = "raw_score") -> dict:
    """Accuracy, weighted F1/precision/recall and ROC/PR areas of one prediction table.

    The confusion aggregation and the cumulative score aggregation are two
    one-row results; stacking them and taking each column's non-null value
    computes both in a single job.
    """
    thr = metrics.evaluate_thresholds(pred, []).select(*EVALUATION_COLUMNS[:5])
    rank = metrics.evaluate_ranking(pred, [], rank_by).select(*EVALUATION_COLUMNS[5:])
    row = thr.unionByName(rank, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in EVALUATION_COLUMNS]).first()
    return {c: row[c] for c in EVALUATION_COLUMNS}


def run_time_now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def compare_models(
    train: DataFrame,
    test: DataFrame,
    suite: Sequence[ModelSpec],
    mode: str,
    log_path: str | None = None,
    on_error: str = "raise",
    rank_by: str = "raw_score",
    seed: int = models.SEED,
) -> DataFrame:
    """One metrics row per suite member; ``train``/``test`` have ``label`` and a ``features`` vector."""
    spark = train.sparkSession
    run_time = run_time_now()
    train = models.spread(train.select(LABEL, "features")).persist(StorageLevel.MEMORY_AND_DISK)
    test = models.spread(test.select(LABEL, "features")).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        log.info("comparing on %d training and %d test rows", train.count(), test.count())  # also fills both caches
        for spec in suite:
            start = time.perf_counter()
            pred = None
            try:
                model = models.fit(spec, train, seed)
                pred = models.score(model, test).select(LABEL, "prediction", "score", "raw_score")
                pred = pred.persist(StorageLevel.MEMORY_AND_DISK)
                m = evaluate_predictions(pred, rank_by)
                elapsed = time.perf_counter() - start
                rows.append(
                    (
                        run_time,
                        mode,
                        spec.name,
                        elapsed,
                        m["accuracy"],
                        m["weighted_f1"],
                        m["weighted_precision"],
                        m["weighted_recall"],
                        m["roc_auc"],
                        m["pr_auc"],
                    )
                )
            except Exception as exc:
                elapsed = time.perf_counter() - start
                if on_error != "skip":
                    raise
                log.warning("model %s failed after %.1f s: %s", spec.name, elapsed, exc)
            finally:
                if pred is not None:
                    pred.unpersist()
    finally:
        train.unpersist()
        test.unpersist()
    result = spark.createDataFrame(rows, RESULT_SCHEMA)
    if log_path is not None and rows:
        append_results(result, log_path)
    return result


def baseline_logistic(
    train: DataFrame, test: DataFrame, log_path: str | None = None, c: float = 1.0, max_iter: int = 200, mode: str = "local_sample", name: str = "logreg_local"
) -> DataFrame:
    """The single-machine baseline's model at scale: unit-C L2 logistic regression on z-scored rows.

    ``train_seconds`` is the fit alone and ``run_time`` is taken after it, as
    the baseline logs; ``f1`` is the positive-class F1 and ``pr_auc`` the
    average precision, both ranking by probability.
    """
    spark = train.sparkSession
    train = models.spread(train.select(LABEL, "features")).persist(StorageLevel.MEMORY_AND_DISK)
    test = models.spread(test)
    try:
        n_train = train.count()
        start = time.perf_counter()
        model = models.baseline_logistic(n_train, c, max_iter).setLabelCol(LABEL).fit(train)
        elapsed = time.perf_counter() - start
        run_time = run_time_now()
        pred = models.score(model, test).select(LABEL, "prediction", "score", "raw_score").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            m = evaluate_predictions(pred, "score")
        finally:
            pred.unpersist()
    finally:
        train.unpersist()
    row = (
        run_time,
        mode,
        name,
        elapsed,
        m["accuracy"],
        m["binary_f1"],
        m["weighted_precision"],
        m["weighted_recall"],
        m["roc_auc"],
        m["average_precision"],
    )
    result = spark.createDataFrame([row], RESULT_SCHEMA)
    if log_path is not None:
        append_results(result, log_path)
    return result
