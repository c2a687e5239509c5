"""Classification metrics of scored rows, per group (for example per evaluation).

Threshold metrics (accuracy, weighted precision/recall/F1, positive-class F1)
all come from one aggregation of confusion counts.  Ranking metrics (ROC and
PR areas, average precision, KS, lift, curves) come from the exact cumulative
counts of ``labelwise.operators.curves``.  For class c: n_c true rows, TP_c
rows with label = prediction = c, predicted_c rows predicted c; P_c =
TP_c / predicted_c, R_c = TP_c / n_c and F_c = 2 P_c R_c / (P_c + R_c), a zero
denominator giving 0; N = n_0 + n_1.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.operators import curves

THRESHOLDS_19 = [j / 20.0 for j in range(1, 20)]


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def confusion_counts(
    df: DataFrame, keys: Sequence[str], label: str = "label", prediction: str = "prediction", carry: Sequence[str] = ()
) -> DataFrame:
    """n, tp, fp, fn, tn and per-class totals per group; null labels are left out."""
    y, p = F.col(label), F.col(prediction)
    rows = df.where(y.isNotNull())
    grouped = rows.groupBy(*keys) if keys else rows.groupBy()
    return grouped.agg(
        *[F.min(c).alias(c) for c in carry],
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1.0) & (p == 1.0)).alias("tp"),
        F.count_if((y == 0.0) & (p == 1.0)).alias("fp"),
        F.count_if((y == 1.0) & (p == 0.0)).alias("fn"),
        F.count_if((y == 0.0) & (p == 0.0)).alias("tn"),
        F.count_if(y == 0.0).alias("n0"),
        F.count_if(y == 1.0).alias("n1"),
        F.count_if(p == 0.0).alias("pred0"),
        F.count_if(p == 1.0).alias("pred1"),
    )


def threshold_metrics(counts: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Accuracy, weighted F1/precision/recall and positive-class F1 from confusion counts."""
    n0, n1 = F.col("n0"), F.col("n1")
    total = n0 + n1
    p0, p1 = _ratio(F.col("tn"), F.col("pred0")), _ratio(F.col("tp"), F.col("pred1"))
    r0, r1 = _ratio(F.col("tn"), n0), _ratio(F.col("tp"), n1)

    def f(p: Column, r: Column) -> Column:
        return _ratio(2.0 * p * r, p + r)

    f0, f1 = f(p0, r0), f(p1, r1)
    return counts.select(
        *keys,
        *carry,
        "n",
        F.col("n1").alias("positives"),
        F.try_divide(F.col("tp") + F.col("tn"), total).alias("accuracy"),
        F.try_divide(n0 * f0 + n1 * f1, total).alias("weighted_f1"),
        F.try_divide(n0 * p0 + n1 * p1, total).alias("weighted_precision"),
        F.try_divide(n0 * r0 + n1 * r1, total).alias("weighted_recall"),
        f1.alias("binary_f1"),
    )


def evaluate_thresholds(
    df: DataFrame, keys: Sequence[str], label: str = "label", prediction: str = "prediction", carry: Sequence[str] = ()
) -> DataFrame:
    return threshold_metrics(confusion_counts(df, keys, label, prediction, carry), keys, carry)


def accuracy(pred: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return evaluate_thresholds(pred, keys).select(*keys, "accuracy")


def weighted_f1(pred: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return evaluate_thresholds(pred, keys).select(*keys, "weighted_f1")


def weighted_precision(pred: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return evaluate_thresholds(pred, keys).select(*keys, "weighted_precision")


def weighted_recall(pred: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return evaluate_thresholds(pred, keys).select(*keys, "weighted_recall")


def binary_f1(pred: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return evaluate_thresholds(pred, keys).select(*keys, "binary_f1")


def roc_auc(pred: DataFrame, keys: Sequence[str] = (), score_col: str = "score") -> DataFrame:
    return evaluate_ranking(pred, keys, score_col).select(*keys, "roc_auc")


def pr_auc(pred: DataFrame, keys: Sequence[str] = (), score_col: str = "score") -> DataFrame:
    return evaluate_ranking(pred, keys, score_col).select(*keys, "pr_auc")


def average_precision(pred: DataFrame, keys: Sequence[str] = (), score_col: str = "score") -> DataFrame:
    return evaluate_ranking(pred, keys, score_col).select(*keys, "average_precision")


def cumulative(
    df: DataFrame,
    keys: Sequence[str],
    score: Column | str,
    label: str = "label",
    carry: Sequence[str] = (),
    rows_per_bucket: int = curves.ROWS_PER_BUCKET,
) -> DataFrame:
    counts = curves.score_counts(df, keys, score, label, carry=carry)
    return curves.cumulative_counts(counts, keys, rows_per_bucket, carry=carry)


def evaluate_ranking(
    df: DataFrame,
    keys: Sequence[str],
    score: Column | str,
    label: str = "label",
    carry: Sequence[str] = (),
    rows_per_bucket: int = curves.ROWS_PER_BUCKET,
) -> DataFrame:
    """Exact ROC area, trapezoid PR area and average precision per group."""
    cum = cumulative(df, keys, score, label, carry, rows_per_bucket)
    return curves.ranking_metrics(cum, keys, carry)


def threshold_sweep(
    df: DataFrame,
    keys: Sequence[str],
    score: Column | str,
    label: str = "label",
    thresholds: Sequence[float] = THRESHOLDS_19,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Confusion counts and accuracy at fixed cut-offs (positive when score >= t).

    One aggregation with two counters per cut-off, then one row per cut-off.
    """
    s = F.col(score) if isinstance(score, str) else score
    y = F.col(label)
    rows = df.where(y.isNotNull())
    aggs = [F.min(c).alias(c) for c in carry] + [
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(y == 1.0).alias("_pos"),
        F.count_if(y == 0.0).alias("_neg"),
    ]
    for j, t in enumerate(thresholds):
        aggs += [
            F.count_if((y == 1.0) & (s >= F.lit(t))).alias(f"_tp{j}"),
            F.count_if((y == 0.0) & (s >= F.lit(t))).alias(f"_fp{j}"),
        ]
    wide = rows.groupBy(*keys).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("t"),
                F.col(f"_tp{j}").alias("tp"),
                F.col(f"_fp{j}").alias("fp"),
                (F.col("_pos") - F.col(f"_tp{j}")).alias("fn"),
                (F.col("_neg") - F.col(f"_fp{j}")).alias("tn"),
            )
            for j, t in enumerate(thresholds)
        ]
    )
    out = wide.select(*keys, *carry, "_rows", F.explode(entries).alias("_e")).select(*keys, *carry, "_rows", "_e.*")
    return out.select(
        *keys, *carry, "t", "tp", "fp", "fn", "tn", ((F.col("tp") + F.col("tn")) / F.col("_rows")).alias("accuracy")
    )


def calibration_bins(
    df: DataFrame, keys: Sequence[str], score: Column | str, label: str = "label", bins: int = 10, carry: Sequence[str] = ()
) -> DataFrame:
    """Mean score and observed positive rate per equal-width probability bin."""
    s = F.col(score) if isinstance(score, str) else score
    rows = df.where(F.col(label).isNotNull()).select(*keys, *carry, s.alias("_s"), F.col(label).alias("_y"))
    b = F.least(F.floor(F.col("_s") * bins).cast("int"), F.lit(bins - 1))
    return (
        rows.withColumn("bin", b)
        .groupBy(*keys, "bin")
        .agg(
            *[F.min(c).alias(c) for c in carry],
            F.count(F.lit(1)).alias("n"),
            F.avg("_s").alias("mean_score"),
            F.avg((F.col("_y") == 1.0).cast("double")).alias("positive_rate"),
        )
        .select(*keys, *carry, "bin", "n", "mean_score", "positive_rate")
    )


def log_loss(
    df: DataFrame, keys: Sequence[str], score: Column | str, label: str = "label", eps: float = 1e-15, carry: Sequence[str] = ()
) -> DataFrame:
    """Mean negative log-likelihood with probabilities clipped to [eps, 1 - eps]."""
    s = F.col(score) if isinstance(score, str) else score
    p = F.least(F.greatest(s, F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label)
    term = -(y * F.log(p) + (1.0 - y) * F.log(1.0 - p))
    rows = df.where(y.isNotNull())
    return rows.groupBy(*keys).agg(*[F.min(c).alias(c) for c in carry], F.avg(term).alias("log_loss"))


def brier_score(df: DataFrame, keys: Sequence[str], score: Column | str, label: str = "label", carry: Sequence[str] = ()) -> DataFrame:
    s = F.col(score) if isinstance(score, str) else score
    y = F.col(label)
    rows = df.where(y.isNotNull())
    return rows.groupBy(*keys).agg(*[F.min(c).alias(c) for c in carry], F.avg((s - y) * (s - y)).alias("brier"))


#: Rows are resampled in this many groups, and scores are ranked in this many buckets.
RESAMPLED_GROUPS = 1_000
RANK_BUCKETS = 1_000


def bootstrap_roc_auc(
    df: DataFrame,
    keys: Sequence[str],
    key: str,
    score: Column | str,
    label: str = "label",
    replicates: int = 200,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Poisson-bootstrap confidence interval of the ROC area per group.

    Rows are dealt to 1,000 groups by a hash of the row key ``key``, and in each
    replicate a group gets one Poisson(1) weight.  Counts by rank bucket and
    group are all that the replicates need, so rows are never copied and what
    one evaluation takes to a task is bounded whatever its size.  The area itself
    is exact; within a replicate, rows of one rank bucket count as tied.  An
    evaluation of one class has null figures and no replicates.
    """
    s = F.col(score) if isinstance(score, str) else score
    group = F.pmod(F.xxhash64(key), F.lit(RESAMPLED_GROUPS)).cast("int")
    base = df.where(F.col(label).isin(0.0, 1.0)).select(*keys, s.alias("score"), label, group.alias("_group"))
    ranked = curves.cumulative_counts(curves.score_counts(base, keys, "score", label), keys)
    point = curves.ranking_metrics(ranked, keys).select(*keys, "roc_auc")
    above = F.col("cum_pos") + F.col("cum_neg") - F.col("pos") - F.col("neg")
    bucket = F.floor(above * RANK_BUCKETS / (F.col("P") + F.col("N"))).cast("int")
    cells = (
        curves.score_counts(base, [*keys, "_group"], "score", label)
        .join(ranked.select(*keys, "score", bucket.alias("_bucket")), [*keys, "score"])
        .groupBy(*keys, "_bucket", "_group")
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    )
    tails = [(1.0 - level) / 2.0, (1.0 + level) / 2.0]

    def resample(cells: pd.DataFrame) -> pd.DataFrame:
        weights = np.random.default_rng(seed).poisson(1.0, (RESAMPLED_GROUPS, replicates))
        counts = np.zeros((2, RANK_BUCKETS, RESAMPLED_GROUPS))
        counts[:, cells["_bucket"], cells["_group"]] = cells[["pos", "neg"]].to_numpy().T
        pos, neg = counts @ weights
        pairs = pos.sum(0) * neg.sum(0)
        areas = (neg * (pos.cumsum(0) - pos / 2)).sum(0)[pairs > 0] / pairs[pairs > 0]
        lower, upper = np.quantile(areas, tails) if len(areas) else (None, None)
        error = areas.std(ddof=1) if len(areas) > 1 else None
        return cells[list(keys)].head(1).assign(replicates=len(areas), lower=lower, upper=upper, std_error=error)

    schema = T.StructType([cells.schema[k] for k in keys])
    schema = schema.add("replicates", "long").add("lower", "double").add("upper", "double").add("std_error", "double")
    spread = cells.groupBy(*keys).applyInPandas(resample, schema)
    return point.join(spread, list(keys))
