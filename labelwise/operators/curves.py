"""Exact cumulative label counts by descending score, per group, at any scale.

ROC, precision-recall, KS and lift all need, for every distinct score s of a
group, the number of positives and negatives scoring at or above s.  A window
over a whole group would sort it in one task, and one evaluation may hold a
third of all rows.  Instead:

1. Aggregate rows to distinct (group, score) with positive and negative
   counts (map-side partial aggregation, so ties collapse early).
2. Pick bucket bounds per group from a deterministic hash sample of the
   distinct scores, about one bound per ``rows_per_bucket`` scores.  The
   sample depends only on the data, so a recomputed task sees the same
   bounds; the bounds table is small and joins by broadcast when Spark finds
   it small enough at run time, otherwise by a skew-aware shuffle join.
3. Place each distinct score in its bucket by binary search over the bounds,
   take running sums inside (group, bucket) partitions, and add the totals of
   all higher buckets from a window over the small bucket-totals table.

Every task therefore handles about ``rows_per_bucket`` distinct scores,
whatever the skew between groups, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelwise.functions.search import lower_bound

ROWS_PER_BUCKET = 1_000_000


def score_counts(
    df: DataFrame,
    keys: Sequence[str],
    score: Column | str,
    label: str = "label",
    weight: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Positive and negative counts (or weights) per (keys, score).

    Rows with a null label or score, and labels other than 0 and 1, do not
    count.  ``carry`` columns are kept per group as their minimum.
    """
    s = F.col(score) if isinstance(score, str) else score
    w = F.lit(1) if weight is None else weight
    rows = df.where(F.col(label).isin(0.0, 1.0)).select(*keys, *carry, s.alias("score"), F.col(label).alias("_y"), w.alias("_w"))
    rows = rows.where(F.col("score").isNotNull())
    return rows.groupBy(*keys, "score").agg(
        F.sum(F.when(F.col("_y") == 1.0, F.col("_w")).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("_y") == 0.0, F.col("_w")).otherwise(0)).alias("neg"),
        *[F.min(c).alias(c) for c in carry],
    ).where((F.col("pos") + F.col("neg")) > 0)


def cumulative_counts(
    counts: DataFrame, keys: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET, carry: Sequence[str] = ()
) -> DataFrame:
    """Add cum_pos, cum_neg (at or above each score) and group totals P, N.

    ``counts`` has columns keys, score, pos, neg and the ``carry`` columns.
    """
    keys = list(keys)
    if not keys:
        counts = counts.withColumn("_g", F.lit(0))
        keys = ["_g"]
    sampled = F.when(
        F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.col("score")), F.lit(rows_per_bucket)) == 0, F.col("score")
    )
    groups = counts.groupBy(*keys).agg(
        F.array_sort(F.collect_list(sampled)).alias("_bounds"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        *[F.min(c).alias(c) for c in carry],
    )
    bucketed = (
        counts.drop(*carry)
        .join(groups, keys)
        .withColumn("_bucket", lower_bound("_bounds", "score"))
        .drop("_bounds")
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    running = bucketed.select(
        "*", F.sum("pos").over(within).alias("_run_pos"), F.sum("neg").over(within).alias("_run_neg")
    )
    totals = bucketed.groupBy(*keys, "_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    higher = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_bp").over(higher), F.lit(0)).alias("_off_pos"),
        F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_off_neg"),
    )
    out = running.join(offsets, keys + ["_bucket"]).select(
        *keys,
        *carry,
        "score",
        "pos",
        "neg",
        (F.col("_off_pos") + F.col("_run_pos")).alias("cum_pos"),
        (F.col("_off_neg") + F.col("_run_neg")).alias("cum_neg"),
        "P",
        "N",
    )
    return out.drop("_g") if keys == ["_g"] else out


def ranking_metrics(cum: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Exact ROC area, trapezoid PR area and average precision per group.

    Each distinct score contributes one term, computed from its own row:
    the ROC trapezoid between consecutive thresholds is neg * (cum_pos -
    pos / 2); the PR curve starts at (0, precision of the first threshold).
    """
    prev_tp = F.col("cum_pos") - F.col("pos")
    prev_fp = F.col("cum_neg") - F.col("neg")
    q = F.try_divide(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))
    q_prev = F.when(prev_tp + prev_fp > 0, F.try_divide(prev_tp, prev_tp + prev_fp)).otherwise(q)
    keys = list(keys)
    grouped = cum.groupBy(*keys) if keys else cum.groupBy()
    agg = grouped.agg(
        *[F.min(c).alias(c) for c in carry],
        F.max("P").alias("positives"),
        F.max("N").alias("negatives"),
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_roc"),
        F.sum(F.col("pos") * (q + q_prev) / 2.0).alias("_pr"),
        F.sum(F.col("pos") * q).alias("_ap"),
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    has_pos = F.col("positives") > 0
    return agg.select(
        *keys,
        *carry,
        "positives",
        "negatives",
        F.when(both, F.col("_roc") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"),
        F.when(has_pos, F.col("_pr") / F.col("positives")).alias("pr_auc"),
        F.when(has_pos, F.col("_ap") / F.col("positives")).alias("average_precision"),
    )


def ks_statistic(cum: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Largest tpr - fpr over thresholds and the highest threshold reaching it."""
    gap = F.col("cum_pos") / F.col("P") - F.col("cum_neg") / F.col("N")
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("cum_pos", "cum_neg", "P", "N")}
    exact = whole["cum_pos"] * whole["N"] - whole["cum_neg"] * whole["P"]  # the gap times P * N, without rounding
    both = (F.col("P") > 0) & (F.col("N") > 0)
    best = cum.where(both).groupBy(*keys).agg(
        *[F.min(c).alias(c) for c in carry], F.max(F.struct(exact.alias("exact"), F.col("score").alias("t"), gap.alias("ks"))).alias("_best")
    )
    return best.select(*keys, *carry, F.col("_best.ks").alias("ks"), F.col("_best.t").alias("threshold_at_max"))


def roc_points(cum: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    return cum.select(
        *keys,
        *carry,
        F.col("score").alias("threshold"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr"),
        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"),
    )


def pr_points(cum: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    return cum.select(
        *keys,
        *carry,
        F.col("score").alias("threshold"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("recall"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
    )


def lift_table(cum: DataFrame, keys: Sequence[str], carry: Sequence[str] = (), parts: int = 10) -> DataFrame:
    """Cumulative gains and lift when the top d/parts of rows are taken, ties at the cut included.

    Each distinct score emits only the cut points d it reaches first, so the
    output has ``parts`` rows per group without a join or a group sort.
    """
    total = F.col("P") + F.col("N")
    cum_n = F.col("cum_pos") + F.col("cum_neg")
    prev_n = cum_n - F.col("pos") - F.col("neg")

    def cut(d: Column) -> Column:
        return F.floor((d * total + F.lit(parts - 1)) / F.lit(parts))

    served = F.filter(F.sequence(F.lit(1), F.lit(parts)), lambda d: (prev_n < cut(d)) & (cut(d) <= cum_n))
    rows = cum.select(*keys, *carry, "cum_pos", "P", "N", cum_n.alias("n_taken"), F.explode(served).alias("d"))
    has_pos = F.col("P") > 0
    return rows.select(
        *keys,
        *carry,
        F.col("d").cast("int").alias("d"),
        F.col("n_taken").cast("bigint").alias("n_taken"),
        F.col("cum_pos").cast("bigint").alias("positives_taken"),
        F.when(has_pos, F.col("cum_pos") / F.col("P")).alias("gain"),
        F.when(has_pos, (F.col("cum_pos") / F.col("n_taken")) / (F.col("P") / (F.col("P") + F.col("N")))).alias("lift"),
    )


def approx_roc_auc(
    df: DataFrame,
    keys: Sequence[str],
    score: Column | str,
    label: str = "label",
    points: int = 1000,
    carry: Sequence[str] = (),
) -> DataFrame:
    """ROC area from a curve reduced to about ``points`` thresholds per group.

    Quantile bounds of the scores (one approximate-percentile aggregation)
    define the thresholds; rows are counted per bucket and the trapezoid is
    taken over at most ``points`` bucket rows per group.  No distinct scores
    are shuffled, which makes it cheap on very large test sets.
    """
    s = F.col(score) if isinstance(score, str) else score
    rows = df.where(F.col(label).isin(0.0, 1.0)).select(*keys, *carry, s.alias("score"), F.col(label).alias("_y"))
    probs = [i / points for i in range(1, points)]
    groups = rows.groupBy(*keys).agg(
        F.array_distinct(F.percentile_approx("score", probs, 10 * points)).alias("_bounds"),
        *[F.min(c).alias(c) for c in carry],
    )
    bucketed = rows.drop(*carry).join(groups, list(keys)).withColumn("_bucket", lower_bound("_bounds", "score"))
    per_bucket = bucketed.groupBy(*keys, "_bucket").agg(
        F.count_if(F.col("_y") == 1.0).alias("pos"),
        F.count_if(F.col("_y") == 0.0).alias("neg"),
        *[F.min(c).alias(c) for c in carry],
    )
    desc = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(*keys)
    cum = per_bucket.select(
        "*",
        F.sum("pos").over(desc).alias("cum_pos"),
        F.sum("neg").over(desc).alias("cum_neg"),
        F.sum("pos").over(everything).alias("P"),
        F.sum("neg").over(everything).alias("N"),
    )
    agg = cum.groupBy(*keys).agg(
        *[F.min(c).alias(c) for c in carry],
        F.max("P").alias("P"),
        F.max("N").alias("N"),
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_roc"),
    )
    both = (F.col("P") > 0) & (F.col("N") > 0)
    return agg.select(*keys, *carry, F.when(both, F.col("_roc") / (F.col("P") * F.col("N"))).alias("roc_auc_approx"))
