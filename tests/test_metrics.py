"""Metric operators against a hand-computed fixture and a brute-force reference."""

from __future__ import annotations

import itertools
import random

import pytest

from labelwise.operators import curves, metrics

# Ten scored rows made up for the test; prediction = score > 0.5: TP 3, FP 2, FN 1, TN 4.
HAND = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (0, 0.55), (0, 0.4), (1, 0.3), (0, 0.2), (0, 0.2), (0, 0.1)]


def _frame(spark, rows, groups=1):
    data = []
    for g in range(groups):
        for i, (y, s) in enumerate(rows):
            data.append((g, i, float(y), float(s), 1.0 if s > 0.5 else 0.0))
    return spark.createDataFrame(data, "g long, k long, label double, score double, prediction double")


def test_threshold_metrics_hand_fixture(spark):
    r = metrics.evaluate_thresholds(_frame(spark, HAND), ["g"]).first()
    assert r["accuracy"] == pytest.approx(0.7)
    assert r["weighted_f1"] == pytest.approx(0.703030, abs=1e-6)
    assert r["weighted_precision"] == pytest.approx(0.72)
    assert r["weighted_recall"] == pytest.approx(0.7)
    assert r["binary_f1"] == pytest.approx(2 / 3)


@pytest.mark.parametrize("rows_per_bucket", [1, 2, 3, 1_000_000])
def test_ranking_metrics_hand_fixture_any_bucketing(spark, rows_per_bucket):
    r = metrics.evaluate_ranking(_frame(spark, HAND), ["g"], "score", rows_per_bucket=rows_per_bucket).first()
    assert r["roc_auc"] == pytest.approx(0.8125)
    assert r["pr_auc"] == pytest.approx(0.769345, abs=1e-6)
    assert r["average_precision"] == pytest.approx(0.747024, abs=1e-6)


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_exact_auc_matches_pairwise_count_with_many_ties_and_buckets(spark):
    rng = random.Random(7)
    groups = {g: [(rng.random() < 0.4, round(rng.random(), 1 if g % 2 else 3)) for _ in range(200 + 50 * g)] for g in range(5)}
    data = [(g, float(y), s, 0.0) for g, rows in groups.items() for y, s in rows]
    df = spark.createDataFrame(data, "g long, label double, score double, prediction double")
    got = {r["g"]: r["roc_auc"] for r in metrics.evaluate_ranking(df, ["g"], "score", rows_per_bucket=7).collect()}
    for g, rows in groups.items():
        assert got[g] == pytest.approx(_brute_auc(rows), abs=1e-12)


def test_single_class_and_all_tied(spark):
    one_class = spark.createDataFrame([(1, 1.0, 0.3), (1, 1.0, 0.7)], "g long, label double, score double")
    r = metrics.evaluate_ranking(one_class, ["g"], "score").first()
    assert r["roc_auc"] is None and r["pr_auc"] == pytest.approx(1.0)
    tied = spark.createDataFrame([(1, 1.0, 0.5), (1, 0.0, 0.5), (1, 0.0, 0.5)], "g long, label double, score double")
    r = metrics.evaluate_ranking(tied, ["g"], "score").first()
    assert r["roc_auc"] == pytest.approx(0.5)
    empty = spark.createDataFrame([], "g long, label double, score double")
    assert metrics.evaluate_ranking(empty, ["g"], "score").count() == 0


def test_lift_includes_rows_tied_at_the_cut(spark):
    cum = metrics.cumulative(_frame(spark, HAND), ["g"], "score")
    lift = {r["d"]: r for r in curves.lift_table(cum, ["g"]).collect()}
    assert sorted(lift) == list(range(1, 11))
    # Top 20% is 2 rows, but the cut score 0.8 is shared by a third row.
    assert lift[2]["n_taken"] == 3 and lift[2]["positives_taken"] == 2
    assert lift[10]["gain"] == pytest.approx(1.0) and lift[10]["lift"] == pytest.approx(1.0)


def test_ks_statistic_and_threshold(spark):
    cum = metrics.cumulative(_frame(spark, HAND), ["g"], "score")
    r = curves.ks_statistic(cum, ["g"]).first()
    # At 0.6: tpr 3/4, fpr 1/6.
    assert r["ks"] == pytest.approx(0.75 - 1 / 6)
    assert r["threshold_at_max"] == pytest.approx(0.6)


def test_approx_auc_close_to_exact(spark):
    rng = random.Random(3)
    data = [(0, 1.0 if rng.random() < 0.3 + 0.4 * x else 0.0, x) for x in (rng.random() for _ in range(5000))]
    df = spark.createDataFrame(data, "g long, label double, score double")
    exact = metrics.evaluate_ranking(df, ["g"], "score").first()["roc_auc"]
    approx = curves.approx_roc_auc(df, ["g"], "score").first()["roc_auc_approx"]
    assert abs(exact - approx) < 0.005


def test_bootstrap_interval_brackets_point_estimate(spark):
    rng = random.Random(5)
    data = [(0, i, 1.0 if rng.random() < x else 0.0, x) for i, x in enumerate(rng.random() for _ in range(400))]
    df = spark.createDataFrame(data, "g long, k long, label double, score double")
    r = metrics.bootstrap_roc_auc(df, ["g"], "k", "score", replicates=40).first()
    assert r["replicates"] == 40
    assert r["lower"] <= r["roc_auc"] <= r["upper"]
    assert 0.0 < r["std_error"] < 0.1


def test_single_metric_functions_agree(spark):
    df = _frame(spark, HAND)
    assert metrics.accuracy(df).first()[0] == pytest.approx(0.7)
    assert metrics.weighted_recall(df).first()[0] == pytest.approx(0.7)
    assert metrics.binary_f1(df).first()[0] == pytest.approx(2 / 3)
    assert metrics.roc_auc(df).first()[0] == pytest.approx(0.8125)
    assert metrics.average_precision(df).first()[0] == pytest.approx(0.747024, abs=1e-6)


@pytest.mark.parametrize("rows", [400, 50_000])
def test_bootstrap_error_is_near_the_closed_form(spark, rows):
    """For uniform scores of positives and negatives alike, the area's variance is (P + N + 1) / (12 P N)."""
    rng = random.Random(rows)
    data = [(i % 4, i, float(i // 4 % 2), rng.random()) for i in range(4 * rows)]
    df = spark.createDataFrame(data, "g long, k long, label double, score double")
    errors = [r["std_error"] for r in metrics.bootstrap_roc_auc(df, ["g"], "k", "score").collect()]
    assert len(errors) == 4
    assert sum(errors) / 4 == pytest.approx(((rows + 1) / (3 * rows**2)) ** 0.5, rel=0.12)


def test_bootstrap_of_one_class_has_no_figures(spark):
    df = spark.createDataFrame([(0, 1, 1.0, 0.5), (0, 2, 1.0, 0.7)], "g long, k long, label double, score double")
    assert metrics.bootstrap_roc_auc(df, ["g"], "k", "score").first() == (0, None, 0, None, None, None)


def test_metrics_agree_with_mllib_evaluators(spark):
    import os

    from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
    from pyspark.sql import functions as F

    from labelwise.jobs.tables import scored_events

    scored = scored_events(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).where(F.col("label").isNotNull()).cache()
    mine_thr = {r["eval_id"]: r for r in metrics.evaluate_thresholds(scored, ["eval_id"]).collect()}
    mine_rank = {r["eval_id"]: r for r in metrics.evaluate_ranking(scored, ["eval_id"], "score").collect()}
    for eval_id in sorted(mine_thr):
        one = scored.where(F.col("eval_id") == eval_id)
        if one.select("label").distinct().count() < 2:
            continue
        multi = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
        for name, col in [("accuracy", "accuracy"), ("f1", "weighted_f1"), ("weightedPrecision", "weighted_precision"), ("weightedRecall", "weighted_recall")]:
            assert mine_thr[eval_id][col] == pytest.approx(multi.setMetricName(name).evaluate(one), abs=1e-9), (eval_id, name)
        binary = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score", numBins=0)
        assert mine_rank[eval_id]["roc_auc"] == pytest.approx(binary.setMetricName("areaUnderROC").evaluate(one), abs=1e-9)
        assert mine_rank[eval_id]["pr_auc"] == pytest.approx(binary.setMetricName("areaUnderPR").evaluate(one), abs=1e-9)
    scored.unpersist()
