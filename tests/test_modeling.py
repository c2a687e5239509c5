"""Model jobs learn the labelled table; the baseline solves its stated objective."""

from __future__ import annotations

import numpy as np
import pytest

from labelwise.jobs import modeling
from labelwise.operators import metrics
from labelwise.operators.models import ModelSpec
from labelwise.plans import compare


def _quality(df):
    thr = metrics.evaluate_thresholds(df, []).first()
    rank = metrics.evaluate_ranking(df, [], "score").first()
    return thr["accuracy"], rank["roc_auc"]


@pytest.mark.parametrize(
    "job,min_auc",
    [
        (modeling.fit_logistic, 0.88),
        (modeling.fit_decision_tree, 0.80),
        (modeling.fit_random_forest, 0.86),
        (modeling.fit_gbt, 0.86),
    ],
    ids=["logistic", "tree", "forest", "boosted"],
)
def test_fitted_models_score_held_out_rows(spark, sf01, job, min_auc):
    scored = job(spark, sf01)
    assert scored.columns == ["event_id", "label", "score", "prediction"]
    acc, auc = _quality(scored)
    assert acc >= 0.78
    assert auc >= min_auc
    assert scored.where("score < 0 OR score > 1").count() == 0


def _newton(x, y, iters=50):
    """Exact minimiser of sum log(1 + exp(-t (b + w.x))) + |w|^2 / 2 by Newton's method."""
    xb = np.hstack([np.ones((x.shape[0], 1)), x])
    beta = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1])
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-xb @ beta))
        grad = xb.T @ (p - y) + reg @ beta
        hess = (xb * (p * (1 - p))[:, None]).T @ xb + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_baseline_coefficients_match_exact_minimiser(spark, sf01):
    from pyspark.sql import functions as F

    from labelwise.functions.columns import FEATURES, LABEL
    from labelwise.jobs.tables import collisions
    from labelwise.operators import sampling, scaling, validate

    got = {r["term"]: r["coefficient"] for r in modeling.fit_baseline_logistic(spark, sf01).collect()}
    usable = validate.usable_rows(collisions(spark, sf01, ["event_id", LABEL] + FEATURES))
    train = sampling.keyed_side(usable, "event_id", 0.2, "split").where(F.col("side") == "train")
    fitted = scaling.params(scaling.fit_zscore(train, FEATURES))
    rows = scaling.zscore(train, fitted, FEATURES).select(LABEL, "scaled").collect()
    x = np.array([r["scaled"] for r in rows])
    y = np.array([r[LABEL] for r in rows])
    beta = _newton(x, y)
    for term, b in zip(["intercept"] + FEATURES, beta):
        assert abs(got[term] - b) <= max(1e-4, 1e-3 * abs(b)), term


def test_compare_models_sample_logs_every_member(spark, sf01):
    rows = modeling.compare_models_sample(spark, sf01).collect()
    assert [r["model"] for r in rows] == ["logreg", "tree", "forest", "boosted"]
    assert len({r["run_time"] for r in rows}) == 1
    for r in rows:
        assert r["mode"] == "sample" and r["train_seconds"] > 0
        assert r["accuracy"] >= 0.78
        assert r["weightedRecall"] == pytest.approx(r["accuracy"])
        for m in ["accuracy", "f1", "weightedPrecision", "weightedRecall", "roc_auc", "pr_auc"]:
            assert 0.0 <= r[m] <= 1.0
        if r["model"] != "tree":
            assert r["roc_auc"] >= 0.85


def test_baseline_sample_meets_quality(spark, sf01):
    r = modeling.baseline_logistic_sample(spark, sf01).first()
    assert r["mode"] == "local_sample" and r["model"] == "logreg_local"
    assert r["accuracy"] >= 0.78 and r["roc_auc"] >= 0.88
    assert r["weightedRecall"] == pytest.approx(r["accuracy"])


def test_failing_member_is_skipped_and_logged_rows_survive(spark, sf01, tmp_path):
    from labelwise.functions.columns import FEATURES, LABEL
    from labelwise.jobs.tables import collisions
    from labelwise.operators import models, sampling, validate
    from labelwise.sources.results_log import read_results

    usable = validate.usable_rows(collisions(spark, sf01, ["event_id", LABEL] + FEATURES))
    train, test = sampling.split_by_side(models.with_vector(sampling.keyed_side(usable)))
    suite = [ModelSpec("broken", "no_such_family"), ModelSpec("tree", "decision_tree", max_depth=3)]
    log_path = str(tmp_path / "log")
    out = compare.compare_models(train, test, suite, "full", log_path, on_error="skip")
    assert [r["model"] for r in out.collect()] == ["tree"]
    assert read_results(spark, log_path).count() == 1
    with pytest.raises(ValueError):
        compare.compare_models(train, test, suite, "full", str(tmp_path / "other"), on_error="raise")
    assert read_results(spark, str(tmp_path / "other")) is None
    nothing = compare.compare_models(train, test, suite[:1], "full", str(tmp_path / "none"), on_error="skip")
    assert nothing.count() == 0 and read_results(spark, str(tmp_path / "none")) is None


def test_train_full_light_on_prepared_tables(spark, sf01, tmp_path):
    from labelwise.jobs.preparation import prepare_scaled_split
    from labelwise.sources.results_log import read_results

    prepared, log_path = str(tmp_path / "prepared"), str(tmp_path / "log")
    prepare_scaled_split(spark, sf01, prepared)
    modeling.baseline_logistic_sample(spark, sf01, log_path)
    rows = modeling.train_full_light(spark, sf01, prepared, log_path).collect()
    assert {r["model"] for r in read_results(spark, log_path).collect()} == {"logreg_local", "forest_light", "boosted_light"}
    assert sum("run_time" in x.read_text() for x in (tmp_path / "log").glob("*.csv")) == 1  # one header
    assert [r["model"] for r in rows] == ["forest_light", "boosted_light"]
    assert {r["mode"] for r in rows} == {"full"} and len({r["run_time"] for r in rows}) == 1
    for r in rows:
        assert r["accuracy"] >= 0.78 and r["roc_auc"] >= 0.85 and r["train_seconds"] > 0
