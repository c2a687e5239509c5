"""Jobs whose output is bounded rather than fixed, checked against exact DuckDB values."""

from __future__ import annotations

import math

import pytest

from labelwise.functions.columns import FEATURES
from labelwise.jobs import evaluation, preparation, profile


def test_quantiles_have_ranks_within_tolerance(spark, sf01, duck01):
    rows = profile.feature_quantiles_approx(spark, sf01).collect()
    assert len(rows) == 5 * len(FEATURES)
    for r in rows:
        f, p, v = r["feature"], r["p"], r["value"]
        n, below, at_or_below = duck01.execute(
            f"SELECT count(*), count(*) FILTER (WHERE {f} < ?), count(*) FILTER (WHERE {f} <= ?) FROM collisions WHERE isfinite({f})",
            [v, v],
        ).fetchone()
        tol = 0.001 * n + 1
        assert below + 1 <= p * n + tol and at_or_below >= p * n - tol, (f, p)


def test_distinct_counts_within_five_percent(spark, sf01, duck01):
    for r in profile.feature_distinct_approx(spark, sf01).collect():
        f = r["feature"]
        exact = duck01.execute(f"SELECT count(DISTINCT {f}) FROM collisions WHERE isfinite({f})").fetchone()[0]
        if exact < 100:
            assert r["n_distinct"] == exact
        else:
            assert abs(r["n_distinct"] - exact) <= 0.05 * exact


def test_binned_roc_area_close_to_exact(spark, sf01, duck01):
    exact = {r[0]: r[2] for r in duck01.execute(evaluation.ROC_AUC_BY_EVAL_SQL).fetchall()}
    for r in evaluation.roc_auc_binned_approx(spark, sf01).collect():
        if exact[r["eval_id"]] is None:
            assert r["roc_auc_approx"] is None
        else:
            assert abs(r["roc_auc_approx"] - exact[r["eval_id"]]) < 0.005


def test_seeded_sample_and_split_sizes(spark, sf01, duck01):
    n, share = duck01.execute("SELECT count(*), avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE FROM collisions").fetchone()
    tol = 5 * math.sqrt(0.16 * n) + 1
    sample = preparation.bernoulli_sample_approx(spark, sf01)
    kept = sample.count()
    assert abs(kept - 0.2 * n) <= tol
    kept_share = sample.selectExpr("CAST(avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS DOUBLE)").first()[0]
    if kept >= 1000:
        assert abs(kept_share - share) <= 0.03
    split = preparation.random_split_approx(spark, sf01)
    assert split.count() == n
    assert abs(split.where("side = 'test'").count() - 0.2 * n) <= tol


def test_bootstrap_interval_per_evaluation(spark, sf01):
    rows = evaluation.auc_bootstrap_interval(spark, sf01).collect()
    assert rows
    for r in rows:
        if r["roc_auc"] is not None:
            assert r["lower"] <= r["roc_auc"] <= r["upper"]


@pytest.mark.parametrize("name", ["assemble_features", "std_scale_uncentred", "zscore_transform"])
def test_array_outputs_have_eighteen_values(spark, sf01, duck01, name):
    df = getattr(preparation, name)(spark, sf01)
    col = {"assemble_features": "features", "std_scale_uncentred": "scaled", "zscore_transform": "scaled"}[name]
    assert df.selectExpr(f"min(size({col}))", f"max(size({col}))").first() == (18, 18)
    expected = duck01.execute(
        "SELECT count(*) FROM collisions WHERE "
        + (
            " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in FEATURES)
            if name == "assemble_features"
            else "label IN (0, 1) AND " + " AND ".join(f"isfinite({f})" for f in FEATURES)
        )
    ).fetchone()[0]
    assert df.count() == expected
