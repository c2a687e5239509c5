"""Repeated fits, deliveries, comparisons and replaced outputs, mostly on small tables made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from support import assert_same

from labelwise.functions.columns import FEATURES
from labelwise.functions.hashing import uniform
from labelwise.jobs import evaluation, experiments, rawtext, results
from labelwise.operators import linear, models, profile, rawlines
from labelwise.operators.recalibrate import recalibrate
from labelwise.plans import deliveries, ingest, prepare, reports
from labelwise.plans import experiments as studies
from labelwise.sources.results_log import read_results
from labelwise.sources.storage import newest_version
from labelwise.sources.tables import read_table, write_table

LABELLED = "event_id bigint, label double, recorded_at timestamp, arrived_at timestamp, " + ", ".join(f"{f} double" for f in FEATURES)


def events(spark, n=1500, seed=1):
    """Events whose label follows f1 strongly, f2 weakly and nothing else."""
    r, rows = random.Random(seed), []
    for i in range(n):
        x = [r.gauss(0, 1) for _ in FEATURES]
        label = float(r.random() < 1 / (1 + math.exp(-3 * x[0] - 0.5 * x[1])))
        rows.append((i, label, 1_767_571_200 + 2000 * i, *x))
    day = F.timestamp_seconds("at")
    df = spark.createDataFrame(rows, f"event_id bigint, label double, at bigint, {', '.join(f'{f} double' for f in FEATURES)}")
    return df.select("event_id", "label", day.alias("recorded_at"), day.alias("arrived_at"), *FEATURES)


def raw(spark, shards):
    rows = [(shard, i + 1, line) for shard, lines in shards.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "shard string, line_no bigint, line string").orderBy(F.rand(1))


def line(label, seed):
    return ",".join([str(label), *(f"{random.Random(seed * 99 + i).random():.3f}" for i in range(18))])


@pytest.mark.parametrize("job,sql", [
    (evaluation.compare_evaluations_paired, evaluation.COMPARE_EVALUATIONS_PAIRED_SQL),
    (results.metric_changes_by_run, results.METRIC_CHANGES_BY_RUN_SQL),
    (rawtext.repeated_shards, rawtext.REPEATED_SHARDS_SQL),
], ids=["paired", "changes", "shards"])
def test_jobs_equal_their_sql(spark, odd, duck_odd, job, sql):
    found = job(spark, odd)
    assert_same(found, duck_odd.sql(f"SELECT {', '.join(found.columns)} FROM ({sql})").fetchall())


def test_replaced_outputs_show_the_last_complete_run(spark, tmp_path):
    paths = str(tmp_path / "full"), str(tmp_path / "sample")
    for n in (3, 2):
        ingest.ingest_lines(raw(spark, {"a": [line(1, i) for i in range(n)]}), *paths, replace=True)
        assert [read_table(spark, path).count() for path in paths] == [n, n]
        prepare.prepare(events(spark, 50 * n), str(tmp_path / "prepared"), FEATURES, replace=True)
        assert read_table(spark, str(tmp_path / "prepared")).count() == 50 * n
        reports.export_reports(spark, events(spark, 50 * n), None, str(tmp_path / "reports"), replace=True)
        report = newest_version(spark, str(tmp_path / "reports" / "data_quality"))
        assert spark.read.csv(report, header=True, inferSchema=True).agg(F.sum("count")).first()[0] == 50 * n
    with pytest.raises(Exception):
        write_table(spark.range(5).select(F.raise_error(F.lit("stop")).cast("string").alias("x")), paths[0], replace=True)
    assert read_table(spark, paths[0]).count() == 2
    with pytest.raises(Exception):  # replacing has to be asked for
        write_table(spark.range(5), paths[0])


@pytest.mark.parametrize("values", [[(0, 1.0), (1, math.inf)], [(0, math.inf), (1, 1.0)], [(0, math.inf), (1, math.inf)],
                                    [(0, math.inf), (1, -math.inf)], [(0, math.nan), (1, 2.0)], [(0, 1.0), (1, 4.0)]])
def test_pooled_means_equal_direct_ones(spark, values):
    df = spark.createDataFrame([(float(a), b) for a, b in values] + [(0.0, 2.0), (1.0, 3.0)], "label double, f1 double")
    pooled = profile.class_profiles(df, features=["f1"])[1]
    assert_same(pooled.select("mean", "min", "max"), [tuple(df.agg(F.avg("f1"), F.min("f1"), F.max("f1")).first())])


def test_fits_are_dealt_by_size():
    assert [models.fit_partitions(n) for n in (0, 9_000, 52_000, 200_000, 10**8)] == [1, 1, 6, 8, 200]


def test_saved_model_scores_like_the_fitted_one(spark, tmp_path):
    train, path = events(spark), str(tmp_path / "model")
    linear.save_model(spark, linear.fit_unit_c(events(spark, 200)), path)
    model = linear.fit_unit_c(train)
    linear.save_model(spark, model, path)
    assert linear.load_model(spark, path) == model
    odds = train.select(linear.log_odds(model).alias("direct"), "event_id", *FEATURES, F.lit("m").alias("key"))
    keyed = linear.score_by_key(odds, "key", {"m": model})
    assert keyed.where(F.abs(F.col("score") - 1 / (1 + F.exp(-F.col("direct")))) > 1e-9).count() == 0
    lines = [line(1, 1), line("junk", 1), line(1, 2) + ",1", "", "label,f1", line(0, 3).replace("0.", "x", 1), line(0, 4) + "e999"]
    assert sorted(x.line_no for x in rawlines.measured_lines(raw(spark, {"a": lines})).collect()) == [1, 2]


def test_tuning_never_looks_at_test_rows(spark):
    df = events(spark, 600)
    test = uniform("split", "event_id") < 0.2
    spoiled = df.withColumn("label", F.when(test, 1 - F.col("label")).otherwise(F.col("label")))
    found, other = (studies.tune_logistic(x, (0.01, 10.0), 2).orderBy("reg_param").collect() for x in (df, spoiled))
    assert [x[:3] for x in found] == [x[:3] for x in other] and sum(x.chosen for x in found) == 1
    areas = [next(x.test_roc_auc for x in rows if x.chosen) for rows in (found, other)]
    assert areas[0] > 0.8 and areas[0] + areas[1] == pytest.approx(1)
    assert all((x.test_roc_auc is None) != x.chosen for x in found)


def test_feature_groups_and_missing_columns(spark):
    rows = studies.compare_feature_groups(events(spark), {"strong": ["f1", "f2"], "noise": ["f5"]}).collect()
    found = {x.feature_group: x for x in rows}
    assert found["strong"].roc_auc > 0.85 and found["strong"].n_features == 2 and abs(found["noise"].roc_auc - 0.5) < 0.1
    with pytest.raises(ValueError, match="f5"):
        studies.compare_feature_groups(events(spark).drop("f5"), {"noise": ["f4", "f5"]})


def test_weekly_retraining_learns_from_earlier_weeks_only(spark):
    df = events(spark)
    found = studies.retrain_weekly(df).orderBy("week").collect()
    assert [x.week.weekday() for x in found] == [0] * len(found) and len(found) == 4
    assert found[0].roc_auc == found[0].frozen_roc_auc
    for x in found:
        assert x.n_train == df.where(F.to_date("recorded_at") < x.week).count()
        week = df.where((F.to_date("recorded_at") >= x.week) & (F.to_date("recorded_at") < F.date_add(F.lit(x.week), 7)))
        assert x.n_test == week.count()
    assert studies.retrain_weekly(df.limit(0)).count() == 0


def test_importance_is_that_of_the_features_used(spark):
    found = {x.feature: x for x in studies.feature_importance(events(spark)).collect()}
    assert found["f1"].importance > 0.2 and all(abs(found[f].importance) < 0.05 for f in FEATURES[2:])
    assert len({x.roc_auc for x in found.values()}) == 1


def test_repeated_shards_in_any_order(spark):
    a, b = [line(1, i) for i in range(40)], [line(0, i) for i in range(40)]
    shards = {"in/a": a, "in/a-again": a, "in/b": a, "in/changed": a[:-1] + [a[-1] + " "], "in/part": a[:-1],
              "in/swapped": [a[1], a[0], *a[2:]], "zz": b, "in/b2": b, "blank": [""], "blank2": [""]}
    found = {tuple(x) for x in deliveries.repeated_shards(raw(spark, shards)).collect()}
    assert found == {("in/a-again", "in/a", 40), ("in/b", "in/a", 40), ("in/b2", "zz", 40), ("blank2", "blank", 1)}


def test_deliveries_are_loaded_once(spark, tmp_path, monkeypatch):
    table, report = str(tmp_path / "table"), str(tmp_path / "reports")
    a, b = [line(1, 1), line(1, 1), "bad", "", line(7, 2)], [line(0, 3)]
    first = raw(spark, {"a": a, "a-copy": a, "blank": [" "]})

    def load(lines):
        rows = {x.shard: tuple(x)[1:] for x in deliveries.load_delivery(lines, table, report).collect()}
        quality = spark.read.csv(newest_version(spark, f"{report}/data_quality"), header=True).count()
        return rows, deliveries.loaded_rows(spark, table).count(), deliveries.rejected_lines(spark, table).count(), quality

    with monkeypatch.context() as broken:
        broken.setattr(deliveries, "write_marker", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load(first)
    assert deliveries.loaded_rows(spark, table).count() == 0
    assert load(first) == ({"a": (None, 2, 2), "a-copy": ("a", 0, 0), "blank": (None, 0, 0)}, 2, 2, 1)
    assert load(first)[1:] == (2, 2, 1)
    again = load(raw(spark, {"other": a, "b": b}))
    assert again == ({"other": ("a", 0, 0), "b": (None, 1, 0)}, 3, 2, 2)


def test_recalibration_equals_the_plain_curve(spark):
    r = random.Random(2)
    rows = [(e, i, "m", float(r.random() < s) if i % 9 else None, round(s, 2))
            for e in (1, 2) for i in range(120) for s in [r.random()]] + [(3, 5, "m", 1.0, 0.5), (3, 6, "m", None, 0.1)]
    df = spark.createDataFrame(rows, "eval_id bigint, event_id bigint, model string, label double, score double")
    found = recalibrate(df).withColumn("half", uniform("calibrate", "event_id") < 0.5).collect()
    assert len(found) == len(rows)
    for x in found:
        points = sorted((y.score, y.label) for y in found if y.eval_id == x.eval_id and y.half != x.half and y.label is not None)
        if not points:
            assert x.calibrated is None
            continue
        scores = sorted({s for s, _ in points})

        def mean(low, high, points=points):
            inside = [label for s, label in points if low <= s <= high]
            return sum(inside) / len(inside)

        def value(at, scores=scores, mean=mean):  # the highest of the lowest means of all stretches around it
            return max(min(mean(low, high) for high in scores if high >= at) for low in scores if low <= at)

        below, above = [s for s in scores if s <= x.score][-1:], [s for s in scores if s >= x.score][:1]
        ends = [value(s) for s in (below or above) + (above or below)]
        part = (x.score - below[0]) / (above[0] - below[0]) if below and above and below != above else 0
        assert x.calibrated == pytest.approx(ends[0] + (ends[1] - ends[0]) * part)


def test_study_from_raw_lines_can_run_again(spark, sf01, tmp_path):
    root, log = str(tmp_path / "study"), str(tmp_path / "log")
    for run in (1, 2):
        rows = rawtext.study_from_raw_lines(spark, sf01, root, log).collect()
        assert {x.model for x in rows} == {"logreg", "tree", "forest", "boosted"} and len({x.run_time for x in rows}) == 1
        typed = read_table(spark, f"{root}/typed")
        usable = typed.where(F.col("label").isin(0.0, 1.0) & F.forall(F.array(*FEATURES), lambda x: F.abs(x) < math.inf))
        n = usable.where(F.forall(F.array(*FEATURES), lambda x: x.isNotNull())).count()
        assert {x.n_train + x.n_test for x in rows} == {n} and abs(rows[0].n_test / n - 0.2) < 2 / n**0.5
        assert read_results(spark, log).count() == 4 * run
    with pytest.raises(FileNotFoundError):
        rawtext.study_from_raw_lines(spark, str(tmp_path / "nowhere"), root, log)


def test_score_incoming_lines(spark, sf01):
    found = experiments.score_incoming_lines(spark, sf01)
    assert found.columns == ["shard", "line_no", "score", "prediction"]
    assert found.where("score < 0 OR score > 1 OR prediction != double(score > 0.5)").count() == 0
