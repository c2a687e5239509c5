"""Operators on small hand-built rows, including deliberately malformed ones."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from labelwise.functions.columns import FEATURES
from labelwise.operators import logs, merge, metrics, rawlines, sampling, scaling, validate
from labelwise.plans import ingest
from labelwise.sources import results_log
from labelwise.sources.shard_files import read_shard_files, write_shard


def test_hash_uniform_is_portable(spark):
    from labelwise.functions.hashing import hash32

    got = [r[0] for r in spark.range(3).select(hash32("42", F.col("id"))).collect()]
    assert got == [2836948935, 1494077868, 2010484695]


def test_largest_remainder_quotas():
    assert sampling.largest_remainder_quotas({0.0: 7, 1.0: 4}, 0.2) == {0.0: 2, 1.0: 1}
    assert sampling.largest_remainder_quotas({0.0: 5, 1.0: 5}, 0.2) == {0.0: 1, 1.0: 1}
    assert sum(sampling.largest_remainder_quotas({0.0: 341, 1.0: 58}, 0.2).values()) == math.ceil(0.2 * 399)


@pytest.mark.parametrize("buckets", [1, 3, 1000])
def test_stratified_split_exact_sizes(spark, buckets):
    rows = [(i, 0.0) for i in range(7)] + [(100 + i, 1.0) for i in range(4)] + [(200, None), (3, 0.0)]
    df = spark.createDataFrame(rows, "event_id long, label double")
    out = sampling.stratified_split(df, buckets=buckets).collect()
    assert len(out) == 11
    test = [r for r in out if r["side"] == "test"]
    assert sorted(r["label"] for r in test) == [0.0, 0.0, 1.0]


def test_split_sizes_and_disjointness(spark):
    df = spark.range(20000).withColumnRenamed("id", "event_id")
    n = 20000
    tol = 5 * math.sqrt(0.16 * n) + 1
    keyed = sampling.keyed_side(df)
    assert abs(keyed.where("side = 'test'").count() - 0.2 * n) <= tol
    rnd = sampling.random_side(df)
    assert rnd.count() == n and abs(rnd.where("side = 'test'").count() - 0.2 * n) <= tol
    assert abs(sampling.bernoulli_sample(df, 0.2, seed=42).count() - 0.2 * n) <= tol
    # The keyed side does not depend on partitioning.
    again = sampling.keyed_side(df.repartition(7))
    assert keyed.exceptAll(again).count() == 0


def test_scaling_fixture(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    std = scaling.params(scaling.fit_std(df, ["a", "b"]))
    got = [r["scaled"] for r in scaling.std_scale(df, std, ["a", "b"]).orderBy("a").collect()]
    assert got == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]
    z = scaling.params(scaling.fit_zscore(df, ["a", "b"]))
    got = [r["scaled"] for r in scaling.zscore(df, z, ["a", "b"]).orderBy("a").collect()]
    assert [round(v[0], 6) for v in got] == [-1.224745, 0.0, 1.224745]
    assert [v[1] for v in got] == [0.0, 0.0, 0.0]


def test_validate_feature_schema():
    cols = ["event_id", "label"] + FEATURES + ["features"]
    assert validate.validate_feature_schema(cols)[-1] == ("f18", 18)
    with pytest.raises(ValueError, match="label"):
        validate.validate_feature_schema(FEATURES)
    with pytest.raises(ValueError, match="expected 18"):
        validate.validate_feature_schema(["label"] + FEATURES[:17])


# Deliberately malformed CSV lines, made up for the test (two features only are
# well formed; the rest of the fields are missing and parse as null).
DIRTY = [
    "1.000000000000000000e+00,2.5e-01,3",
    "0,abc,4",
    "0,1",
    "1,2,3,4",
    ",5,6",
    "1,NaN,7",
    "0,Inf,8",
    "   \t\r",
    ' "1" , -Infinity ,1.5e,−1,１',
]


def _lines(spark, lines, shard="s1"):
    return spark.createDataFrame([(shard, i + 1, t) for i, t in enumerate(lines)], "shard string, line_no long, line string")


def test_parse_dirty_lines(spark):
    rows = {r["line_no"]: r for r in rawlines.parse_lines(_lines(spark, DIRTY)).collect()}
    assert 8 not in rows and len(rows) == 8
    assert (rows[1]["label"], rows[1]["f1"], rows[1]["f2"]) == (1.0, 0.25, 3.0)
    assert rows[2]["f1"] is None and rows[3]["f2"] is None
    assert rows[4]["f3"] == 4.0 and rows[5]["label"] is None
    assert math.isnan(rows[6]["f1"]) and rows[7]["f1"] == math.inf
    assert rows[9]["label"] == 1.0 and rows[9]["f1"] == -math.inf
    assert rows[9]["f2"] is None and rows[9]["f3"] is None and rows[9]["f4"] is None


def test_audit_and_quarantine(spark):
    lines = _lines(spark, DIRTY)
    audit = rawlines.audit_lines(lines).first()
    assert audit["n_rows"] == 8 and audit["n_expected"] == 0 and not audit["is_expected"]
    assert audit["n_short"] + audit["n_long"] + audit["n_expected"] == 8
    good = ",".join(["1"] + ["0.5"] * 18)
    accepted, rejected = rawlines.quarantine(_lines(spark, [good, good.replace("0.5", "NaN", 1), "2" + good[1:], "1,2"]))
    assert accepted.count() == 1
    assert {r["line_no"]: r["reason"] for r in rejected.collect()} == {2: "bad_feature", 3: "bad_label", 4: "field_count"}


def test_shard_files_round_trip(spark, tmp_path):
    root = str(tmp_path / "landing")
    src = _lines(spark, DIRTY[:7], "incoming/p000/batch-0000.csv").unionByName(_lines(spark, DIRTY[:3], "incoming/p000/batch-0001.csv"))
    for shard in ["incoming/p000/batch-0000.csv", "incoming/p000/batch-0001.csv"]:
        write_shard(src, root, shard)
    back = read_shard_files(spark, root)
    got = sorted((r["shard"], r["line_no"], r["line"]) for r in back.where(F.col("line") != "").collect())
    assert got == sorted((r["shard"], r["line_no"], r["line"]) for r in src.collect())
    full = ingest.ingest_files(spark, root, str(tmp_path / "full"), str(tmp_path / "sample"), sample_rows=4)
    assert full.count() == 10
    assert spark.read.parquet(str(tmp_path / "sample")).count() == 4
    with pytest.raises(FileNotFoundError):
        read_shard_files(spark, str(tmp_path / "missing"))


def _log_rows(spark, rows):
    return spark.createDataFrame(rows, results_log.TEXT_SCHEMA)


def test_results_log_cleaning_and_appends(spark, tmp_path):
    header = tuple(results_log.LOG_COLUMNS)
    # Log rows made up for the test: a header read as data, padded and unreadable numbers.
    raw = _log_rows(
        spark,
        [
            header,
            ("2026-01-05T08:43:05", "sample", " LOGREG ", "1.5", "abc", "", " 0.7 ", "nan", "1e-3", "-"),
            ("2026-01-05 08:43:05", "sample", "logreg", "2", "0.8", "0.1", "0.2", "0.3", "0.4", "0.5"),
        ],
    )
    clean = logs.clean_log(raw).collect()
    assert len(clean) == 2
    first = [r for r in clean if r["train_seconds"] == 1.5][0]
    assert first["accuracy"] is None and first["f1"] is None and first["weightedPrecision"] == 0.7
    assert first["weightedRecall"] is None and first["roc_auc"] == 0.001 and first["pr_auc"] is None
    path = str(tmp_path / "log")
    assert results_log.read_results(spark, path) is None
    assert results_log.append_results(logs.clean_log(raw), path)
    assert not results_log.append_results(logs.clean_log(raw).limit(0), path)
    assert results_log.append_results(logs.clean_log(raw), path)
    back = logs.clean_log(results_log.read_results(spark, path))
    assert back.count() == 4
    assert sorted(r["model"] for r in back.collect()) == [" LOGREG ", " LOGREG ", "logreg", "logreg"]
    headers = 0
    for root, _, files in os.walk(path):
        for f in files:
            if f.endswith(".csv"):
                with open(os.path.join(root, f)) as fh:
                    headers += sum(1 for line in fh if line.startswith("run_time,mode,model"))
    assert headers >= 1
    board = {r["model"]: r for r in logs.leaderboard(raw).collect()}
    assert board["logreg"]["n_rows"] == 2 and board["logreg"]["rank"] == 1


def test_merge_is_idempotent_and_resumes(spark, tmp_path):
    schema = "event_id long, arrived_at long, v string"
    b1 = spark.createDataFrame([(1, 10, "a"), (2, 10, "b")], schema)
    b2 = spark.createDataFrame([(2, 20, "b2"), (3, 20, "c"), (3, 20, "c")], schema)
    target = str(tmp_path / "target")
    assert merge.upsert(target, b1, "001", "event_id", "arrived_at")
    snapshot = sorted(merge.current(spark, target).collect())
    assert not merge.upsert(target, b1, "001", "event_id", "arrived_at")
    assert sorted(merge.current(spark, target).collect()) == snapshot
    final = merge.upsert_batches(target, [("001", b1), ("002", b2)], "event_id", "arrived_at")
    assert sorted((r["event_id"], r["v"]) for r in final.collect()) == [(1, "a"), (2, "b2"), (3, "c")]
    assert merge.merged_batches(spark, target) == {"001", "002"}
    # Ties go to the batch with the later id, whenever it is merged.
    b3 = spark.createDataFrame([(1, 10, "a3"), (4, 5, "d")], schema)
    final = merge.upsert_batches(target, [("001", b1), ("002", b2), ("003", b3)], "event_id", "arrived_at")
    assert sorted((r["event_id"], r["v"]) for r in final.collect()) == [(1, "a3"), (2, "b2"), (3, "c"), (4, "d")]
    late = spark.createDataFrame([(4, 5, "older"), (5, 1, "e")], schema)
    assert merge.upsert(target, late, "000", "event_id", "arrived_at")
    final = merge.current(spark, target)
    assert sorted((r["event_id"], r["v"]) for r in final.collect()) == [(1, "a3"), (2, "b2"), (3, "c"), (4, "d"), (5, "e")]


def test_positional_csv_and_audit(spark, tmp_path):
    from labelwise.plans.ingest import audit_csv, ingest_csv
    from labelwise.sources.csv_files import read_labeled_csv

    path = tmp_path / "in.csv"
    path.write_text("\n".join(DIRTY[:7]) + "\n")
    rows = read_labeled_csv(spark, str(path), n_features=2).collect()
    assert [(r["label"], r["f1"], r["f2"]) for r in rows[:2]] == [(1.0, 0.25, 3.0), (0.0, None, 4.0)]
    assert rows[2]["f2"] is None and rows[3]["f2"] == 3.0 and rows[4]["label"] is None
    full = ingest_csv(spark, str(path), str(tmp_path / "full"), str(tmp_path / "sample"), n_features=2, sample_rows=3)
    assert full.count() == 7 and spark.read.parquet(str(tmp_path / "sample")).count() == 3
    audit = audit_csv(spark, str(path)).first()
    assert audit["n_rows"] == 7 and audit["n_expected"] == 0
    with pytest.raises(FileNotFoundError):
        read_labeled_csv(spark, str(tmp_path / "missing.csv"))


def test_coerce_numeric(spark):
    df = spark.createDataFrame([("1.5", "x"), ("abc", "y"), ("", "z")], "a string, b string")
    out = validate.coerce_numeric(df, ["a", "absent"]).collect()
    assert [r["a"] for r in out] == [1.5, None, None] and [r["b"] for r in out] == ["x", "y", "z"]


def test_head_sample_is_the_ordered_head(spark):
    df = spark.range(0, 30000, numPartitions=12).selectExpr("(id * 7919) % 30011 AS event_id", "id AS v")
    want = sorted(r["event_id"] for r in df.collect())[:1000]
    got = sorted(r["event_id"] for r in sampling.head_sample(df, 1000, "event_id").collect())
    assert got == want
    assert sampling.head_sample(df, 50000, "event_id").count() == 30000
    # One leading value holding most rows: the cut-off splits it on the next column.
    hot = spark.range(0, 20000, numPartitions=8).selectExpr("CASE WHEN id % 10 < 8 THEN 'a' ELSE 'b' END AS shard", "id AS line_no")
    want = sorted((r["shard"], r["line_no"]) for r in hot.collect())[:700]
    got = sorted((r["shard"], r["line_no"]) for r in sampling.head_sample(hot, 700, ["shard", "line_no"]).collect())
    assert got == want


def test_export_reports_keeps_every_log_row(spark, sf01, duck01):
    from labelwise.jobs import results

    got = {r["report"]: r["n_rows"] for r in results.export_reports(spark, sf01).collect()}
    n_log, n_labels = duck01.execute("SELECT (SELECT count(*) FROM results_log), (SELECT count(DISTINCT coalesce(label, -1)) FROM collisions)").fetchone()
    assert got == {
        "model_metrics": n_log,
        "data_quality": n_labels,
        "feature_summary_overall": 18,
        "feature_summary_by_class": 18 * n_labels,
    }


def test_upsert_periods_matches_batchwise_merge(spark, tmp_path):
    import datetime as dt

    base = dt.datetime(2026, 1, 5, 12, 0, 0)
    rows = [(i % 7, base + dt.timedelta(hours=5 * i), f"v{i}") for i in range(30)]
    df = spark.createDataFrame(rows, "event_id long, arrived_at timestamp, v string")
    target = str(tmp_path / "periods")
    got = merge.upsert_periods(df, target, "arrived_at", 24 * 3600)
    want = {k: max((r for r in rows if r[0] == k), key=lambda r: r[1])[2] for k in range(7)}
    assert {r["event_id"]: r["v"] for r in got.collect()} == want
    again = merge.upsert_periods(df, target, "arrived_at", 24 * 3600)
    assert sorted(again.collect()) == sorted(got.collect())
    # Rows of a day that was merged already are merged by the next run.
    more = df.union(spark.createDataFrame([(90, base, "late")], df.schema))
    assert merge.upsert_periods(more, target, "arrived_at", 24 * 3600).count() == 8


def test_numbers_with_line_ends_are_unreadable_not_errors(spark):
    from labelwise.functions.parsing import parse_decimal, parse_field

    texts = ["1", "1\n", "1\u0085", "1\u2028", "\r\n", "1e999", "-.5"]
    rows = spark.createDataFrame([(x,) for x in texts], "x string").select(parse_decimal("x"), parse_field("x")).collect()
    values = [1.0, None, None, None, None, float("inf"), -0.5]
    assert [tuple(r) for r in rows] == [(x, x) for x in values]


def test_results_log_keeps_line_breaks_and_one_header(spark, tmp_path):
    from labelwise.sources import results_log

    path = str(tmp_path / "log")
    names = ["tree", "two\nlines", "tree"]  # made-up model names
    for name in names:
        row = spark.createDataFrame([("2026-01-05T08:00:00", "full", name, *[0.5] * 7)], ", ".join(
            f"{c} {'string' if c in results_log.TEXT_COLUMNS else 'double'}" for c in results_log.LOG_COLUMNS
        ))
        results_log.append_results(row, path)
    assert sorted(r["model"] for r in results_log.read_results(spark, path).collect()) == sorted(names)
    assert spark.read.text(path).where("value LIKE 'run_time,%'").count() == 1


def test_ks_threshold_is_the_highest_of_equal_gaps(spark):
    from labelwise.operators import curves

    rows = [(1, 1.0 - i / 10, float(i % 2 == 1)) for i in range(1, 7)]
    cum = metrics.cumulative(spark.createDataFrame(rows, "eval_id int, score double, label double"), ["eval_id"], "score")
    best = curves.ks_statistic(cum, ["eval_id"]).first()
    assert (round(best["ks"], 9), best["threshold_at_max"]) == (round(1 / 3, 9), 0.9)


def test_prepare_takes_any_named_features(spark):
    from labelwise.plans.prepare import prepare

    df = spark.createDataFrame([(i, float(i % 2), float(i), i / 3) for i in range(40)], "event_id long, label double, pt double, eta double")
    counts, rows = prepare(df, features=["pt", "eta"], fit_fraction=1.0)
    assert rows.count() == 40 and len(rows.first()["scaled_features"]) == 2
    with pytest.raises(ValueError, match="phi"):
        prepare(df, features=["pt", "phi"])


def test_train_test_split_is_disjoint_and_exhaustive(spark):
    df = spark.range(5000).withColumnRenamed("id", "event_id")
    for kwargs in ({"key": "event_id"}, {"seed": 7}):
        train, test = sampling.train_test_split(df, 0.2, **kwargs)
        assert train.count() + test.count() == 5000
        assert train.join(test, "event_id").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_class_profiles_equal_the_separate_profiles(spark, folder):
    from support import assert_same, sf_dir

    from labelwise.functions.columns import LABEL
    from labelwise.jobs.tables import collisions
    from labelwise.operators import profile

    df = collisions(spark, sf_dir(folder), [LABEL] + FEATURES)
    dist, overall, by_class = profile.class_profiles(df)
    assert_same(dist, [tuple(r) for r in profile.class_distribution(df).collect()])
    assert_same(overall, [tuple(r) for r in profile.feature_summary(df).collect()])
    assert_same(by_class, [tuple(r) for r in profile.feature_summary_by(df, LABEL).collect()])
