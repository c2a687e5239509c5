"""Evaluation jobs over held-out predictions (``scored_events``), one row per evaluation.

Rows with a null label are left out; an evaluation with no remaining row has
no output.  The positive class is label 1; ``score`` is the class-1
probability and ``raw_score`` the class-1 raw value.  ``model`` is carried
as the evaluation's model name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.jobs.tables import collisions, scored_events
from labelwise.operators import curves, metrics
from labelwise.operators.paired import compare_paired
from labelwise.operators.recalibrate import recalibrate

KEYS = ["eval_id"]


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_events(spark, data_dir).where(F.col("label").isNotNull())


def _models(labelled: DataFrame) -> DataFrame:
    """Each evaluation's model name.

    Aggregating a string inside the large per-evaluation aggregations would
    turn them into sort-based aggregations; instead the names are reduced by
    a hash aggregation on (eval_id, model) and then per evaluation over those
    few rows.
    """
    pairs = labelled.groupBy("eval_id", "model").agg(F.count(F.lit(1)).alias("_n"))
    # Using the count keeps the optimiser from folding the two aggregations into one.
    first = pairs.groupBy("eval_id").agg(F.min(F.struct("model", "_n")).alias("_m"))
    return first.select("eval_id", F.col("_m.model").alias("model"))


def _with_model(labelled: DataFrame, metrics_df: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    return _models(labelled).join(metrics_df, KEYS, how).select("eval_id", "model", *columns)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of predicted against true class per evaluation."""
    labelled = _labelled(spark, data_dir)
    return _with_model(labelled, metrics.confusion_counts(labelled, KEYS), ["n", "tp", "fp", "fn", "tn"])


_CONFUSION = (
    "SELECT eval_id, min(model) AS model, count(*) AS n, "
    "count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, "
    "count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, "
    "count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1, "
    "count(*) FILTER (WHERE prediction = 0) AS pred0, count(*) FILTER (WHERE prediction = 1) AS pred1 "
    "FROM scored_events WHERE label IS NOT NULL GROUP BY eval_id"
)
CONFUSION_COUNTS_SQL = (
    "SELECT eval_id, model, n::BIGINT AS n, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn FROM ("
    + _CONFUSION
    + ")"
)
_CLASSWISE = (
    "WITH c AS (" + _CONFUSION + "), r AS (SELECT *, "
    "CASE WHEN pred0 > 0 THEN tn / pred0 ELSE 0 END AS p0, CASE WHEN pred1 > 0 THEN tp / pred1 ELSE 0 END AS p1, "
    "CASE WHEN n0 > 0 THEN tn / n0 ELSE 0 END AS r0, CASE WHEN n1 > 0 THEN tp / n1 ELSE 0 END AS r1 FROM c), "
    "f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0, "
    "CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1 FROM r) "
)


def _threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _labelled(spark, data_dir)
    thr = metrics.evaluate_thresholds(labelled, KEYS)
    return _with_model(labelled, thr, [c for c in thr.columns if c not in KEYS])


def accuracy_by_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows whose predicted class equals the true class."""
    return _threshold(spark, data_dir).select("eval_id", "model", "accuracy")


ACCURACY_BY_EVAL_SQL = _CLASSWISE + "SELECT eval_id, model, CASE WHEN n0 + n1 > 0 THEN (tp + tn) / (n0 + n1) END AS accuracy FROM f"


def weighted_f1_by_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 averaged over classes weighted by true class size."""
    return _threshold(spark, data_dir).select("eval_id", "model", "weighted_f1")


WEIGHTED_F1_BY_EVAL_SQL = _CLASSWISE + "SELECT eval_id, model, CASE WHEN n0 + n1 > 0 THEN (n0 * f0 + n1 * f1) / (n0 + n1) END AS weighted_f1 FROM f"


def weighted_precision_by_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision averaged over classes weighted by true class size."""
    return _threshold(spark, data_dir).select("eval_id", "model", "weighted_precision")


WEIGHTED_PRECISION_BY_EVAL_SQL = (
    _CLASSWISE + "SELECT eval_id, model, CASE WHEN n0 + n1 > 0 THEN (n0 * p0 + n1 * p1) / (n0 + n1) END AS weighted_precision FROM f"
)


def weighted_recall_by_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall averaged over classes weighted by true class size; equals accuracy."""
    return _threshold(spark, data_dir).select("eval_id", "model", "weighted_recall")


WEIGHTED_RECALL_BY_EVAL_SQL = (
    _CLASSWISE + "SELECT eval_id, model, CASE WHEN n0 + n1 > 0 THEN (n0 * r0 + n1 * r1) / (n0 + n1) END AS weighted_recall FROM f"
)


def binary_f1_by_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the positive class alone."""
    return _threshold(spark, data_dir).select("eval_id", "model", F.col("binary_f1").alias("f1"))


BINARY_F1_BY_EVAL_SQL = _CLASSWISE + "SELECT eval_id, model, f1 FROM f"


def _ranking(spark: SparkSession, data_dir: str, score: str = "score") -> DataFrame:
    """Ranking metrics, with a row (of nulls) for evaluations without a 0/1 label."""
    labelled = _labelled(spark, data_dir)
    rank = metrics.evaluate_ranking(labelled, KEYS, score)
    return _with_model(labelled, rank, [c for c in rank.columns if c not in KEYS], "left")


def roc_auc_by_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area ranking by class-1 probability, ties counting one half."""
    return _ranking(spark, data_dir).select("eval_id", "model", "roc_auc")


def pr_auc_by_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under the precision-recall curve, starting at (0, first precision)."""
    return _ranking(spark, data_dir).select("eval_id", "model", "pr_auc")


def average_precision_by_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision, the step sum of precision over recall increments."""
    return _ranking(spark, data_dir).select("eval_id", "model", "average_precision")


def raw_score_roc_auc_by_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and PR areas ranking by the class-1 raw score (margins, votes or leaf counts)."""
    r = _ranking(spark, data_dir, "raw_score")
    return r.select("eval_id", "model", F.col("roc_auc").alias("roc_auc_raw"), F.col("pr_auc").alias("pr_auc_raw"))


# Cumulative counts per distinct score, descending, with the terms of each area.
_CURVE = (
    "WITH s AS (SELECT eval_id, min(model) AS model, {score} AS score, count(*) FILTER (WHERE label = 1) AS pos, "
    "count(*) FILTER (WHERE label = 0) AS neg FROM (SELECT *, probability[2] AS prob, raw_prediction[2] AS raw FROM scored_events) "
    "WHERE label IN (0, 1) GROUP BY eval_id, {score}), "
    "m AS (SELECT eval_id, min(model) AS model FROM s GROUP BY eval_id), "
    "c AS (SELECT eval_id, score, pos, neg, "
    "sum(pos) OVER (PARTITION BY eval_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_pos, "
    "sum(neg) OVER (PARTITION BY eval_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_neg, "
    "sum(pos) OVER (PARTITION BY eval_id) AS p, sum(neg) OVER (PARTITION BY eval_id) AS n FROM s), "
    "t AS (SELECT *, cum_pos / (cum_pos + cum_neg) AS q, "
    "CASE WHEN cum_pos - pos + cum_neg - neg > 0 THEN (cum_pos - pos) / (cum_pos - pos + cum_neg - neg) "
    "ELSE cum_pos / (cum_pos + cum_neg) END AS q_prev FROM c), "
    "a AS (SELECT eval_id, max(p) AS p, max(n) AS n, sum(neg * (cum_pos - pos / 2.0)) AS roc, "
    "sum(pos * (q + q_prev) / 2.0) AS pr, sum(pos * q) AS ap FROM t GROUP BY eval_id) "
)
_AREAS = (
    "SELECT m.eval_id, m.model, CASE WHEN p > 0 AND n > 0 THEN roc / (p * n) END AS roc_auc, "
    "CASE WHEN p > 0 THEN pr / p END AS pr_auc, CASE WHEN p > 0 THEN ap / p END AS average_precision "
    "FROM a JOIN m USING (eval_id)"
)
# Evaluations whose labelled rows all carry labels other than 0 and 1 still get a row.
_ALL_EVALS = "SELECT eval_id, min(model) AS model FROM scored_events WHERE label IS NOT NULL GROUP BY eval_id"
_AREAS_ALL = (
    "SELECT e.eval_id, e.model, x.roc_auc, x.pr_auc, x.average_precision FROM (" + _ALL_EVALS + ") e LEFT JOIN ({areas}) x USING (eval_id)"
)
ROC_AUC_BY_EVAL_SQL = _CURVE.format(score="prob") + "SELECT eval_id, model, roc_auc FROM (" + _AREAS_ALL.format(areas=_AREAS) + ")"
PR_AUC_BY_EVAL_SQL = _CURVE.format(score="prob") + "SELECT eval_id, model, pr_auc FROM (" + _AREAS_ALL.format(areas=_AREAS) + ")"
AVERAGE_PRECISION_BY_EVAL_SQL = (
    _CURVE.format(score="prob") + "SELECT eval_id, model, average_precision FROM (" + _AREAS_ALL.format(areas=_AREAS) + ")"
)
RAW_SCORE_ROC_AUC_BY_EVAL_SQL = (
    _CURVE.format(score="raw")
    + "SELECT eval_id, model, roc_auc AS roc_auc_raw, pr_auc AS pr_auc_raw FROM ("
    + _AREAS_ALL.format(areas=_AREAS)
    + ")"
)


def roc_auc_binned_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area from a curve of about a thousand quantile thresholds; cheap on huge test sets."""
    labelled = _labelled(spark, data_dir)
    return _with_model(labelled, curves.approx_roc_auc(labelled, KEYS, "score"), ["roc_auc_approx"], "left")


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full ROC curve per evaluation, one point per distinct score."""
    labelled = _labelled(spark, data_dir)
    points = curves.roc_points(metrics.cumulative(labelled, KEYS, "score"), KEYS)
    return _with_model(labelled, points, ["threshold", "tpr", "fpr"])


ROC_CURVE_POINTS_SQL = (
    _CURVE.format(score="prob")
    + "SELECT c.eval_id, m.model, score AS threshold, CASE WHEN p > 0 THEN cum_pos / p END AS tpr, "
    "CASE WHEN n > 0 THEN cum_neg / n END AS fpr FROM c JOIN m USING (eval_id)"
)


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full precision-recall curve per evaluation, one point per distinct score."""
    labelled = _labelled(spark, data_dir)
    points = curves.pr_points(metrics.cumulative(labelled, KEYS, "score"), KEYS)
    return _with_model(labelled, points, ["threshold", "recall", "precision"])


PR_CURVE_POINTS_SQL = (
    _CURVE.format(score="prob")
    + "SELECT c.eval_id, m.model, score AS threshold, CASE WHEN p > 0 THEN cum_pos / p END AS recall, "
    "cum_pos / (cum_pos + cum_neg) AS precision FROM c JOIN m USING (eval_id)"
)


def ks_statistic_by_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest gap between true and false positive rates and where it occurs."""
    labelled = _labelled(spark, data_dir)
    ks = curves.ks_statistic(metrics.cumulative(labelled, KEYS, "score"), KEYS)
    return _with_model(labelled, ks, ["ks", "threshold_at_max"], "left")


KS_STATISTIC_BY_EVAL_SQL = (
    _CURVE.format(score="prob")
    + ", k AS (SELECT eval_id, arg_max(struct_pack(g := cum_pos / p - cum_neg / n, t := score), "
    "struct_pack(g := cum_pos::HUGEINT * n::HUGEINT - cum_neg::HUGEINT * p::HUGEINT, t := score)) AS best FROM c WHERE p > 0 AND n > 0 GROUP BY eval_id) "
    "SELECT e.eval_id, e.model, k.best.g AS ks, k.best.t AS threshold_at_max FROM (" + _ALL_EVALS + ") e LEFT JOIN k USING (eval_id)"
)


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative gains and lift when rows are taken by descending score, by tenths."""
    labelled = _labelled(spark, data_dir)
    lift = curves.lift_table(metrics.cumulative(labelled, KEYS, "score"), KEYS, parts=10)
    return _with_model(labelled, lift, ["d", "n_taken", "positives_taken", "gain", "lift"])


LIFT_BY_DECILE_SQL = (
    _CURVE.format(score="prob")
    + ", d AS (SELECT eval_id, unnest(range(1, 11)) AS d, max(p) AS p, max(n) AS n FROM c GROUP BY eval_id), "
    "x AS (SELECT d.eval_id, d.d, d.p, d.n, min(c.cum_pos + c.cum_neg) AS n_taken FROM d JOIN c ON c.eval_id = d.eval_id "
    "AND c.cum_pos + c.cum_neg >= ceil(d.d * (d.p + d.n) / 10.0) GROUP BY d.eval_id, d.d, d.p, d.n) "
    "SELECT x.eval_id, m.model, x.d::INT AS d, x.n_taken::BIGINT AS n_taken, c.cum_pos::BIGINT AS positives_taken, "
    "CASE WHEN x.p > 0 THEN c.cum_pos / x.p END AS gain, "
    "CASE WHEN x.p > 0 THEN (c.cum_pos / x.n_taken) / (x.p / (x.p + x.n)) END AS lift "
    "FROM x JOIN c ON c.eval_id = x.eval_id AND c.cum_pos + c.cum_neg = x.n_taken JOIN m ON m.eval_id = x.eval_id"
)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and accuracy at the cut-offs 0.05, 0.10, ..., 0.95."""
    labelled = _labelled(spark, data_dir)
    sweep = metrics.threshold_sweep(labelled, KEYS, "score")
    return _with_model(labelled, sweep, ["t", "tp", "fp", "fn", "tn", "accuracy"])


THRESHOLD_SWEEP_SQL = (
    "WITH s AS (SELECT eval_id, model, label, probability[2] AS score FROM scored_events WHERE label IS NOT NULL), "
    "t AS (SELECT unnest(range(1, 20)) / 20.0 AS t), "
    "a AS (SELECT eval_id, min(model) AS model, t, count(*) AS rows, "
    "count(*) FILTER (WHERE label = 1 AND score >= t) AS tp, count(*) FILTER (WHERE label = 0 AND score >= t) AS fp, "
    "count(*) FILTER (WHERE label = 1 AND score < t) AS fn, count(*) FILTER (WHERE label = 0 AND score < t) AS tn "
    "FROM s, t GROUP BY eval_id, t) "
    "SELECT eval_id, model, t, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn, "
    "(tp + tn) / rows AS accuracy FROM a"
)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability against observed positive rate in ten bins."""
    labelled = _labelled(spark, data_dir)
    bins = metrics.calibration_bins(labelled, KEYS, "score")
    return _with_model(labelled, bins, ["bin", "n", "mean_score", "positive_rate"])


CALIBRATION_BINS_SQL = (
    "WITH s AS (SELECT eval_id, model, label, probability[2] AS score FROM scored_events WHERE label IS NOT NULL) "
    "SELECT eval_id, min(model) AS model, least(floor(10 * score), 9)::INT AS bin, count(*)::BIGINT AS n, avg(score) AS mean_score, "
    "avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate FROM s GROUP BY eval_id, least(floor(10 * score), 9)"
)


def log_loss_by_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean negative log-likelihood under probabilities clipped to [1e-15, 1 - 1e-15]."""
    labelled = _labelled(spark, data_dir)
    return _with_model(labelled, metrics.log_loss(labelled, KEYS, "score"), ["log_loss"])


LOG_LOSS_BY_EVAL_SQL = (
    "WITH s AS (SELECT eval_id, model, label, least(greatest(probability[2], 1e-15), 1 - 1e-15) AS p FROM scored_events "
    "WHERE label IS NOT NULL) SELECT eval_id, min(model) AS model, avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS log_loss "
    "FROM s GROUP BY eval_id"
)


def brier_score_by_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared difference between class-1 probability and the label."""
    labelled = _labelled(spark, data_dir)
    return _with_model(labelled, metrics.brier_score(labelled, KEYS, "score"), ["brier"])


BRIER_SCORE_BY_EVAL_SQL = (
    "SELECT eval_id, min(model) AS model, avg((probability[2] - label) * (probability[2] - label)) AS brier "
    "FROM scored_events WHERE label IS NOT NULL GROUP BY eval_id"
)


def evaluation_report_by_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """All threshold and ranking metrics of each evaluation in one row."""
    labelled = _labelled(spark, data_dir)
    thr = metrics.evaluate_thresholds(labelled, KEYS)
    rank = metrics.evaluate_ranking(labelled, KEYS, "score")
    both = thr.join(rank.select("eval_id", "roc_auc", "pr_auc", "average_precision"), KEYS, "left")
    return _with_model(labelled, both, [c for c in both.columns if c not in KEYS]).select(
        "eval_id",
        "model",
        "n",
        "positives",
        "accuracy",
        "weighted_f1",
        "weighted_precision",
        "weighted_recall",
        "binary_f1",
        "roc_auc",
        "pr_auc",
        "average_precision",
    )


EVALUATION_REPORT_BY_EVAL_SQL = (
    _CURVE.format(score="prob")
    + ", x AS ("
    + _AREAS
    + "), cw AS ("
    + _CLASSWISE.replace("WITH c AS", "SELECT * FROM (WITH c AS", 1)
    + "SELECT * FROM f)) "
    "SELECT cw.eval_id, cw.model, cw.n::BIGINT AS n, cw.n1::BIGINT AS positives, "
    "CASE WHEN n0 + n1 > 0 THEN (tp + tn) / (n0 + n1) END AS accuracy, "
    "CASE WHEN n0 + n1 > 0 THEN (n0 * f0 + n1 * f1) / (n0 + n1) END AS weighted_f1, "
    "CASE WHEN n0 + n1 > 0 THEN (n0 * p0 + n1 * p1) / (n0 + n1) END AS weighted_precision, "
    "CASE WHEN n0 + n1 > 0 THEN (n0 * r0 + n1 * r1) / (n0 + n1) END AS weighted_recall, "
    "f1 AS binary_f1, x.roc_auc, x.pr_auc, x.average_precision FROM cw LEFT JOIN x USING (eval_id)"
)


def auc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% Poisson-bootstrap interval of each evaluation's ROC area (200 replicates)."""
    labelled = _labelled(spark, data_dir)
    boot = metrics.bootstrap_roc_auc(labelled, KEYS, "event_id", "score", replicates=200)
    return _with_model(labelled, boot, ["roc_auc", "replicates", "lower", "upper", "std_error"])


def _with_runs(spark: SparkSession, data_dir: str, labelled: DataFrame) -> DataFrame:
    """The scored rows with the data-taking run of their event; repeated deliveries of an event count once."""
    runs = collisions(spark, data_dir, ["event_id", "run_no"]).groupBy("event_id").agg(F.min("run_no").alias("run_no"))
    return labelled.join(runs, "event_id")


def metrics_by_run_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluation and data-taking run: rows, accuracy and ROC area, to find weak runs.

    The run of each event comes from the labelled table, reduced first to one
    row per event so repeated deliveries do not multiply scored rows.
    """
    labelled = _labelled(spark, data_dir)
    rows = _with_runs(spark, data_dir, labelled)
    keys = ["eval_id", "run_no"]
    acc = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )
    rank = metrics.evaluate_ranking(rows, keys, "score").select(*keys, "roc_auc")
    per_run = acc.join(rank, keys, "left")
    return _models(labelled).join(per_run, KEYS).select("eval_id", "run_no", "model", "n", "accuracy", "roc_auc")


METRICS_BY_RUN_SEGMENT_SQL = (
    "WITH r AS (SELECT event_id, min(run_no) AS run_no FROM collisions GROUP BY event_id), "
    "j AS (SELECT s.eval_id, r.run_no, s.model, s.label, s.prediction, s.probability[2] AS score FROM scored_events s "
    "JOIN r USING (event_id) WHERE s.label IS NOT NULL), "
    "a AS (SELECT eval_id, run_no, min(model) AS model, count(*)::BIGINT AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy "
    "FROM j GROUP BY eval_id, run_no), "
    "s AS (SELECT eval_id, run_no, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg "
    "FROM j WHERE label IN (0, 1) GROUP BY eval_id, run_no, score), "
    "c AS (SELECT *, sum(pos) OVER (PARTITION BY eval_id, run_no ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_pos, "
    "sum(pos) OVER (PARTITION BY eval_id, run_no) AS p, sum(neg) OVER (PARTITION BY eval_id, run_no) AS n FROM s), "
    "x AS (SELECT eval_id, run_no, CASE WHEN max(p) > 0 AND max(n) > 0 THEN sum(neg * (cum_pos - pos / 2.0)) / (max(p) * max(n)) END AS roc_auc "
    "FROM c GROUP BY eval_id, run_no) "
    "SELECT a.eval_id, a.run_no, a.model, a.n, a.accuracy, x.roc_auc FROM a LEFT JOIN x USING (eval_id, run_no)"
)


def calibration_error_by_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and maximum calibration error over the ten probability bins of each evaluation.

    ece = sum over bins of (n_bin / n) * |mean score - positive rate|; mce is
    the largest of those gaps.
    """
    labelled = _labelled(spark, data_dir)
    bins = metrics.calibration_bins(labelled, KEYS, "score")
    gap = F.abs(F.col("mean_score") - F.col("positive_rate"))
    errors = bins.groupBy("eval_id").agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("n") * gap) / F.sum("n")).alias("ece"),
        F.max(gap).alias("mce"),
    )
    return _with_model(labelled, errors, ["n", "ece", "mce"])


CALIBRATION_ERROR_BY_EVAL_SQL = (
    "WITH b AS (" + CALIBRATION_BINS_SQL + ") SELECT eval_id, min(model) AS model, sum(n)::BIGINT AS n, "
    "sum(n * abs(mean_score - positive_rate)) / sum(n) AS ece, max(abs(mean_score - positive_rate)) AS mce FROM b GROUP BY eval_id"
)


def confusion_by_run_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per evaluation and data-taking run, the threshold companion of metrics_by_run_segment."""
    labelled = _labelled(spark, data_dir)
    rows = _with_runs(spark, data_dir, labelled)
    c = metrics.confusion_counts(rows, ["eval_id", "run_no"])
    return _models(labelled).join(c, KEYS).select("eval_id", "run_no", "model", "n", "tp", "fp", "fn", "tn")


CONFUSION_BY_RUN_SEGMENT_SQL = (
    "WITH r AS (SELECT event_id, min(run_no) AS run_no FROM collisions GROUP BY event_id) "
    "SELECT s.eval_id, r.run_no, min(s.model) AS model, count(*)::BIGINT AS n, "
    "count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp, "
    "count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn, count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn "
    "FROM scored_events s JOIN r USING (event_id) WHERE s.label IS NOT NULL GROUP BY s.eval_id, r.run_no"
)


def calibration_by_run_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration bins per evaluation and data-taking run, to see whether probabilities drift between runs."""
    labelled = _labelled(spark, data_dir)
    rows = _with_runs(spark, data_dir, labelled)
    bins = metrics.calibration_bins(rows, ["eval_id", "run_no"], "score")
    return _models(labelled).join(bins, KEYS).select("eval_id", "run_no", "model", "bin", "n", "mean_score", "positive_rate")


CALIBRATION_BY_RUN_SEGMENT_SQL = (
    "WITH r AS (SELECT event_id, min(run_no) AS run_no FROM collisions GROUP BY event_id), "
    "s AS (SELECT s.eval_id, r.run_no, s.model, s.label, s.probability[2] AS score FROM scored_events s JOIN r USING (event_id) "
    "WHERE s.label IS NOT NULL), m AS (SELECT eval_id, min(model) AS model FROM s GROUP BY eval_id) "
    "SELECT s.eval_id, s.run_no, m.model, least(floor(10 * score), 9)::INT AS bin, count(*)::BIGINT AS n, avg(score) AS mean_score, "
    "avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate FROM s JOIN m USING (eval_id) "
    "GROUP BY s.eval_id, s.run_no, m.model, least(floor(10 * score), 9)"
)


def lift_by_run_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative gains and lift by tenths per evaluation and data-taking run, to compare ranking quality across runs."""
    labelled = _labelled(spark, data_dir)
    rows = _with_runs(spark, data_dir, labelled)
    keys = ["eval_id", "run_no"]
    lift = curves.lift_table(metrics.cumulative(rows, keys, "score"), keys, parts=10)
    return _models(labelled).join(lift, KEYS).select("eval_id", "run_no", "model", "d", "n_taken", "positives_taken", "gain", "lift")


def compare_evaluations_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two evaluations on the events both scored, to tell a real difference from chance."""
    return compare_paired(scored_events(spark, data_dir))


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities corrected to the share of signal observed at each score."""
    rows = recalibrate(scored_events(spark, data_dir))
    return rows.select("eval_id", "event_id", "model", "score", "calibrated")


LIFT_BY_RUN_SEGMENT_SQL = (
    "WITH r AS (SELECT event_id, min(run_no) AS run_no FROM collisions GROUP BY event_id), "
    "j AS (SELECT s.eval_id, r.run_no, s.model, s.label, s.probability[2] AS score FROM scored_events s JOIN r USING (event_id) "
    "WHERE s.label IN (0, 1)), m AS (SELECT eval_id, min(model) AS model FROM scored_events WHERE label IS NOT NULL GROUP BY eval_id), "
    "s AS (SELECT eval_id, run_no, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg "
    "FROM j GROUP BY eval_id, run_no, score), "
    "c AS (SELECT *, sum(pos) OVER (PARTITION BY eval_id, run_no ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_pos, "
    "sum(neg) OVER (PARTITION BY eval_id, run_no ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_neg, "
    "sum(pos) OVER (PARTITION BY eval_id, run_no) AS p, sum(neg) OVER (PARTITION BY eval_id, run_no) AS n FROM s), "
    "d AS (SELECT eval_id, run_no, unnest(range(1, 11)) AS d, max(p) AS p, max(n) AS n FROM c GROUP BY eval_id, run_no), "
    "x AS (SELECT d.eval_id, d.run_no, d.d, d.p, d.n, min(c.cum_pos + c.cum_neg) AS n_taken FROM d JOIN c ON c.eval_id = d.eval_id "
    "AND c.run_no = d.run_no AND c.cum_pos + c.cum_neg >= ceil(d.d * (d.p + d.n) / 10.0) GROUP BY d.eval_id, d.run_no, d.d, d.p, d.n) "
    "SELECT x.eval_id, x.run_no, m.model, x.d::INT AS d, x.n_taken::BIGINT AS n_taken, c.cum_pos::BIGINT AS positives_taken, "
    "CASE WHEN x.p > 0 THEN c.cum_pos / x.p END AS gain, "
    "CASE WHEN x.p > 0 THEN (c.cum_pos / x.n_taken) / (x.p / (x.p + x.n)) END AS lift "
    "FROM x JOIN c ON c.eval_id = x.eval_id AND c.run_no = x.run_no AND c.cum_pos + c.cum_neg = x.n_taken JOIN m ON m.eval_id = x.eval_id"
)

COMPARE_EVALUATIONS_PAIRED_SQL = (
    "WITH s AS (SELECT eval_id, event_id, model, coalesce(prediction = label, false) AS ok FROM scored_events WHERE label IS NOT NULL) "
    "SELECT *, (only_a_right - only_b_right) / sqrt(nullif(only_a_right + only_b_right, 0)) AS z FROM ("
    "SELECT a.eval_id AS eval_a, b.eval_id AS eval_b, min(a.model) AS model_a, min(b.model) AS model_b, count(*)::BIGINT AS n, "
    "count(*) FILTER (WHERE a.ok AND NOT b.ok)::BIGINT AS only_a_right, count(*) FILTER (WHERE b.ok AND NOT a.ok)::BIGINT AS only_b_right "
    "FROM s a JOIN s b ON a.event_id = b.event_id AND a.eval_id < b.eval_id GROUP BY a.eval_id, b.eval_id)"
)
