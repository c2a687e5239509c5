"""Profile jobs over the labelled collisions table.

Each job is a function of ``(spark, data_dir)``.  Where a job's result can be
stated in plain SQL, the statement sits beside it as ``<NAME>_SQL`` (DuckDB
dialect, tables as views under their names) so tests can compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelwise.functions.columns import FEATURES, LABEL
from labelwise.jobs.tables import collisions
from labelwise.operators import profile

_UNPIVOT_ALL = (
    "SELECT * FROM (SELECT {cols}, " + ", ".join(FEATURES) + " FROM collisions) "
    "UNPIVOT INCLUDE NULLS (v FOR feature IN (" + ", ".join(FEATURES) + "))"
)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the labelled table, repeats and rows with nulls included."""
    return profile.row_count(collisions(spark, data_dir, ["event_id"]))


ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n_rows FROM collisions"


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label value, null labels as one group, in ascending label order."""
    return profile.class_counts(collisions(spark, data_dir, [LABEL]))


CLASS_COUNTS_SQL = "SELECT label, count(*)::BIGINT AS count FROM collisions GROUP BY label ORDER BY label NULLS FIRST"


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label and their fraction of all rows (the data-quality report)."""
    return profile.class_distribution(collisions(spark, data_dir, [LABEL]))


CLASS_DISTRIBUTION_SQL = (
    "SELECT label, count(*)::BIGINT AS count, count(*)::DOUBLE / (SELECT count(*) FROM collisions) AS percent "
    "FROM collisions GROUP BY label"
)


def class_distribution_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and shares within each data-taking run."""
    return profile.class_distribution_by(collisions(spark, data_dir, ["run_no", LABEL]), "run_no")


CLASS_DISTRIBUTION_BY_RUN_SQL = (
    "SELECT run_no, label, count(*)::BIGINT AS count, "
    "count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY run_no) AS share "
    "FROM collisions GROUP BY run_no, label"
)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation, min and max of every feature over all rows."""
    return profile.feature_summary(collisions(spark, data_dir, FEATURES))


FEATURE_SUMMARY_SQL = (
    "SELECT feature, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max FROM ("
    + _UNPIVOT_ALL.format(cols="event_id")
    + ") GROUP BY feature"
)


def feature_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of every feature within each label value."""
    return profile.feature_summary_by(collisions(spark, data_dir, [LABEL] + FEATURES), LABEL)


FEATURE_SUMMARY_BY_CLASS_SQL = (
    "SELECT label, feature, avg(v) AS mean, stddev_samp(v) AS std FROM ("
    + _UNPIVOT_ALL.format(cols="label")
    + ") GROUP BY label, feature"
)


def feature_summary_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample deviation of finite values per run and feature, to track drift."""
    return profile.finite_summary_by(collisions(spark, data_dir, ["run_no"] + FEATURES), "run_no")


FEATURE_SUMMARY_BY_RUN_SQL = (
    "SELECT run_no, feature, count(w)::BIGINT AS n, avg(w) AS mean, stddev_samp(w) AS std FROM ("
    "SELECT run_no, feature, CASE WHEN isfinite(v) THEN v END AS w FROM ("
    + _UNPIVOT_ALL.format(cols="run_no")
    + ")) GROUP BY run_no, feature"
)


def feature_invalid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, NaN, +inf, -inf and finite counts per feature."""
    return profile.feature_invalid_counts(collisions(spark, data_dir, FEATURES))


FEATURE_INVALID_COUNTS_SQL = (
    "SELECT feature, count(*) FILTER (WHERE v IS NULL)::BIGINT AS n_null, "
    "count(*) FILTER (WHERE isnan(v))::BIGINT AS n_nan, "
    "count(*) FILTER (WHERE v = 'inf'::DOUBLE)::BIGINT AS n_pos_inf, "
    "count(*) FILTER (WHERE v = '-inf'::DOUBLE)::BIGINT AS n_neg_inf, "
    "count(*) FILTER (WHERE isfinite(v))::BIGINT AS n_finite FROM ("
    + _UNPIVOT_ALL.format(cols="event_id")
    + ") GROUP BY feature"
)


def data_quality_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects per source shard: missing labels, null/NaN/infinite features, repeated events."""
    df = collisions(spark, data_dir, ["shard", "event_id", LABEL] + FEATURES)
    return profile.data_quality_by(df, "shard", "event_id")


_ANY_NULL = " OR ".join(f"{f} IS NULL" for f in FEATURES)
_ANY_NAN = " OR ".join(f"isnan({f})" for f in FEATURES)
_ANY_INF = " OR ".join(f"isinf({f})" for f in FEATURES)
DATA_QUALITY_BY_SHARD_SQL = (
    "SELECT shard, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE label IS NULL)::BIGINT AS n_null_label, "
    f"count(*) FILTER (WHERE {_ANY_NULL})::BIGINT AS n_null_feature, "
    f"count(*) FILTER (WHERE coalesce({_ANY_NAN}, false))::BIGINT AS n_nan_feature, "
    f"count(*) FILTER (WHERE coalesce({_ANY_INF}, false))::BIGINT AS n_inf_feature, "
    "(count(*) - count(DISTINCT event_id))::BIGINT AS n_repeated FROM collisions GROUP BY shard"
)


def late_rows_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows, rows arriving over a day late, largest delay, event-time span."""
    df = collisions(spark, data_dir, ["run_no", "recorded_at", "arrived_at"])
    return profile.late_rows_by(df, "run_no", "recorded_at", "arrived_at")


LATE_ROWS_BY_RUN_SQL = (
    "SELECT run_no, count(*)::BIGINT AS n_rows, "
    "count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(recorded_at) > 86400000000)::BIGINT AS n_late, "
    "floor(max(epoch_us(arrived_at) - epoch_us(recorded_at)) / 1000000)::BIGINT AS max_delay_seconds, "
    "min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded FROM collisions GROUP BY run_no"
)


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins per feature between its finite minimum and maximum."""
    return profile.feature_histogram(collisions(spark, data_dir, FEATURES), FEATURES, 20)


FEATURE_HISTOGRAM_SQL = (
    "WITH v AS (SELECT feature, v FROM (" + _UNPIVOT_ALL.format(cols="event_id") + ") WHERE isfinite(v)), "
    "r AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM v GROUP BY feature), "
    "b AS (SELECT v.feature, CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor(20.0 * (v.v - r.lo) / (r.hi - r.lo)), 19) END::INT AS bin "
    "FROM v JOIN r USING (feature)), "
    "c AS (SELECT feature, bin, count(*) AS n FROM b GROUP BY feature, bin), "
    "g AS (SELECT feature, lo, hi, unnest(range(0, 20)) AS bin FROM r) "
    "SELECT g.feature, g.bin::INT AS bin, g.lo + g.bin * (g.hi - g.lo) / 20.0 AS lower, "
    "g.lo + (g.bin + 1) * (g.hi - g.lo) / 20.0 AS upper, coalesce(c.n, 0)::BIGINT AS count "
    "FROM g LEFT JOIN c ON g.feature = c.feature AND g.bin = c.bin"
)


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of every feature, one pass."""
    return profile.feature_quantiles(collisions(spark, data_dir, FEATURES), FEATURES)


def feature_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct finite values per feature, exact when small."""
    return profile.feature_distinct(collisions(spark, data_dir, FEATURES), FEATURES)


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each feature with the label over finite pairs."""
    return profile.feature_label_correlation(collisions(spark, data_dir, [LABEL] + FEATURES), FEATURES)


FEATURE_LABEL_CORRELATION_SQL = (
    "SELECT feature, count(*) FILTER (WHERE ok)::BIGINT AS n, "
    "CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN corr(x, y) END AS corr FROM ("
    "SELECT feature, coalesce(isfinite(v) AND isfinite(label), false) AS ok, "
    "CASE WHEN isfinite(v) AND isfinite(label) THEN v END AS x, CASE WHEN isfinite(v) AND isfinite(label) THEN label END AS y FROM ("
    + _UNPIVOT_ALL.format(cols="label")
    + ")) GROUP BY feature"
)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of all 153 feature pairs over rows where both are finite."""
    return profile.feature_correlation_matrix(collisions(spark, data_dir, FEATURES), FEATURES)


_PAIRS = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i + 1 :]]
FEATURE_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*)::BIGINT AS n, "
    f"CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN corr({a}, {b}) END AS corr "
    f"FROM collisions WHERE isfinite({a}) AND isfinite({b})"
    for a, b in _PAIRS
)


def class_separation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by the distance between class means over the pooled deviation."""
    return profile.class_separation(collisions(spark, data_dir, [LABEL] + FEATURES), FEATURES)


CLASS_SEPARATION_RANKING_SQL = (
    "WITH s AS (SELECT feature, avg(CASE WHEN label = 0 THEN w END) AS mean0, avg(CASE WHEN label = 1 THEN w END) AS mean1, "
    "stddev_samp(w) AS std FROM (SELECT label, feature, CASE WHEN isfinite(v) THEN v END AS w FROM ("
    + _UNPIVOT_ALL.format(cols="label")
    + ") WHERE label IN (0, 1)) GROUP BY feature), "
    "t AS (SELECT *, CASE WHEN std > 0 THEN abs(mean1 - mean0) / std END AS separation, "
    "CAST(substr(feature, 2) AS INT) AS position FROM s) "
    "SELECT feature, mean0, mean1, std, separation, "
    "row_number() OVER (ORDER BY separation DESC NULLS LAST, position)::INT AS rank FROM t"
)


def feature_drift_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and feature: population stability index and KS distance of the run against all runs."""
    return profile.feature_drift_by(collisions(spark, data_dir, ["run_no"] + FEATURES), "run_no", FEATURES, 20)


FEATURE_DRIFT_BY_RUN_SQL = (
    "WITH v AS (SELECT run_no, feature, v FROM (" + _UNPIVOT_ALL.format(cols="run_no") + ") WHERE isfinite(v)), "
    "r AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM v GROUP BY feature), "
    "b AS (SELECT v.run_no, v.feature, CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor(20.0 * (v.v - r.lo) / (r.hi - r.lo)), 19) END::INT AS bin "
    "FROM v JOIN r USING (feature)), "
    "a AS (SELECT feature, bin, count(*) AS call FROM b GROUP BY feature, bin), "
    "q AS (SELECT feature, bin, call / sum(call) OVER (PARTITION BY feature) AS q FROM a), "
    "g AS (SELECT run_no, feature, count(*) AS n FROM b GROUP BY run_no, feature), "
    "c AS (SELECT run_no, feature, bin, count(*) AS c FROM b GROUP BY run_no, feature, bin), "
    "allbins AS (SELECT g.run_no, g.feature, g.n, q.bin, q.q, coalesce(c.c, 0) / g.n AS p FROM g JOIN q ON q.feature = g.feature "
    "LEFT JOIN c ON c.run_no = g.run_no AND c.feature = g.feature AND c.bin = q.bin), "
    "cum AS (SELECT *, sum(p) OVER (PARTITION BY run_no, feature ORDER BY bin) AS cp, "
    "sum(q) OVER (PARTITION BY run_no, feature ORDER BY bin) AS cq FROM allbins) "
    "SELECT run_no, feature, max(n)::BIGINT AS n, "
    "sum((greatest(p, 1e-6) - greatest(q, 1e-6)) * ln(greatest(p, 1e-6) / greatest(q, 1e-6))) AS psi, "
    "max(abs(cp - cq)) AS ks_distance FROM cum GROUP BY run_no, feature"
)
