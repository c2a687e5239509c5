"""Validation, sampling, splitting and scaling jobs over the labelled table.

Keyed choices use u(salt) = h / 2^32, h the unsigned value of the first 8 hex
digits of md5(salt + ':' + event_id); salts 'fit', 'split' and 'strat' keep
the fitting sample, the split and the stratification independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.functions.columns import FEATURES, LABEL
from labelwise.functions.hashing import FIT_SALT, SPLIT_SALT, STRAT_SALT
from labelwise.jobs.tables import collisions
from labelwise.operators import profile, sampling, scaling, validate
from labelwise.plans import prepare as prep
from labelwise.sources.storage import output_path, scratch_path

COLUMNS = ["event_id", "run_no", "shard", "recorded_at", "arrived_at", LABEL] + FEATURES


def _u(salt: str) -> str:
    """DuckDB form of the keyed uniform value."""
    return f"(('0x' || substr(md5('{salt}:' || CAST(event_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


_FINITE = " AND ".join(f"isfinite({f})" for f in FEATURES)
_USABLE = f"label IN (0, 1) AND {_FINITE}"
_PRESENT = " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in FEATURES)
_ALL_COLUMNS = ", ".join(COLUMNS)


def validate_feature_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature columns found by name ('f' + digits) with their positions; raises on a bad schema."""
    found = validate.validate_feature_schema(collisions(spark, data_dir).columns)
    return spark.createDataFrame(found, "feature string, position int")


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose features are all present and not NaN (infinities and null labels kept)."""
    return validate.drop_invalid(collisions(spark, data_dir, COLUMNS))


DROP_INVALID_ROWS_SQL = f"SELECT {_ALL_COLUMNS} FROM collisions WHERE {_PRESENT}"


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """event_id, label and the ordered array of the 18 features, for rows a model can read."""
    df = collisions(spark, data_dir, ["event_id", LABEL] + FEATURES)
    return validate.assemble(df).select("event_id", LABEL, "features")


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 200,000 rows by event_id, written as its own Parquet table and read back."""
    sample = sampling.head_sample(collisions(spark, data_dir, COLUMNS), 200_000, "event_id")
    path = scratch_path(spark, "head_sample")
    sample.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


HEAD_SAMPLE_SQL = f"SELECT {_ALL_COLUMNS} FROM collisions ORDER BY event_id LIMIT 200000"


def bernoulli_sample_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with u('fit') < 0.2, all repeats of an event together."""
    return sampling.bernoulli_sample(collisions(spark, data_dir, COLUMNS), 0.2, key="event_id", salt=FIT_SALT)


BERNOULLI_SAMPLE_KEYED_SQL = f"SELECT {_ALL_COLUMNS} FROM collisions WHERE {_u('fit')} < 0.2"


def bernoulli_sample_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random 20% sample without replacement, as the study samples for fitting."""
    return sampling.bernoulli_sample(collisions(spark, data_dir, COLUMNS), 0.2, seed=42)


def train_test_split_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side of every distinct event: 'test' when u('split') < 0.2."""
    events = collisions(spark, data_dir, ["event_id"]).distinct()
    return sampling.keyed_side(events, "event_id", 0.2, SPLIT_SALT)


TRAIN_TEST_SPLIT_KEYED_SQL = (
    f"SELECT event_id, CASE WHEN {_u('split')} < 0.2 THEN 'test' ELSE 'train' END AS side FROM (SELECT DISTINCT event_id FROM collisions)"
)


def random_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded unstratified 80/20 split of rows, sizes approximate."""
    return sampling.random_side(collisions(spark, data_dir, ["event_id"]), 0.2, seed=42)


def stratified_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-size 80/20 split of distinct labelled events keeping class shares."""
    df = collisions(spark, data_dir, ["event_id", LABEL])
    return sampling.stratified_split(df, LABEL, "event_id", 0.2, STRAT_SALT).select("event_id", LABEL, "side")


STRATIFIED_SPLIT_EXACT_SQL = (
    "WITH e AS (SELECT event_id, min(label) AS label FROM collisions WHERE label IS NOT NULL GROUP BY event_id), "
    "n AS (SELECT count(*) AS n, ceil(0.2 * count(*))::BIGINT AS t FROM e), "
    "c AS (SELECT label, count(*) AS nc FROM e GROUP BY label), "
    "b AS (SELECT c.label, (n.t * c.nc) // n.n AS base, (n.t * c.nc) % n.n AS rest, n.t FROM c, n), "
    "r AS (SELECT *, row_number() OVER (ORDER BY rest DESC, label) AS k, t - sum(base) OVER () AS lft FROM b), "
    "q AS (SELECT label, base + CASE WHEN k <= lft THEN 1 ELSE 0 END AS quota FROM r), "
    f"o AS (SELECT e.event_id, e.label, row_number() OVER (PARTITION BY e.label ORDER BY {_u('strat')}, e.event_id) AS rn FROM e) "
    "SELECT o.event_id, o.label, CASE WHEN o.rn <= q.quota THEN 'test' ELSE 'train' END AS side FROM o JOIN q USING (label)"
)


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and shares on each side of the keyed 80/20 split."""
    sided = sampling.keyed_side(collisions(spark, data_dir, ["event_id", LABEL]), "event_id", 0.2, SPLIT_SALT)
    return profile.class_distribution_by(sided, "side", LABEL).select("side", LABEL, "count", "share")


SPLIT_CLASS_BALANCE_SQL = (
    f"WITH s AS (SELECT CASE WHEN {_u('split')} < 0.2 THEN 'test' ELSE 'train' END AS side, label FROM collisions) "
    "SELECT side, label, count(*)::BIGINT AS count, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY side) AS share "
    "FROM s GROUP BY side, label"
)


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.usable_rows(collisions(spark, data_dir, ["event_id", LABEL] + FEATURES))


def fit_std_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of every feature over usable rows."""
    return scaling.fit_std(_usable(spark, data_dir), FEATURES)


_FIT_STD = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, count(*)::BIGINT AS n, stddev_samp({f}) AS std FROM usable" for f in FEATURES
)
FIT_STD_SCALER_SQL = f"WITH usable AS (SELECT * FROM collisions WHERE {_USABLE}) " + _FIT_STD


def std_scale_uncentred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable row's features divided by their fitted deviation, not centred."""
    usable = _usable(spark, data_dir)
    fitted = scaling.params(scaling.fit_std(usable, FEATURES))
    return scaling.std_scale(usable, fitted, FEATURES).select("event_id", LABEL, "scaled")


def fit_preprocessor_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred scaler fitted on the repeatable 20% sample u('fit') < 0.2 of usable rows."""
    return prep.fit_scaler_sample(collisions(spark, data_dir, ["event_id", LABEL] + FEATURES))


FIT_PREPROCESSOR_SAMPLE_SQL = f"WITH usable AS (SELECT * FROM collisions WHERE {_USABLE} AND {_u('fit')} < 0.2) " + _FIT_STD


def fit_zscore_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation per feature over the training side only."""
    sided = sampling.keyed_side(_usable(spark, data_dir), "event_id", 0.2, SPLIT_SALT)
    train = sided.where(F.col("side") == "train")
    return scaling.fit_zscore(train, FEATURES)


FIT_ZSCORE_TRAIN_SQL = f"WITH usable AS (SELECT * FROM collisions WHERE {_USABLE} AND {_u('split')} >= 0.2) " + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, count(*)::BIGINT AS n, avg({f}) AS mean, stddev_pop({f}) AS std FROM usable" for f in FEATURES
)


def zscore_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides centred and scaled with parameters fitted on the training side alone."""
    sided = sampling.keyed_side(_usable(spark, data_dir), "event_id", 0.2, SPLIT_SALT)
    fitted = scaling.params(scaling.fit_zscore(sided.where(F.col("side") == "train"), FEATURES))
    return scaling.zscore(sided, fitted, FEATURES).select("event_id", LABEL, "side", "scaled")


def prepare_scaled_split(
    spark: SparkSession, data_dir: str, prepared_path: str | None = None, files: int = 32
) -> DataFrame:
    """Validated, scaled and split usable rows; train and test written as separate tables below the new ``prepared_path``."""
    path = prepared_path or output_path(spark, "prepared")
    _, written = prep.prepare(collisions(spark, data_dir, COLUMNS), path, FEATURES, partitions=files)
    return written


# Fixed logistic model: intercept and the non-zero coefficients.
FIXED_INTERCEPT = -4.0
FIXED_COEFFICIENTS = {"f1": 1.2, "f7": 1.0, "f12": 0.8, "f9": 0.6, "f13": -0.5}


def fixed_margin() -> F.Column:
    m = F.lit(FIXED_INTERCEPT)
    for f, w in FIXED_COEFFICIENTS.items():
        m = m + F.lit(w) * F.col(f)
    return m


def score_fixed_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score usable rows with the fixed logistic model: margin, probability, class."""
    from labelwise.operators.models import score_margin

    return score_margin(_usable(spark, data_dir), fixed_margin()).select(
        "event_id", LABEL, "margin", "score", "prediction", "probability"
    )


_MARGIN = "-4.0 + 1.2 * f1 + 1.0 * f7 + 0.8 * f12 + 0.6 * f9 - 0.5 * f13"
SCORE_FIXED_LOGISTIC_SQL = (
    f"SELECT event_id, label, m AS margin, 1 / (1 + exp(-m)) AS score, CASE WHEN 1 / (1 + exp(-m)) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction, "
    f"[1 - 1 / (1 + exp(-m)), 1 / (1 + exp(-m))] AS probability FROM (SELECT *, {_MARGIN} AS m FROM collisions WHERE {_USABLE})"
)


# Reference SQL for the array-valued jobs (element order f1..f18).
_FEATURE_LIST = ", ".join(FEATURES)
ASSEMBLE_FEATURES_SQL = f"SELECT event_id, label, [{_FEATURE_LIST}] AS features FROM collisions WHERE {_PRESENT}"
_STD = ", ".join(f"stddev_samp({f}) AS s_{f}" for f in FEATURES)
_SCALED = ", ".join(f"CASE WHEN s_{f} = 0 THEN 0.0 ELSE {f} / s_{f} END" for f in FEATURES)
STD_SCALE_UNCENTRED_SQL = (
    f"WITH u AS (SELECT * FROM collisions WHERE {_USABLE}), s AS (SELECT {_STD} FROM u) "
    f"SELECT event_id, label, [{_SCALED}] AS scaled FROM u, s"
)
PREPARE_SCALED_SPLIT_SQL = (
    f"WITH u AS (SELECT * FROM collisions WHERE {_USABLE}), s AS (SELECT {_STD} FROM u WHERE {_u('fit')} < 0.2) "
    f"SELECT event_id, label, CASE WHEN {_u('split')} < 0.2 THEN 'test' ELSE 'train' END AS side, [{_SCALED}] AS scaled_features FROM u, s"
)
_Z = ", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in FEATURES)
_ZSCALED = ", ".join(f"({f} - m_{f}) / CASE WHEN s_{f} = 0 THEN 1.0 ELSE s_{f} END" for f in FEATURES)
ZSCORE_TRANSFORM_SQL = (
    f"WITH u AS (SELECT *, CASE WHEN {_u('split')} < 0.2 THEN 'test' ELSE 'train' END AS side FROM collisions WHERE {_USABLE}), "
    f"z AS (SELECT {_Z} FROM u WHERE side = 'train') SELECT event_id, label, side, [{_ZSCALED}] AS scaled FROM u, z"
)
