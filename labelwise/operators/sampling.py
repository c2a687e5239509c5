"""Head samples, Bernoulli samples and train/test splits.

Keyed variants decide membership from ``uniform(salt, key)``, a hash of the
row key, so the result does not depend on partitioning or on the engine and
repeats of a key always go together.  Seeded variants use Spark's random
streams, as a plain ``sample``/``randomSplit`` would, and are only
reproducible for an identical partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelwise.functions.columns import LABEL
from labelwise.functions.hashing import SPLIT_SALT, STRAT_SALT, uniform


def head_sample(df: DataFrame, n: int = 200_000, order_by: Sequence[str] | str | None = None, seed: int = 42) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (any ``n`` rows without an order).

    An ordered limit is planned as a per-partition top-n merged in one task,
    which moves n rows per partition.  To keep that bounded by about n rows,
    rows are first restricted to those whose whole sort key (compared as a
    struct, so a hot leading value is split by the next column) is at or
    below a cut-off.  The cut-off is read from a small Bernoulli sample of the
    keys and checked with an exact count, doubling the target until at least
    n rows pass, so the result is exactly the ordered head.
    """
    if order_by is None:
        return df.limit(n)
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    total = df.count()
    if total <= n:
        return df
    sort_key = F.struct(*[F.col(c) for c in cols])
    types = {f.name: f.dataType for f in df.schema.fields}
    candidates = df
    share = min(1.0, 1.5 * n / total)
    while share < 1.0:
        expected = share * total
        rate = min(1.0, 2000.0 / expected)
        keys = df.select(sort_key.alias("_k"))
        if rate < 1.0:
            keys = keys.sample(False, rate, seed)
        cut = keys.orderBy("_k").limit(max(1, int(math.ceil(expected * rate)))).agg(F.max("_k").alias("_k")).first()["_k"]
        if cut is None:
            break
        bound = F.struct(*[F.lit(cut[c]).cast(types[c]).alias(c) for c in cols])
        kept = df.where(sort_key <= bound)
        if kept.count() >= n:
            candidates = kept
            break
        share = min(1.0, share * 2.0)
    return candidates.orderBy(*cols).limit(n)


def bernoulli_sample(
    df: DataFrame, fraction: float = 0.2, seed: int = 42, key: str | None = None, salt: str = "fit"
) -> DataFrame:
    """Keep each row independently with probability ``fraction``, without replacement.

    With ``key`` the choice is a hash threshold and repeatable anywhere;
    without it, Spark's seeded sampler is used.
    """
    if key is not None:
        return df.where(uniform(salt, key) < F.lit(fraction))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def keyed_side(df: DataFrame, key: str = "event_id", test_fraction: float = 0.2, salt: str = SPLIT_SALT, side: str = "side") -> DataFrame:
    """Add ``side`` = 'test' when uniform(salt, key) < test_fraction, else 'train'."""
    return df.withColumn(side, F.when(uniform(salt, key) < F.lit(test_fraction), "test").otherwise("train"))


def random_side(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, side: str = "side") -> DataFrame:
    """Add a seeded, unstratified random ``side`` in one pass over the rows.

    Equivalent in distribution to ``randomSplit([1 - f, f], seed)`` but reads
    the input once and needs no per-partition sort.
    """
    return df.withColumn(side, F.when(F.rand(seed) < F.lit(test_fraction), "test").otherwise("train"))


def split_by_side(df: DataFrame, side: str = "side") -> tuple[DataFrame, DataFrame]:
    return df.where(F.col(side) == "train").drop(side), df.where(F.col(side) == "test").drop(side)


def train_test_split(
    df: DataFrame, test_fraction: float = 0.2, seed: int = 42, key: str | None = None, salt: str = SPLIT_SALT
) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive, unstratified (train, test) split of approximate sizes.

    With ``key`` the side comes from the key hash and is the same on any
    cluster; without it, from a seeded random number per row.
    """
    sided = keyed_side(df, key, test_fraction, salt) if key is not None else random_side(df, test_fraction, seed)
    return split_by_side(sided)


def largest_remainder_quotas(class_counts: dict, test_fraction: float) -> dict:
    """Test rows per class: ceil(f * n) in total, shared by largest remainder.

    Each class first gets floor(t * n_c / n); the units left go one each to
    the classes with the largest fractional parts, ties to the smaller label.
    Exact integer arithmetic throughout.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    t = math.ceil(Fraction(str(test_fraction)) * n)
    base = {c: (t * m) // n for c, m in class_counts.items()}
    rest = {c: (t * m) % n for c, m in class_counts.items()}
    left = t - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-rest[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(
    df: DataFrame,
    label: str = LABEL,
    key: str = "event_id",
    test_fraction: float = 0.2,
    salt: str = STRAT_SALT,
    buckets: int = 1 << 16,
    side: str = "side",
) -> DataFrame:
    """Exact-size split keeping class shares, one row per distinct key with a label.

    Within each class its quota of rows with the smallest (uniform(salt, key),
    key) go to test.  Rows fall into ``buckets`` ordered hash buckets; one
    aggregation counts rows per (class, bucket), which gives the class sizes
    and locates the single bucket per class where the quota ends.  Only the
    rows of that bucket are ranked, so no class is ever sorted as a whole and
    the driver sees at most classes x ``buckets`` counts.
    """
    spark = df.sparkSession
    rows = df.where(F.col(label).isNotNull()).dropDuplicates([key]).withColumn("_u", uniform(salt, key))
    rows = rows.withColumn("_b", F.least(F.floor(F.col("_u") * buckets).cast("int"), F.lit(buckets - 1)))
    by_class: dict = {}
    for r in rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("n")).collect():
        by_class.setdefault(r[label], []).append((r["_b"], r["n"]))
    quotas = largest_remainder_quotas({c: sum(n for _, n in v) for c, v in by_class.items()}, test_fraction)
    cut = []
    for c, quota in quotas.items():
        before, boundary, remaining = 0, -1, 0
        for b, n in sorted(by_class[c]):
            if quota <= 0:
                break
            if before + n >= quota:
                boundary, remaining = b, quota - before
                break
            before += n
        cut.append((float(c), boundary, remaining))
    cuts = spark.createDataFrame(cut, f"{label} double, _cut int, _remaining bigint")
    tagged = rows.join(F.broadcast(cuts), label)
    inner = tagged.where(F.col("_b") != F.col("_cut")).withColumn(
        side, F.when(F.col("_b") < F.col("_cut"), "test").otherwise("train")
    )
    rank = F.row_number().over(Window.partitionBy(label).orderBy("_u", key))
    edge = (
        tagged.where(F.col("_b") == F.col("_cut"))
        .withColumn("_r", rank)
        .withColumn(side, F.when(F.col("_r") <= F.col("_remaining"), "test").otherwise("train"))
        .drop("_r")
    )
    return inner.unionByName(edge).drop("_u", "_b", "_cut", "_remaining")
