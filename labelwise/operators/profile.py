"""Profiles of a labelled table: class mix, per-feature statistics, defects.

Every profile is one or two hash aggregations with map-side partial
aggregation, so a skewed run, shard or label value only adds rows to a
partial buffer, never a whole group to one task.  Wide per-feature
statistics are aggregated first and reshaped to long form afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelwise.functions.columns import FEATURES, INF, LABEL, binary_label, finite_or_null, is_finite
from labelwise.operators.reshape import stat_name, stats_to_long


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def class_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value (null is its own group), in ascending label order."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("count")).orderBy(F.col(label).asc_nulls_first())


def class_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label and their share of all rows, as a fraction in [0, 1].

    The total comes from a window over the few aggregated rows, so the table
    is scanned once.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(label, "count", (F.col("count") / total).alias("percent"))


def class_distribution_by(df: DataFrame, group: str, label: str = LABEL, share: str = "share") -> DataFrame:
    """Label counts within each value of ``group`` and their share of the group."""
    counts = df.groupBy(group, label).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(group))
    return counts.select(group, label, "count", (F.col("count") / total).alias(share))


def feature_summary(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Mean, sample deviation, min and max per feature, with SQL null/NaN rules."""
    aggs = []
    for f in features:
        aggs += [
            F.avg(f).alias(stat_name(f, "mean")),
            F.stddev_samp(f).alias(stat_name(f, "std")),
            F.min(f).alias(stat_name(f, "min")),
            F.max(f).alias(stat_name(f, "max")),
        ]
    wide = df.agg(*aggs)
    return stats_to_long(wide, [], features, ["mean", "std", "min", "max"]).drop("position")


def class_profiles(df: DataFrame, label: str = LABEL, features: Sequence[str] = FEATURES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Class distribution, overall summary and per-class summary from one aggregation.

    Rows are grouped by label once; each group gives its row count and, per
    feature, the count, mean, population variance, minimum and maximum of its
    non-null values.  The per-class table comes straight from those moments;
    the overall one pools them (pairwise update of means and second moments;
    NaN and infinities propagate as in SQL).  Only a few rows per label reach
    the driver.
    """
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in features:
        aggs += [
            F.count(f).alias(stat_name(f, "n")),
            F.avg(f).alias(stat_name(f, "mean")),
            F.var_pop(f).alias(stat_name(f, "var")),
            F.min(f).alias(stat_name(f, "min")),
            F.max(f).alias(stat_name(f, "max")),
        ]
    groups = df.groupBy(label).agg(*aggs).collect()
    total = sum(g["_rows"] for g in groups)
    dist = [(g[label], g["_rows"], g["_rows"] / total) for g in groups]

    def sample_std(n: int, m2: float) -> float | None:
        if n < 2:
            return None
        v = m2 / (n - 1)
        return v**0.5 if v == v and v >= 0 else float("nan")

    by_class, overall = [], []
    for f in features:
        n_all, mean_all, m2_all = 0, None, 0.0
        lo = hi = None
        for g in groups:
            n = g[stat_name(f, "n")]
            mean, var = g[stat_name(f, "mean")], g[stat_name(f, "var")]
            m2 = var * n if var is not None else None
            by_class.append((g[label], f, mean, sample_std(n, m2) if m2 is not None else None))
            if n == 0:
                continue
            if mean_all is None:
                n_all, mean_all, m2_all = n, mean, m2
            else:
                nn = n_all + n
                d = mean - mean_all
                m2_all = m2_all + m2 + d * d * n_all * n / nn
                finite = math.isfinite(mean) and math.isfinite(mean_all)
                mean_all = mean_all + d * n / nn if finite else mean_all + mean
                n_all = nn
            gmin, gmax = g[stat_name(f, "min")], g[stat_name(f, "max")]
            lo = gmin if lo is None else _sql_min(lo, gmin)
            hi = gmax if hi is None else _sql_max(hi, gmax)
        overall.append((f, mean_all, sample_std(n_all, m2_all) if mean_all is not None else None, lo, hi))
    label_type = df.schema[label].dataType.simpleString()
    return (
        spark.createDataFrame(dist, f"{label} {label_type}, count bigint, percent double"),
        spark.createDataFrame(overall, "feature string, mean double, std double, min double, max double"),
        spark.createDataFrame(by_class, f"{label} {label_type}, feature string, mean double, std double"),
    )


def _is_nan(x: float) -> bool:
    return x != x


def _sql_min(a: float, b: float) -> float:
    """Minimum with NaN above every number, as Spark and SQL order it."""
    if _is_nan(a):
        return b
    if _is_nan(b):
        return a
    return min(a, b)


def _sql_max(a: float, b: float) -> float:
    if _is_nan(a) or _is_nan(b):
        return float("nan")
    return max(a, b)


def feature_summary_by(df: DataFrame, group: str, features: Sequence[str] = FEATURES) -> DataFrame:
    """Mean and sample deviation per value of ``group`` and feature, long form."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(stat_name(f, "mean")), F.stddev_samp(f).alias(stat_name(f, "std"))]
    wide = df.groupBy(group).agg(*aggs)
    return stats_to_long(wide, [group], features, ["mean", "std"]).drop("position")


def finite_summary_by(df: DataFrame, group: str, features: Sequence[str] = FEATURES) -> DataFrame:
    """Count, mean and sample deviation of finite values per group and feature."""
    aggs = []
    for f in features:
        v = finite_or_null(f)
        aggs += [
            F.count(v).alias(stat_name(f, "n")),
            F.avg(v).alias(stat_name(f, "mean")),
            F.stddev_samp(v).alias(stat_name(f, "std")),
        ]
    wide = df.groupBy(group).agg(*aggs)
    return stats_to_long(wide, [group], features, ["n", "mean", "std"]).drop("position")


def feature_invalid_counts(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Null, NaN, +inf, -inf and finite counts per feature; they sum to the row count."""
    aggs = []
    for f in features:
        c = F.col(f)
        aggs += [
            F.count_if(c.isNull()).alias(stat_name(f, "n_null")),
            F.count_if(F.isnan(c)).alias(stat_name(f, "n_nan")),
            F.count_if(c == F.lit(INF)).alias(stat_name(f, "n_pos_inf")),
            F.count_if(c == F.lit(-INF)).alias(stat_name(f, "n_neg_inf")),
            F.count_if(is_finite(c)).alias(stat_name(f, "n_finite")),
        ]
    wide = df.agg(*aggs)
    return stats_to_long(wide, [], features, ["n_null", "n_nan", "n_pos_inf", "n_neg_inf", "n_finite"]).drop("position")


def _any(cols: Sequence[F.Column]) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(c, F.lit(False))
    return cond


def data_quality_by(df: DataFrame, group: str, key: str, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Defect counts per ``group``: missing labels, null/NaN/infinite features, repeated keys.

    Two-level aggregation: first per (group, key), which spreads a large group
    over many tasks, then per group.
    """
    row_flags = df.select(
        group,
        key,
        F.col(label).isNull().cast("int").alias("null_label"),
        _any([F.col(f).isNull() for f in features]).cast("int").alias("null_feature"),
        _any([F.isnan(f) for f in features]).cast("int").alias("nan_feature"),
        _any([F.abs(F.col(f)) == F.lit(INF) for f in features]).cast("int").alias("inf_feature"),
    )
    per_key = row_flags.groupBy(group, key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("null_label").alias("null_label"),
        F.sum("null_feature").alias("null_feature"),
        F.sum("nan_feature").alias("nan_feature"),
        F.sum("inf_feature").alias("inf_feature"),
    )
    return per_key.groupBy(group).agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.sum("null_label").cast("bigint").alias("n_null_label"),
        F.sum("null_feature").cast("bigint").alias("n_null_feature"),
        F.sum("nan_feature").cast("bigint").alias("n_nan_feature"),
        F.sum("inf_feature").cast("bigint").alias("n_inf_feature"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("n_repeated"),
    )


def late_rows_by(df: DataFrame, group: str, event_time: str, arrival_time: str, late_after_seconds: int = 24 * 3600) -> DataFrame:
    """Per group: rows, rows arriving more than ``late_after_seconds`` after their event, largest delay."""
    delay_us = F.unix_micros(arrival_time) - F.unix_micros(event_time)
    return (
        df.select(group, event_time, delay_us.alias("_delay_us"))
        .groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("_delay_us") > F.lit(late_after_seconds * 1_000_000)).alias("n_late"),
            F.floor(F.max("_delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
            F.min(event_time).alias("first_recorded"),
            F.max(event_time).alias("last_recorded"),
        )
    )


def finite_ranges(df: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, tuple[float | None, float | None]]:
    """Finite minimum and maximum of each feature (a small driver-side result)."""
    aggs = []
    for f in features:
        v = finite_or_null(f)
        aggs += [F.min(v).alias(stat_name(f, "lo")), F.max(v).alias(stat_name(f, "hi"))]
    row = df.agg(*aggs).first()
    return {f: (row[stat_name(f, "lo")], row[stat_name(f, "hi")]) for f in features}


def feature_histogram(df: DataFrame, features: Sequence[str] = FEATURES, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the finite values of each feature, empty bins included.

    Bin of x is floor(bins * (x - lo) / (hi - lo)), the maximum falling in the
    last bin; a constant feature has all values in bin 0.  The ranges are a
    first small aggregation; the counts a second one over (feature, bin).
    """
    spark = df.sparkSession
    ranges = {f: r for f, r in finite_ranges(df, features).items() if r[0] is not None}
    if not ranges:
        return spark.createDataFrame([], "feature string, bin int, lower double, upper double, count bigint")
    entries = []
    for f, (lo, hi) in ranges.items():
        x = F.col(f)
        span = F.lit(hi) - F.lit(lo)
        raw_bin = F.floor(F.lit(float(bins)) * (x - F.lit(lo)) / span).cast("int") if hi > lo else F.lit(0)
        b = F.least(raw_bin, F.lit(bins - 1))
        entries.append(F.when(is_finite(x), F.struct(F.lit(f).alias("feature"), b.alias("bin"))))
    pairs = df.select(F.explode(F.filter(F.array(*entries), lambda s: s.isNotNull())).alias("_p"))
    counts = pairs.groupBy("_p.feature", "_p.bin").agg(F.count(F.lit(1)).alias("count"))
    grid_rows = [(f, lo, hi) for f, (lo, hi) in ranges.items()]
    grid = spark.createDataFrame(grid_rows, "feature string, lo double, hi double").select(
        "feature", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    span = F.col("hi") - F.col("lo")
    return (
        grid.join(counts, ["feature", "bin"], "left")
        .select(
            "feature",
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + F.col("bin") * span / F.lit(float(bins))).alias("lower"),
            (F.col("lo") + (F.col("bin") + 1) * span / F.lit(float(bins))).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def feature_drift_by(df: DataFrame, group: str, features: Sequence[str] = FEATURES, bins: int = 20, floor: float = 1e-6) -> DataFrame:
    """How far each group's distribution of each feature departs from all groups together.

    Finite values fall into ``bins`` equal-width bins between the feature's
    overall finite minimum and maximum.  Per (group, feature): ``n`` finite
    values; ``psi`` = sum over bins of (p - q) ln(p / q), p and q the group's
    and the overall bin shares with shares below ``floor`` raised to it; and
    ``ks_distance``, the largest gap between the two cumulative bin shares.

    Bins a group lacks are covered without listing them: their PSI terms are
    a per-feature total over all occupied bins minus the same terms of the
    bins the group has, and the KS gap only needs checking at each bin the
    group has and just before it.  One pass finds the ranges, one
    aggregation counts (group, feature, bin); the rest joins small tables.
    """
    spark = df.sparkSession
    ranges = {f: r for f, r in finite_ranges(df, features).items() if r[0] is not None}
    schema = f"{group} {df.schema[group].dataType.simpleString()}, feature string, n bigint, psi double, ks_distance double"
    if not ranges:
        return spark.createDataFrame([], schema)
    entries = []
    for f, (lo, hi) in ranges.items():
        x = F.col(f)
        raw_bin = F.floor(F.lit(float(bins)) * (x - F.lit(lo)) / (F.lit(hi) - F.lit(lo))).cast("int") if hi > lo else F.lit(0)
        entries.append(F.when(is_finite(x), F.struct(F.lit(f).alias("feature"), F.least(raw_bin, F.lit(bins - 1)).alias("bin"))))
    pairs = df.select(group, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_p"))
    counts = pairs.groupBy(group, "_p.feature", "_p.bin").agg(F.count(F.lit(1)).alias("c"))

    def term(p: F.Column, q: F.Column) -> F.Column:
        return (p - q) * F.log(p / q)

    fl = F.lit(floor)
    by_feature = Window.partitionBy("feature")
    overall = counts.groupBy("feature", "bin").agg(F.sum("c").alias("call"))
    overall = (
        overall.withColumn("q", F.col("call") / F.sum("call").over(by_feature))
        .withColumn("cum_all", F.sum("q").over(by_feature.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("qf", F.greatest(F.col("q"), fl))
        .withColumn("absent_term", term(fl, F.col("qf")))
    )
    absent_total = overall.groupBy("feature").agg(F.sum("absent_term").alias("absent_total"))
    in_group = Window.partitionBy(group, "feature")
    present = (
        counts.join(overall, ["feature", "bin"])
        .withColumn("n", F.sum("c").over(in_group))
        .withColumn("p", F.col("c") / F.col("n"))
        .withColumn("cum_g", F.sum("p").over(in_group.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn(
            "gap",
            F.greatest(
                F.abs(F.col("cum_g") - F.col("cum_all")),
                F.abs((F.col("cum_g") - F.col("p")) - (F.col("cum_all") - F.col("q"))),
            ),
        )
        .withColumn("present_term", term(F.greatest(F.col("p"), fl), F.col("qf")) - F.col("absent_term"))
    )
    per = present.groupBy(group, "feature").agg(
        F.max("n").alias("n"), F.sum("present_term").alias("_psi"), F.max("gap").alias("ks_distance")
    )
    return per.join(absent_total, "feature").select(
        group, "feature", F.col("n").cast("bigint").alias("n"), (F.col("_psi") + F.col("absent_total")).alias("psi"), "ks_distance"
    )


def feature_quantiles(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    probs: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles of the finite values of every feature in one pass.

    The rank error is at most n / ``accuracy``.
    """
    aggs = [F.percentile_approx(finite_or_null(f), list(probs), accuracy).alias(f) for f in features]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.lit(float(p)).alias("p"), F.col(f)[i].alias("value"))
            for f in features
            for i, p in enumerate(probs)
        ]
    )
    return wide.select(F.explode(rows).alias("_s")).select("_s.*")


def feature_distinct(df: DataFrame, features: Sequence[str] = FEATURES, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct finite values per feature, from one sketch each in a single scan.

    The standard error is about ``1.04 / sqrt(2 ** log2_buckets)``; a few
    hundred values are counted exactly.
    """
    counts = [F.hll_sketch_estimate(F.hll_sketch_agg(F.when(is_finite(f), F.xxhash64(f)), log2_buckets)) for f in features]
    wide = df.agg(*[F.coalesce(n, F.lit(0)).alias(f) for f, n in zip(features, counts)])
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("n_distinct")) for f in features])
    return wide.select(F.inline(rows))


def pearson(x: F.Column, y: F.Column) -> F.Column:
    """Sample Pearson correlation; null when undefined (n < 2 or zero variance)."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def feature_label_correlation(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Pearson correlation of each feature with the label over rows where both are finite."""
    aggs = []
    for f in features:
        ok = is_finite(f) & is_finite(label)
        x, y = F.when(ok, F.col(f)), F.when(ok, F.col(label))
        aggs += [F.count_if(ok).alias(stat_name(f, "n")), pearson(x, y).alias(stat_name(f, "corr"))]
    wide = df.agg(*aggs)
    return stats_to_long(wide, [], features, ["n", "corr"]).drop("position")


def _merge_moments(a: tuple, b: tuple) -> tuple:
    """Combine (n, mean_x, mean_y, m2_x, m2_y, c_xy) of two disjoint row sets (pairwise update)."""
    n1, mx1, my1, vx1, vy1, c1 = a
    n2, mx2, my2, vx2, vy2, c2 = b
    if n1 == 0:
        return b
    if n2 == 0:
        return a
    n = n1 + n2
    dx, dy = mx2 - mx1, my2 - my1
    w = n1 * n2 / n
    return (n, mx1 + dx * n2 / n, my1 + dy * n2 / n, vx1 + vx2 + dx * dx * w, vy1 + vy2 + dy * dy * w, c1 + c2 + dx * dy * w)


def feature_correlation_matrix(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Pearson correlation of every unordered feature pair over rows where both are finite.

    One scan, one aggregation.  Rows whose features are all finite feed one
    shared set of moments (means, variances and the covariance of every
    pair, Spark's numerically stable aggregates); only rows with an invalid
    value expand into one record per pair whose two values are finite, with
    per-pair moments.  The two parts are merged per pair with the pairwise
    update formulas, which gives exactly the statistics over that pair's
    finite rows.
    """
    spark = df.sparkSession
    k = len(features)
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]
    z = [F.when(is_finite(f), F.col(f)).alias(f"_z{i}") for i, f in enumerate(features)]
    values = df.select(*z)
    complete = F.lit(True)
    for i in range(k):
        complete = complete & F.col(f"_z{i}").isNotNull()
    pair_records = F.array(
        *[
            F.when(
                F.col(f"_z{i}").isNotNull() & F.col(f"_z{j}").isNotNull(),
                F.struct(F.lit(p).alias("pair"), F.col(f"_z{i}").alias("xa"), F.col(f"_z{j}").alias("xb")),
            )
            for p, (i, j) in enumerate(pairs)
        ]
    )
    whole = F.array(F.struct(F.lit(-1).alias("pair"), F.lit(None).cast("double").alias("xa"), F.lit(None).cast("double").alias("xb")))
    records = F.when(complete, whole).otherwise(F.filter(pair_records, lambda r: r.isNotNull()))
    rows = values.select("*", F.inline(records))
    in_whole = F.col("pair") == -1

    def zc(i: int) -> F.Column:
        return F.when(in_whole, F.col(f"_z{i}"))

    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(zc(i)).alias(f"m{i}") for i in range(k)]
    aggs += [F.var_pop(zc(i)).alias(f"v{i}") for i in range(k)]
    aggs += [F.covar_pop(zc(i), zc(j)).alias(f"c{i}_{j}") for i, j in pairs]
    aggs += [
        F.avg("xa").alias("ma"),
        F.avg("xb").alias("mb"),
        F.var_pop("xa").alias("va"),
        F.var_pop("xb").alias("vb"),
        F.covar_pop("xa", "xb").alias("cab"),
    ]
    parts = {r["pair"]: r for r in rows.groupBy("pair").agg(*aggs).collect()}
    g = parts.get(-1)
    out = []
    for p, (i, j) in enumerate(pairs):
        moments = (0, 0.0, 0.0, 0.0, 0.0, 0.0)
        if g is not None:
            n = g["n"]
            moments = (n, g[f"m{i}"], g[f"m{j}"], g[f"v{i}"] * n, g[f"v{j}"] * n, g[f"c{i}_{j}"] * n)
        r = parts.get(p)
        if r is not None:
            n = r["n"]
            moments = _merge_moments(moments, (n, r["ma"], r["mb"], r["va"] * n, r["vb"] * n, r["cab"] * n))
        n, _, _, m2a, m2b, cab = moments
        corr = cab / ((m2a**0.5) * (m2b**0.5)) if n >= 2 and m2a > 0 and m2b > 0 else None
        out.append((features[i], features[j], int(n), corr))
    return spark.createDataFrame(out, "feature_a string, feature_b string, n bigint, corr double")


def class_separation(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Distance between class means in units of the pooled sample deviation, ranked."""
    rows = df.where(binary_label(label))
    aggs = []
    for f in features:
        v = finite_or_null(f)
        aggs += [
            F.avg(F.when(F.col(label) == 0.0, v)).alias(stat_name(f, "mean0")),
            F.avg(F.when(F.col(label) == 1.0, v)).alias(stat_name(f, "mean1")),
            F.stddev_samp(v).alias(stat_name(f, "std")),
        ]
    long = stats_to_long(rows.agg(*aggs), [], features, ["mean0", "mean1", "std"])
    sep = F.when(F.col("std") > 0, F.abs(F.col("mean1") - F.col("mean0")) / F.col("std"))
    ranked = long.withColumn("separation", sep)
    order = Window.orderBy(F.col("separation").desc_nulls_last(), F.col("position"))
    return ranked.select(
        "feature", "mean0", "mean1", "std", "separation", F.row_number().over(order).cast("int").alias("rank")
    )
