"""Feature scaling fitted in one aggregation and applied as column arithmetic.

Fitting returns a small table of per-feature parameters; applying them uses
the values as literals, so the transform is a plain projection inside
whole-stage code generation with no join back to the parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.functions.columns import FEATURES
from labelwise.operators.reshape import stat_name, stats_to_long


def fit_std(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: n rows and the sample standard deviation (divisor n - 1)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in features:
        aggs.append(F.stddev_samp(f).alias(stat_name(f, "std")))
    wide = df.agg(*aggs)
    for f in features:
        wide = wide.withColumn(stat_name(f, "n"), F.col("_n"))
    return stats_to_long(wide, [], features, ["n", "std"]).drop("position")


def fit_zscore(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: n rows, mean and population standard deviation (divisor n)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in features:
        aggs += [F.avg(f).alias(stat_name(f, "mean")), F.stddev_pop(f).alias(stat_name(f, "std"))]
    wide = df.agg(*aggs)
    for f in features:
        wide = wide.withColumn(stat_name(f, "n"), F.col("_n"))
    return stats_to_long(wide, [], features, ["n", "mean", "std"]).drop("position")


def params(fitted: DataFrame) -> dict[str, dict]:
    """Collect fitted parameters (one small row per feature) to the driver."""
    return {r["feature"]: r.asDict() for r in fitted.collect()}


def std_scale(df: DataFrame, fitted: dict[str, dict], features: Sequence[str] = FEATURES, output: str = "scaled") -> DataFrame:
    """Array of f_j / std_j, no centring; 0.0 where std_j is 0."""
    parts = []
    for f in features:
        s = fitted[f]["std"]
        if s is None:
            parts.append(F.lit(None).cast("double"))
        elif s == 0.0:
            parts.append(F.lit(0.0))
        else:
            parts.append(F.col(f) / F.lit(float(s)))
    return df.withColumn(output, F.array(*parts))


def zscore(df: DataFrame, fitted: dict[str, dict], features: Sequence[str] = FEATURES, output: str = "scaled") -> DataFrame:
    """Array of (f_j - mean_j) / std_j, dividing by 1 where std_j is 0."""
    parts = []
    for f in features:
        m, s = fitted[f]["mean"], fitted[f]["std"]
        if m is None or s is None:
            parts.append(F.lit(None).cast("double"))
            continue
        scale = 1.0 if s == 0.0 else float(s)
        parts.append((F.col(f) - F.lit(float(m))) / F.lit(scale))
    return df.withColumn(output, F.array(*parts))
