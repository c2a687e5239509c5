"""Prepare a labelled table for modelling: validate, scale, split, write.

The scaler is the uncentred one the study uses (divide by the sample standard
deviation).  It is fitted on a repeatable sample of usable rows, taken by a
key hash before the split (``fit_on="all"``, the study's order) or from the
training side only (``fit_on="train"``, which keeps test rows out of the
fit).  Train and test are written in one job, partitioned by side, so the
input is read once for both tables.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.functions.columns import FEATURES, LABEL, usable
from labelwise.functions.hashing import FIT_SALT, SPLIT_SALT, uniform
from labelwise.operators import sampling, scaling, validate
from labelwise.sources.tables import write_table

log = logging.getLogger(__name__)


def fit_scaler_sample(
    df: DataFrame, features: Sequence[str] = FEATURES, fit_fraction: float = 0.2, key: str = "event_id", salt: str = FIT_SALT
) -> DataFrame:
    """Uncentred scaler parameters (n, std) fitted on usable rows with uniform(salt, key) < fit_fraction."""
    rows = validate.usable_rows(df, features).where(uniform(salt, key) < F.lit(fit_fraction))
    return scaling.fit_std(rows.select(*features), features)


def prepare_split(
    df: DataFrame,
    features: Sequence[str] | None = None,
    label: str = LABEL,
    key: str = "event_id",
    test_fraction: float = 0.2,
    fit_fraction: float = 0.2,
    fit_on: str = "all",
    output: str = "scaled_features",
) -> DataFrame:
    """Usable rows with label, side ('train'/'test') and the scaled feature array."""
    features = validate.select_features(df, label, features=features)
    usable = validate.usable_rows(df, features, label)
    sided = sampling.keyed_side(usable, key, test_fraction, SPLIT_SALT)
    fit_rows = sided if fit_on == "all" else sided.where(F.col("side") == "train")
    fitted = scaling.params(fit_scaler_sample(fit_rows, features, fit_fraction, key))
    scaled = scaling.std_scale(sided, fitted, features, output)
    return scaled.select(key, label, "side", output)


def class_counts_and_scaler(
    df: DataFrame,
    features: Sequence[str],
    label: str = LABEL,
    key: str = "event_id",
    test_fraction: float = 0.2,
    fit_fraction: float = 0.2,
    fit_on: str = "all",
) -> tuple[list[tuple], dict[str, dict]]:
    """Class counts of all rows and the uncentred scaler, from one aggregation.

    Rows are grouped by label; each group reports its row count and, over
    its fitting rows, the count, mean and population variance of every
    feature.  The per-label moments are pooled on the driver (a handful of
    numbers per label) into the sample deviation over all fitting rows.
    """
    fit_row = usable(features, label) & (uniform(FIT_SALT, key) < F.lit(fit_fraction))
    if fit_on != "all":
        fit_row = fit_row & (uniform(SPLIT_SALT, key) >= F.lit(test_fraction))
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(fit_row).alias("_fit")]
    for f in features:
        v = F.when(fit_row, F.col(f))
        aggs += [F.avg(v).alias(f"{f}__mean"), F.var_pop(v).alias(f"{f}__var")]
    groups = df.groupBy(label).agg(*aggs).collect()
    counts = sorted(((r[label], r["_rows"]) for r in groups), key=lambda t: (t[0] is not None, t[0]))
    n = sum(r["_fit"] for r in groups)
    fitted = {}
    for f in features:
        parts = [(r["_fit"], r[f"{f}__mean"], r[f"{f}__var"]) for r in groups if r["_fit"]]
        std = None
        if n >= 2:
            mean = sum(k * m for k, m, _ in parts) / n
            m2 = sum(k * var + k * (m - mean) ** 2 for k, m, var in parts)
            std = (m2 / (n - 1)) ** 0.5
        fitted[f] = {"feature": f, "n": n, "std": std}
    return counts, fitted


def prepare(
    df: DataFrame,
    out_path: str | None = None,
    features: Sequence[str] | None = None,
    label: str = LABEL,
    key: str = "event_id",
    test_fraction: float = 0.2,
    fit_fraction: float = 0.2,
    fit_on: str = "all",
    partitions: int | None = None,
    replace: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Validate, report class counts, scale and split; write train and test when ``out_path`` is given.

    Returns the class counts of the input and the prepared rows.  The written
    tables are ``<out_path>/side=train`` and ``<out_path>/side=test``; with
    ``partitions`` each is spread evenly over that many files, otherwise every
    task writes one file per side, so the file count follows the input size.
    With ``replace`` both become the newest version of what is there.
    """
    features = validate.select_features(df, label, features=features)
    class_rows, fitted = class_counts_and_scaler(df, features, label, key, test_fraction, fit_fraction, fit_on)
    for value, n in class_rows:
        log.info("class %s: %d rows", value, n)
    counts = df.sparkSession.createDataFrame(class_rows, f"{label} double, count bigint")
    sided = sampling.keyed_side(validate.usable_rows(df, features, label), key, test_fraction, SPLIT_SALT)
    prepared = scaling.std_scale(sided, fitted, features, "scaled_features").select(key, label, "side", "scaled_features")
    if out_path is None:
        return counts, prepared
    written = write_table(prepared, out_path, partitions, ["side"], replace)
    return counts, written.select(key, label, "side", "scaled_features")
