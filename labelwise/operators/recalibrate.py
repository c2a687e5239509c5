"""Probabilities corrected by isotonic regression, each half of an evaluation with the curve of the other half."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelwise.functions.hashing import uniform
from labelwise.functions.search import lower_bound


def _pooled(blocks: pd.DataFrame) -> list[list]:
    """Neighbouring blocks joined until their means rise: ``low, high, rows, positives`` each."""
    out: list[list] = []
    for low, high, n, pos in blocks.sort_values("low")[["low", "high", "n", "pos"]].itertuples(index=False, name=None):
        while out and out[-1][3] * n >= pos * out[-1][2]:
            low, n, pos = out[-1][0], n + out[-1][2], pos + out[-1][3]
            out.pop()
        out.append([low, high, n, pos])
    return out


def isotonic_curves(df: DataFrame, keys: list[str]) -> DataFrame:
    """For each group the non-decreasing curve of ``score`` nearest to the labels, as points to draw lines between.

    Rows are counted by score and dealt in order of their scores, so that a large
    group is pooled in parts; only the parts' blocks, which are few, meet in one
    task a group.  Pooling a part first does not change the result.
    """
    rows = df.where(F.col("label").isin(0.0, 1.0) & F.col("score").isNotNull())
    counts = rows.groupBy(*keys, F.col("score").alias("low")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("bigint").alias("pos")
    )
    ordered = counts.withColumn("high", F.col("low")).repartitionByRange(*keys, "low")
    kinds = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)

    def pool_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for values, rows in batch.groupby(keys, sort=False):
                found = pd.DataFrame(_pooled(rows), columns=["low", "high", "n", "pos"])
                yield found.assign(**dict(zip(keys, values)))[[*keys, "low", "high", "n", "pos"]]

    def curve(blocks: pd.DataFrame) -> pd.DataFrame:
        points = [(x, pos / n) for low, high, n, pos in _pooled(blocks) for x in (low, high)]
        xs, ys = map(list, zip(*points))
        return pd.DataFrame({**{k: [blocks[k].iloc[0]] for k in keys}, "xs": [xs], "ys": [ys]})

    ordered = ordered.sortWithinPartitions(*keys, "low")  # or a batch could hold scores from between those of another
    parts = ordered.mapInPandas(pool_parts, f"{kinds}, low double, high double, n bigint, pos bigint")
    return parts.groupBy(*keys).applyInPandas(curve, f"{kinds}, xs array<double>, ys array<double>")


def _on_curve(score: Column) -> Column:
    """The value at a score: on the line between the points around it, constant beyond the outer ones."""
    above = F.col("at")
    x0, x1 = F.get("xs", above - 1), F.get("xs", above)
    y0, y1 = F.get("ys", above - 1), F.get("ys", above)
    between = F.least(y1, y0 + (y1 - y0) * ((score - x0) / (x1 - x0)))
    return F.when(y1.isNull(), y0).when(y0.isNull() | (x1 == score), y1).otherwise(between)


def recalibrate(scored: DataFrame, salt: str = "calibrate") -> DataFrame:
    """Add ``calibrated``: each row's score on the curve of its evaluation's other half, so that no label serves itself.

    Halves are made by a hash of the event.  Without labels in the other half
    the result is null.
    """
    halved = scored.withColumn("half", uniform(salt, "event_id") < 0.5)
    curves = isotonic_curves(halved.select("eval_id", "half", "score", "label"), ["eval_id", "half"])
    joined = halved.withColumn("half", ~F.col("half")).join(curves, ["eval_id", "half"], "left")
    placed = joined.withColumn("at", lower_bound("xs", "score"))
    return placed.withColumn("calibrated", _on_curve(F.col("score"))).drop("half", "xs", "ys", "at")
