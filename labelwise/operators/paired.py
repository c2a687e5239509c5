"""Comparison of evaluations on the events that both scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_paired(scored: DataFrame) -> DataFrame:
    """Every two evaluations with common events: how many, and how often only one of them was right.

    ``z`` is the normal approximation of McNemar's test, null when the two
    never differ.  Rows without a label don't count.

    Events with the same list of evaluations and outcomes are counted first, so
    pairs are made once a list and not once an event.
    """
    rows = scored.where(F.col("label").isNotNull())
    right = F.coalesce(F.col("prediction") == F.col("label"), F.lit(False))
    outcomes = rows.groupBy("event_id").agg(
        F.sort_array(F.collect_set(F.struct("eval_id", right.alias("right")))).alias("outcomes")
    )
    lists = outcomes.groupBy("outcomes").agg(F.count(F.lit(1)).alias("events"))
    first = lists.select("events", "outcomes", F.posexplode("outcomes").alias("at", "a"))
    later = F.expr("slice(outcomes, at + 2, size(outcomes))")
    pairs = first.select("events", "a", F.explode(later).alias("b"))

    def events(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("events")).otherwise(0))

    counted = pairs.groupBy(F.col("a.eval_id").alias("eval_a"), F.col("b.eval_id").alias("eval_b")).agg(
        F.sum("events").alias("n"),
        events(F.col("a.right") & ~F.col("b.right")).alias("only_a_right"),
        events(~F.col("a.right") & F.col("b.right")).alias("only_b_right"),
    )
    differing = F.col("only_a_right") + F.col("only_b_right")
    z = F.when(differing > 0, (F.col("only_a_right") - F.col("only_b_right")) / F.sqrt(differing))
    models = rows.groupBy("eval_id").agg(F.min("model").alias("model"))
    for side in ("a", "b"):
        counted = counted.join(models.toDF(f"eval_{side}", f"model_{side}"), f"eval_{side}")
    return counted.select("eval_a", "eval_b", "model_a", "model_b", "n", "only_a_right", "only_b_right", z.alias("z"))
