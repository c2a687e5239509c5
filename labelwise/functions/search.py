"""Position of a value in a sorted array column (binary search).

Used to assign rows to ordered buckets given per-group bucket bounds, and to
invert cumulative distribution tables, without a range join.  The search
takes ``ceil(log2(n + 1)) + 1`` steps of an ``aggregate`` over the array, so
thousands of bounds cost a dozen steps per row rather than a scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_bound(bounds: str | Column, value: str | Column) -> Column:
    """Number of elements of the ascending array ``bounds`` strictly below ``value``.

    Equal values always land at the same position, and the result never
    decreases as ``value`` grows, which is what ordered bucketing needs.
    """
    arr = F.col(bounds) if isinstance(bounds, str) else bounds
    x = F.col(value) if isinstance(value, str) else value

    def step(acc: Column, _i: Column) -> Column:
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        below = F.element_at(arr, mid + 1) < x
        narrowed = F.when(below, F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi"))).otherwise(
            F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
        )
        return F.when(acc["lo"] < acc["hi"], narrowed).otherwise(acc)

    steps = F.sequence(F.lit(1), (F.ceil(F.log2(F.size(arr) + 1)) + 1).cast("int"))
    start = F.struct(F.lit(0).alias("lo"), F.size(arr).alias("hi"))
    return F.aggregate(steps, start, step, lambda acc: acc["lo"])
