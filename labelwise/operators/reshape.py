"""Wide-to-long reshaping of per-feature statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stat_name(feature: str, stat: str) -> str:
    return f"{feature}__{stat}"


def stats_to_long(df: DataFrame, ids: Sequence[str], features: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """Turn columns ``<feature>__<stat>`` into one row per feature.

    Applied after aggregation, so it reshapes a handful of rows, never the
    scanned table.
    """
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.lit(pos).alias("position"),
                *[F.col(stat_name(f, s)).alias(s) for s in stats],
            )
            for pos, f in enumerate(features, start=1)
        ]
    )
    return df.select(*ids, F.explode(rows).alias("_s")).select(*ids, "_s.*")
