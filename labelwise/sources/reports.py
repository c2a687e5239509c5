"""Small report tables written as single CSV files for dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from labelwise.sources.storage import next_version


def export_csv(df: DataFrame, path: str, order_by: Sequence[str] | None = None, replace: bool = False) -> str:
    """Write one CSV part file with a header line and no index column, and return its folder.

    A report at ``path`` makes the export fail, unless ``replace`` is set: then
    this one becomes the newest version there.

    Reports are aggregates, so gathering them into one file is cheap; the
    single-partition exchange keeps the upstream stages parallel.
    """
    place = next_version(df.sparkSession, path) if replace else path
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode("errorifexists").option("header", True).csv(place)
    return place
