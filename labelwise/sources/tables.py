"""Parquet tables: reading by name, writing with an even file spread."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from labelwise.sources.storage import newest_version, next_version, require_path


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a Parquet dataset, its newest version if it has several; fails when the path is missing.

    Selecting ``columns`` here lets the scan read only those columns.
    """
    require_path(spark, path)
    df = spark.read.parquet(newest_version(spark, path))
    return df.select(*columns) if columns else df


def read_named(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet`` datasets."""
    return read_table(spark, table_path(data_dir, name), columns)


def write_table(
    df: DataFrame,
    path: str,
    partitions: int | None = None,
    partition_by: Sequence[str] | None = None,
    replace: bool = False,
) -> DataFrame:
    """Write a Parquet dataset, optionally spread evenly over ``partitions`` files, and return it as written.

    Data at ``path`` makes the write fail, unless ``replace`` is set: then the
    rows become the newest version there, which :func:`read_table` takes.

    The spread uses a round-robin exchange, so files come out about equal in
    size whatever the input skew.
    """
    spark = df.sparkSession
    place = next_version(spark, path) if replace else path
    out = df.repartition(partitions) if partitions else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(place)
    return spark.read.parquet(place)
