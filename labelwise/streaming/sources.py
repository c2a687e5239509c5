"""Streaming readers of landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from labelwise.sources.shard_files import PARTITIONED_SCHEMA


def landed_tables(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files as they land in ``path``, oldest first, ``files_per_batch`` per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def landed_shard_files(spark: SparkSession, root: str, files_per_batch: int = 1) -> DataFrame:
    """Whole shard files as they land below ``root`` in ``shard=<name>`` folders, one row per file."""
    return (
        spark.readStream.schema(PARTITIONED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .text(root, wholetext=True)
    )
