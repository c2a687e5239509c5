"""Intermediate tables that outlive the executors which computed them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from labelwise.sources.storage import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder below the shared checkpoint folder and read it back.

    Later steps start from these files, so a lost executor costs at most the
    step that was running, and numbers given to rows stay as they are.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
