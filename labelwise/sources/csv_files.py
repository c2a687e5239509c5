"""Headerless labelled CSV files read by position with Spark's CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from labelwise.functions.columns import LABEL
from labelwise.sources.storage import require_path


def labeled_schema(n_features: int = 18, label: str = LABEL) -> T.StructType:
    """label then f1..fN, all doubles, in file order."""
    fields = [T.StructField(label, T.DoubleType())]
    fields += [T.StructField(f"f{i}", T.DoubleType()) for i in range(1, n_features + 1)]
    return T.StructType(fields)


def read_labeled_csv(spark: SparkSession, path: str, n_features: int = 18, mode: str = "PERMISSIVE") -> DataFrame:
    """Read headerless CSV (plain or compressed) by position; fails when the path is missing.

    No schema inference.  In the default permissive mode a bad token becomes
    null, a short row is padded with nulls and a long row is cut.
    """
    require_path(spark, path)
    return spark.read.schema(labeled_schema(n_features)).option("header", False).option("mode", mode).csv(path)
