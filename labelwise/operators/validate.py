"""Schema checks and row validity for model input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.functions.columns import FEATURES, LABEL, N_FEATURES, feature_columns, present_not_nan, usable


def validate_feature_schema(
    columns: Sequence[str], label: str = LABEL, prefix: str = "f", expected: int | None = N_FEATURES
) -> list[tuple[str, int]]:
    """Feature columns (``prefix`` + digits, case-sensitive) with their 1-based positions.

    Raises ValueError naming the problem when the label column is missing or
    the number of feature columns differs from ``expected``.
    """
    import re

    pattern = re.compile(re.escape(prefix) + r"[0-9]+")
    found = [c for c in columns if pattern.fullmatch(c)]
    if label not in columns:
        raise ValueError(f"label column {label!r} is missing")
    if expected is not None and len(found) != expected:
        raise ValueError(f"expected {expected} feature columns, found {len(found)}: {found}")
    return [(c, i) for i, c in enumerate(found, start=1)]


def select_features(
    df: DataFrame, label: str = LABEL, expected: int | None = N_FEATURES, features: Sequence[str] | None = None
) -> list[str]:
    """Feature columns of a labelled table: those named, in their order, or else all of the standard layout.

    Raises when the label or a named feature is missing, or when a standard
    table doesn't have the expected number of features.
    """
    if features is not None:
        missing = [c for c in [label, *features] if c not in df.columns]
        if missing or not features:
            raise ValueError(f"missing columns: {missing}" if missing else "no features named")
        return list(features)
    validate_feature_schema(df.columns, label=label, expected=expected)
    return feature_columns(df)


def drop_invalid(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows whose features are all present and not NaN; infinities and null labels stay."""
    return df.where(present_not_nan(features))


def usable_rows(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Rows with label 0 or 1 and every feature finite and non-null."""
    return df.where(usable(features, label))


def assemble(df: DataFrame, features: Sequence[str] = FEATURES, output: str = "features") -> DataFrame:
    """Pack features into one ordered array, skipping rows with a null or NaN feature."""
    return drop_invalid(df, features).withColumn(output, F.array(*[F.col(f).cast("double") for f in features]))


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the listed columns to double; unreadable values become null, absent columns are ignored."""
    from labelwise.functions.parsing import parse_decimal

    present = set(df.columns)
    return df.select(*[parse_decimal(F.col(c).cast("string")).alias(c) if c in columns and c in present else F.col(c) for c in df.columns])
