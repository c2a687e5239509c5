"""Feature-column discovery and value-validity expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL = "label"
N_FEATURES = 18
# Feature columns of the standard labelled table, in position order.
FEATURES = [f"f{i}" for i in range(1, N_FEATURES + 1)]

_FEATURE_NAME = re.compile(r"f[0-9]+")

INF = float("inf")


def feature_columns(df: DataFrame, prefix: str = "f") -> list[str]:
    """Columns named ``prefix`` followed by digits only, in table order.

    A plain prefix test would also pick up names such as ``features``.
    """
    pattern = re.compile(re.escape(prefix) + r"[0-9]+") if prefix != "f" else _FEATURE_NAME
    return [c for c in df.columns if pattern.fullmatch(c)]


def is_finite(c: str | Column) -> Column:
    """True for a finite number, false for NaN, an infinity or null (never null itself).

    Spark orders NaN above every number, so ``abs(x) < inf`` holds only for
    finite values; the leading not-null test keeps the result two-valued and
    lets a filter push ``IsNotNull`` into the Parquet scan.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (F.abs(col) < F.lit(INF))


def finite_or_null(c: str) -> Column:
    """The value when finite, otherwise null (so aggregates skip it)."""
    return F.when(is_finite(c), F.col(c))


def all_finite(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_finite(c)
    return cond


def present_not_nan(columns: Sequence[str]) -> Column:
    """Every column non-null and not NaN; infinities pass."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return cond


def binary_label(label: str = LABEL) -> Column:
    """Label is 0 or 1 (false for null); pushes ``IsNotNull`` and ``In`` into the scan."""
    return F.col(label).isNotNull() & F.col(label).isin(0.0, 1.0)


def usable(features: Sequence[str] = FEATURES, label: str = LABEL) -> Column:
    """Rows a model can learn from: label 0 or 1 and every feature finite."""
    return binary_label(label) & all_finite(features)
