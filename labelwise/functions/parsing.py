"""Lenient text-to-number parsing that never fails a job.

Two dialects are supported:

* ``parse_decimal`` accepts only a plain decimal literal (optional sign,
  digits with an optional fraction, optional exponent).  Anything else,
  including ``nan``, ``inf``, ``n/a`` and the empty string, becomes null.  It
  is used for the metric columns of the results log.
* ``parse_field`` additionally accepts the exact spellings of NaN and the
  infinities written by common CSV writers.  It is used for raw data lines,
  where such values are data to be kept and reported, not errors.

Digits are ASCII only: a Unicode minus sign or full-width digits are not
numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal literal: optional sign, digits with optional fraction (or a
# leading-dot fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Exact spellings accepted as special values in raw data lines.
NAN_TOKENS = ["NaN"]
POS_INF_TOKENS = ["Inf", "+Inf", "Infinity", "+Infinity"]
NEG_INF_TOKENS = ["-Inf", "-Infinity"]

# Characters trimmed around raw lines and fields: space, tab, carriage return.
RAW_TRIM = " \t\r"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(text: str | Column) -> Column:
    t = _col(text)
    return F.coalesce(t.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(text: str | Column, trim: bool = True) -> Column:
    """Double from a decimal literal (spaces trimmed first), else null."""
    t = F.trim(_col(text)) if trim else _col(text)
    return F.when(is_decimal(t), t.try_cast("double"))


def trim_raw(text: str | Column) -> Column:
    return F.trim(_col(text), F.lit(RAW_TRIM))


def clean_field(text: str | Column) -> Column:
    """Trim spaces, tabs and CRs, then drop one pair of enclosing double quotes."""
    t = trim_raw(text)
    return F.regexp_replace(t, r'^"(.*)"$', "$1")


def parse_field(text: str | Column) -> Column:
    """Number from an already cleaned field: decimal, NaN or an infinity; else null."""
    t = _col(text)
    return (
        F.when(is_decimal(t), t.try_cast("double"))
        .when(t.isin(*NAN_TOKENS), F.lit(float("nan")))
        .when(t.isin(*POS_INF_TOKENS), F.lit(float("inf")))
        .when(t.isin(*NEG_INF_TOKENS), F.lit(float("-inf")))
    )
