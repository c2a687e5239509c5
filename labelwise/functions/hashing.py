"""Portable, partition-independent pseudo-random values.

``uniform(salt, key)`` maps a row key to a number in [0, 1) from the first 32
bits of ``md5(salt + ':' + key)``.  The same recipe in any SQL engine gives the
same value, so samples and splits built on it can be checked against an
independent query and do not move when the data is repartitioned.  Use a
different salt for each purpose (fitting sample, train/test split,
stratification) so the selections are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0

# Salts used by the standard workflow.
SPLIT_SALT = "split"
FIT_SALT = "fit"
STRAT_SALT = "strat"


def hash32(salt: str, key: str | Column) -> Column:
    """Unsigned value of the first 8 hex digits of md5(salt:key), as BIGINT."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform(salt: str, key: str | Column = "event_id") -> Column:
    """Uniform value in [0, 1) derived from the key and salt."""
    return hash32(salt, key) / F.lit(TWO_POW_32)
