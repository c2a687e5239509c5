"""Column expressions shared by the operators."""

from labelwise.functions.columns import (
    FEATURES,
    LABEL,
    N_FEATURES,
    all_finite,
    binary_label,
    feature_columns,
    finite_or_null,
    is_finite,
    present_not_nan,
    usable,
)
from labelwise.functions.hashing import FIT_SALT, SPLIT_SALT, STRAT_SALT, hash32, uniform
from labelwise.functions.parsing import clean_field, is_decimal, parse_decimal, parse_field, trim_raw
from labelwise.functions.search import lower_bound

__all__ = [
    "FEATURES",
    "LABEL",
    "N_FEATURES",
    "all_finite",
    "binary_label",
    "feature_columns",
    "finite_or_null",
    "is_finite",
    "present_not_nan",
    "usable",
    "FIT_SALT",
    "SPLIT_SALT",
    "STRAT_SALT",
    "hash32",
    "uniform",
    "clean_field",
    "is_decimal",
    "parse_decimal",
    "parse_field",
    "trim_raw",
    "lower_bound",
]
