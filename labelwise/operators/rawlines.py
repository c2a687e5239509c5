"""Raw headerless CSV lines: typed parsing, field audits and quarantine.

A line is label then features, comma-separated.  Fields are trimmed of
spaces, tabs and carriage returns and lose one pair of enclosing double
quotes; a field is a number when it is a decimal literal or an exact NaN /
infinity spelling, otherwise null.  Missing fields are null and extra fields
are ignored.  Blank lines (empty after trimming) are skipped everywhere.
All parsing is column expressions, so it runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.functions.columns import FEATURES, LABEL
from labelwise.functions.parsing import NEG_INF_TOKENS, POS_INF_TOKENS, clean_field, is_decimal, parse_field, trim_raw

N_FIELDS = 1 + len(FEATURES)
TYPED_COLUMNS = ["shard", "line_no", LABEL] + FEATURES


def non_blank(lines: DataFrame, line: str = "line") -> DataFrame:
    return lines.where(F.coalesce(trim_raw(line) != F.lit(""), F.lit(False)))


CLEAN = [f"_c{i}" for i in range(N_FIELDS)]


def _with_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the split fields and each cleaned field as its own column.

    Cleaning is projected once per field, so the parsing that follows refers
    to plain columns and the generated code stays small.
    """
    split = lines.withColumn("_fields", F.split(F.col(line), ",", -1))
    return split.select("*", *[clean_field(F.get(F.col("_fields"), i)).alias(c) for i, c in enumerate(CLEAN)])


def _typed() -> list[F.Column]:
    names = [LABEL] + FEATURES
    return [parse_field(F.col(c)).alias(n) for c, n in zip(CLEAN, names)]


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """One typed row (shard, line_no, label, f1..f18) per non-blank line; nothing dropped or deduplicated."""
    rows = _with_fields(non_blank(lines, line), line)
    return rows.select("shard", "line_no", *_typed())


def measured_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed rows of the lines with all fields and only finite features; what the label field holds plays no part."""
    rows = _with_fields(lines, line).where(F.size("_fields") == N_FIELDS).select("shard", "line_no", *_typed())
    # Checked on the typed values: a filter on all of them would repeat the parsing in one too large expression.
    values = F.array(*FEATURES)
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return rows.withColumn("_finite", finite).where("_finite").drop("_finite")


def audit_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Per shard: non-blank lines, lines with the expected field count, short, long, bad labels."""
    t = trim_raw(line)
    rows = non_blank(lines, line).select(
        "shard",
        (F.size(F.split(t, ",", -1))).alias("_n"),
        trim_raw(F.split(t, ",", -1)[0]).alias("_first"),
    )
    good_label = is_decimal("_first") & F.coalesce(F.col("_first").try_cast("double").isin(0.0, 1.0), F.lit(False))
    out = rows.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_n") == N_FIELDS).alias("n_expected"),
        F.count_if(F.col("_n") < N_FIELDS).alias("n_short"),
        F.count_if(F.col("_n") > N_FIELDS).alias("n_long"),
        F.count_if(~good_label).alias("n_bad_labels"),
    )
    return out.withColumn("is_expected", F.col("n_expected") == F.col("n_rows"))


def check_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every non-blank line as a typed row, with its text and the reason to reject it (null: accepted).

    A line is accepted with exactly 19 fields, a label of 0 or 1 and every
    feature a number other than NaN (infinities pass).  Reasons, first that
    applies: 'field_count', 'bad_label', 'bad_feature'.  The reason is decided
    from the cleaned field text (is it a decimal literal or an infinity?), so
    the check stays small.
    """
    rows = _with_fields(non_blank(lines, line), line)
    label_text = F.col(CLEAN[0])
    label_ok = is_decimal(label_text) & label_text.try_cast("double").isin(0.0, 1.0)
    feature_ok = F.lit(True)
    for c in CLEAN[1:]:
        feature_ok = feature_ok & (is_decimal(c) | F.col(c).isin(*POS_INF_TOKENS, *NEG_INF_TOKENS))
    reason = (
        F.when(F.size("_fields") != N_FIELDS, "field_count")
        .when(~label_ok, "bad_label")
        .when(~feature_ok, "bad_feature")
    )
    return rows.select("shard", "line_no", line, reason.alias("reason"), *_typed())


def quarantine(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split non-blank lines into accepted typed rows and rejected lines with one reason."""
    return split_checked(check_lines(lines, line), line)


def split_checked(checked: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """The accepted and the rejected rows of :func:`check_lines`."""
    accepted = checked.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)
    return accepted, checked.where(F.col("reason").isNotNull()).select("shard", "line_no", line, "reason")
