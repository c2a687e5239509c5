"""Jobs over raw CSV lines as received (``raw_lines``: shard, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelwise.functions.columns import FEATURES
from labelwise.jobs.tables import model_presets, raw_lines
from labelwise.operators import rawlines
from labelwise.plans import deliveries, ingest, study
from labelwise.sources.storage import output_path


def ingest_raw_lines(spark: SparkSession, data_dir: str, table_path: str | None = None, files: int = 64) -> DataFrame:
    """Typed table of every non-blank line, written over ``files`` files with its head sample, and read back.

    Both go below the new folder ``table_path``, as ``full`` and ``sample``.
    """
    root = table_path or output_path(spark, "ingest")
    return ingest.ingest_lines(raw_lines(spark, data_dir), f"{root}/full", f"{root}/sample", partitions=files)


def audit_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: field-count and label-token audit of every non-blank line."""
    return rawlines.audit_lines(raw_lines(spark, data_dir))


def quarantine_raw_lines(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Rejected non-blank lines with the first reason that applies; accepted rows go to their own table.

    Both are kept in the new table ``table_path``, partitioned by ``accepted``.
    """
    root = table_path or output_path(spark, "quarantine")
    _, rejected = ingest.quarantine_lines(raw_lines(spark, data_dir), root)
    return rejected


def repeated_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source files that were delivered again under another name."""
    return deliveries.repeated_shards(raw_lines(spark, data_dir))


def load_nightly_delivery(
    spark: SparkSession, data_dir: str, table_path: str | None = None, report_path: str | None = None
) -> DataFrame:
    """Load newly delivered files once each into the table at ``table_path`` and write the data reports anew."""
    table, reports = table_path or output_path(spark, "loaded"), report_path or output_path(spark, "reports")
    return deliveries.load_delivery(raw_lines(spark, data_dir), table, reports)


def study_from_raw_lines(spark: SparkSession, data_dir: str, study_path: str | None = None, log_path: str | None = None) -> DataFrame:
    """The whole study on raw text: ingest, prepare, train, evaluate, log and report."""
    root, log = study_path or output_path(spark, "study"), log_path or output_path(spark, "results_log")
    return study.run_study(spark, raw_lines(spark, data_dir), model_presets(spark, data_dir), root, log)


_TRIMMED = "trim(line, ' ' || chr(9) || chr(13))"
_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _field(i: int) -> str:
    f = f"regexp_replace(trim(coalesce(string_split(line, ',')[{i}], ''), ' ' || chr(9) || chr(13)), '^\"(.*)\"$', '\\1')"
    return (
        f"CASE WHEN len(string_split(line, ',')) < {i} THEN NULL "
        f"WHEN regexp_full_match({f}, {_DEC}) THEN CAST({f} AS DOUBLE) "
        f"WHEN {f} = 'NaN' THEN 'nan'::DOUBLE WHEN {f} IN ('Inf', '+Inf', 'Infinity', '+Infinity') THEN 'inf'::DOUBLE "
        f"WHEN {f} IN ('-Inf', '-Infinity') THEN '-inf'::DOUBLE END"
    )


_TYPED = ", ".join([f"{_field(1)} AS label"] + [f"{_field(i + 2)} AS {f}" for i, f in enumerate(FEATURES)])
INGEST_RAW_LINES_SQL = f"SELECT shard, line_no, {_TYPED} FROM raw_lines WHERE {_TRIMMED} <> ''"

AUDIT_RAW_FIELDS_SQL = (
    f"WITH l AS (SELECT shard, {_TRIMMED} AS t FROM raw_lines WHERE {_TRIMMED} <> ''), "
    "f AS (SELECT shard, len(string_split(t, ',')) AS n, trim(string_split(t, ',')[1], ' ' || chr(9) || chr(13)) AS first FROM l) "
    "SELECT shard, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE n = 19)::BIGINT AS n_expected, "
    "count(*) FILTER (WHERE n < 19)::BIGINT AS n_short, count(*) FILTER (WHERE n > 19)::BIGINT AS n_long, "
    f"count(*) FILTER (WHERE NOT (regexp_full_match(first, {_DEC}) AND CAST(CASE WHEN regexp_full_match(first, {_DEC}) THEN first END AS DOUBLE) IN (0, 1)))::BIGINT AS n_bad_labels, "
    "count(*) FILTER (WHERE n = 19) = count(*) AS is_expected FROM f GROUP BY shard"
)

_ANY_BAD = " OR ".join(f"{f} IS NULL OR isnan({f})" for f in FEATURES)
QUARANTINE_RAW_LINES_SQL = (
    f"WITH p AS (SELECT shard, line_no, line, len(string_split(line, ',')) AS n, {_TYPED} FROM raw_lines WHERE {_TRIMMED} <> '') "
    "SELECT shard, line_no, line, CASE WHEN n <> 19 THEN 'field_count' WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label' "
    f"WHEN {_ANY_BAD} THEN 'bad_feature' END AS reason FROM p "
    f"WHERE n <> 19 OR label IS NULL OR label NOT IN (0, 1) OR {_ANY_BAD}"
)

REPEATED_SHARDS_SQL = (
    "WITH s AS (SELECT shard, count(*)::BIGINT AS n_lines, list(struct_pack(line_no, line) ORDER BY line_no) AS lines FROM raw_lines GROUP BY shard), "
    "o AS (SELECT shard, n_lines, first_value(shard) OVER (PARTITION BY lines ORDER BY length(shard), shard) AS original FROM s) "
    "SELECT shard, original, n_lines FROM o WHERE shard <> original"
)
