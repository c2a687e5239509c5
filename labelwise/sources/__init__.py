"""Readers and writers: Parquet tables, shard files, the results log, CSV reports."""

from labelwise.sources.csv_files import labeled_schema, read_labeled_csv
from labelwise.sources.reports import export_csv
from labelwise.sources.results_log import LOG_COLUMNS, METRIC_COLUMNS, append_results, read_results
from labelwise.sources.shard_files import read_shard_files, split_lines
from labelwise.sources.storage import checkpoint_root, path_exists, require_path, scratch_path
from labelwise.sources.tables import read_named, read_table, table_path, write_table

__all__ = [
    "labeled_schema",
    "read_labeled_csv",
    "export_csv",
    "LOG_COLUMNS",
    "METRIC_COLUMNS",
    "append_results",
    "read_results",
    "read_shard_files",
    "split_lines",
    "checkpoint_root",
    "path_exists",
    "require_path",
    "scratch_path",
    "read_named",
    "read_table",
    "table_path",
    "write_table",
]
