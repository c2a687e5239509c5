"""Ingest raw CSV lines into the typed labelled table and a head sample.

The full table is written as Parquet over an even spread of files; the head
sample (first rows by shard then line number) is taken from the written
table, so the raw text is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.operators import rawlines, sampling
from labelwise.sources.csv_files import read_labeled_csv
from labelwise.sources.shard_files import read_shard_files
from labelwise.sources.storage import require_path
from labelwise.sources.tables import write_table


def ingest_lines(
    lines: DataFrame,
    full_path: str,
    sample_path: str,
    sample_rows: int = 200_000,
    partitions: int | None = None,
    replace: bool = False,
) -> DataFrame:
    """Parse (shard, line_no, line) rows, write the typed table and its head sample; return the table.

    With ``partitions`` the table is spread evenly over that many files;
    otherwise each task writes its own file.  With ``replace`` both become the
    newest versions of what is there.
    """
    full = write_table(rawlines.parse_lines(lines), full_path, partitions, replace=replace)
    write_table(sampling.head_sample(full, sample_rows, ["shard", "line_no"]), sample_path, replace=replace)
    return full


def ingest_files(
    spark: SparkSession,
    root: str,
    full_path: str,
    sample_path: str,
    sample_rows: int = 200_000,
    partitions: int | None = None,
    replace: bool = False,
) -> DataFrame:
    """Read every shard file below ``root`` (fails when missing) and ingest it."""
    return ingest_lines(read_shard_files(spark, root), full_path, sample_path, sample_rows, partitions, replace)


def quarantine_lines(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write all checked lines in one pass, partitioned by ``accepted``; return accepted rows and rejected lines.

    An accepted row keeps no text, a rejected line no numbers.
    """
    accepted = F.col("reason").isNull()
    kept = [F.when(accepted, F.col(c)).alias(c) for c in rawlines.TYPED_COLUMNS[2:]]
    checked = rawlines.check_lines(lines).select(
        "shard", "line_no", F.when(~accepted, F.col("line")).alias("line"), "reason", *kept, accepted.alias("accepted")
    )
    checked.write.mode("errorifexists").partitionBy("accepted").parquet(path)
    written = lines.sparkSession.read.schema(checked.schema).parquet(path)
    good, bad = written.where("accepted"), written.where("NOT accepted")
    return rawlines.split_checked(good)[0], rawlines.split_checked(bad)[1]


def ingest_csv(
    spark: SparkSession,
    csv_path: str,
    full_path: str,
    sample_path: str,
    n_features: int = 18,
    sample_rows: int = 200_000,
    partitions: int | None = None,
    replace: bool = False,
) -> DataFrame:
    """Positional CSV to a full Parquet table (optionally spread over ``partitions`` files) and a head sample.

    The head sample is any ``sample_rows`` rows of the written table, not a
    random sample.
    """
    full = write_table(read_labeled_csv(spark, csv_path, n_features), full_path, partitions, replace=replace)
    write_table(sampling.head_sample(full, sample_rows), sample_path, replace=replace)
    return full


def audit_csv(spark: SparkSession, path: str) -> DataFrame:
    """Field-count and label audit of every line of the CSV files at ``path``, one row per file."""
    require_path(spark, path)
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("shard"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line")
    )
    return rawlines.audit_lines(lines)
