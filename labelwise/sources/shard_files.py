"""Raw CSV shard files as (shard, line_no, line) rows.

Each shard file is read whole (``wholetext``), so line numbers are exact and
blank lines keep their place; the file is then split into its physical lines
on the executors.  The shard name is the Hive-style ``shard=`` folder value
when the files are laid out that way (as Spark writes them with
``partitionBy``), otherwise the file path relative to the landing root.
Shard files are expected to be modest (megabytes); a single file must stay
well below the 2 GB row limit.

A file that ends with a newline yields one empty trailing element; it is a
blank line, and every consumer of raw lines skips blank lines.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.sources.storage import require_path


PARTITIONED_SCHEMA = T.StructType([T.StructField("value", T.StringType()), T.StructField("shard", T.StringType())])


def split_lines(files: DataFrame, root: str) -> DataFrame:
    """Explode whole-file rows into one row per physical line."""
    if "shard" in files.columns:
        shard = F.col("shard")
    else:
        # Strip everything up to and including the landing root from the path.
        tail = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
        shard = F.regexp_replace(F.col("_metadata.file_path"), r"^.*?" + re.escape(tail), "")
    lines = files.select(shard.alias("shard"), F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"))
    return lines.select("shard", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def read_shard_files(spark: SparkSession, root: str, partitioned: bool = True) -> DataFrame:
    """Batch read of every shard file below ``root``; fails when it is missing."""
    require_path(spark, root)
    if partitioned:
        files = spark.read.schema(PARTITIONED_SCHEMA).text(root, wholetext=True)
    else:
        files = spark.read.option("recursiveFileLookup", True).text(root, wholetext=True).select("value", "_metadata")
    return split_lines(files, root)


def shard_folder(root: str, shard: str) -> str:
    """Folder holding one shard's file in the ``shard=<name>`` layout (name escaped as Spark does)."""
    from urllib.parse import quote

    return f"{root.rstrip('/')}/shard={quote(shard, safe='')}"


def write_shard(lines: DataFrame, root: str, shard: str) -> None:
    """Write one shard's lines, in line order, as a single text file below ``root``."""
    one = lines.where(F.col("shard") == shard).repartition(1).sortWithinPartitions("line_no").select("line")
    one.write.mode("errorifexists").text(shard_folder(root, shard))


def write_shards(lines: DataFrame, root: str) -> None:
    """Write every shard's lines, in line order, as a text file of its own below ``root``, all in one job."""
    each = lines.select("shard", "line_no", "line").repartition("shard").sortWithinPartitions("shard", "line_no")
    each.select("line", "shard").write.mode("append").partitionBy("shard").text(root)
