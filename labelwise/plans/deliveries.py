"""Deliveries of raw files: which repeat others, and loading each file once.

A loaded table is a folder: ``loads/<id>`` has the checked lines and the list
of shards of one run, and counts once its entry in ``_loads`` is written, as the
last step.  A run that fails before leaves nothing that readers see, so it can
be repeated.  One run at a time may load into a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelwise.functions.columns import FEATURES, LABEL
from labelwise.operators import profile, rawlines
from labelwise.sources.reports import export_csv
from labelwise.sources.storage import list_files, write_marker

_SHARDS = "shard string, n_lines bigint, fingerprint string"
_LINES = f"shard string, line_no bigint, line string, reason string, {LABEL} double, {', '.join(f'{f} double' for f in FEATURES)}"


def shard_fingerprints(lines: DataFrame) -> DataFrame:
    """Number of lines and a fingerprint of each shard's line numbers and texts, whatever the order of rows."""
    hashes = F.xxhash64("line_no", "line"), F.xxhash64("line", F.lit("again"), "line_no")
    mixed = F.concat_ws("-", F.count(F.lit(1)), *[F.hex(F.bit_xor(x)) for x in hashes])
    return lines.groupBy("shard").agg(F.count(F.lit(1)).alias("n_lines"), mixed.alias("fingerprint"))


def repeated_shards(lines: DataFrame) -> DataFrame:
    """Shards that hold the same lines as another one, with their ``original``: the shortest name, then the first.

    Fingerprints find them; then their lines are compared one by one.
    """
    alike = Window.partitionBy("fingerprint").orderBy(F.char_length("shard"), "shard")
    named = shard_fingerprints(lines).withColumn("original", F.first("shard").over(alike))
    copies = named.where("shard != original").select("shard", "original", "n_lines")
    own = lines.join(copies, "shard").select("shard", "original", "n_lines", "line_no", "line")
    other = lines.select(F.col("shard").alias("original"), "line_no", "line")
    same = own.join(other, ["original", "line_no", "line"]).groupBy("shard", "original", "n_lines").count()
    return same.where("count = n_lines").drop("count")


def _loads(spark: SparkSession, table: str) -> list[str]:
    return [f"{table}/loads/{name}" for name in list_files(spark, f"{table}/_loads")]


def _loaded(spark: SparkSession, table: str, part: str, schema: str) -> DataFrame:
    # A load without such lines has no folder for them.
    paths = [f"{load}/{part}" for load in _loads(spark, table) if part.split("/")[-1] in list_files(spark, f"{load}/{part}".rsplit("/", 1)[0])]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def loaded_rows(spark: SparkSession, table: str) -> DataFrame:
    """The accepted lines of all loads as typed rows."""
    return _loaded(spark, table, "lines/accepted=true", _LINES).select(LABEL, *FEATURES, "shard", "line_no")


def rejected_lines(spark: SparkSession, table: str) -> DataFrame:
    """The rejected lines of all loads, with the reason."""
    return _loaded(spark, table, "lines/accepted=false", _LINES).select("shard", "line_no", "line", "reason")


def load_delivery(lines: DataFrame, table: str, reports: str) -> DataFrame:
    """Load each shard of a delivery that is new to ``table``, then write the data reports anew.

    Shards loaded before, and copies of them or of others in the delivery, are
    left out.  A row a shard: ``copy_of``, the shard that has its lines (null if
    it was loaded now), ``n_accepted`` and ``n_rejected``.
    """
    spark = lines.sparkSession
    before = _loaded(spark, table, "shards", _SHARDS)
    known = before.groupBy("fingerprint").agg(F.min_by("shard", F.struct(F.char_length("shard"), "shard")).alias("earlier"))
    names = before.select("shard", F.col("shard").alias("same_name"))
    copies = repeated_shards(lines).select("shard", "original")
    found = shard_fingerprints(lines).join(names, "shard", "left").join(known, "fingerprint", "left").join(copies, "shard", "left")
    load = uuid.uuid4().hex
    place = f"{table}/loads/{load}"
    # Written first: later steps must not see this run's own shards as loaded.
    found = found.select("shard", "n_lines", "fingerprint", F.coalesce("same_name", "earlier", "original").alias("copy_of"))
    found.write.parquet(f"{place}/delivered")
    found = spark.read.parquet(f"{place}/delivered")
    new = found.where("copy_of IS NULL").drop("copy_of")
    if not new.isEmpty():
        checked = rawlines.check_lines(lines.join(new.select("shard"), "shard", "left_semi"))
        accepted = F.col("reason").isNull().alias("accepted")
        text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
        rows = checked.select("shard", "line_no", text, "reason", LABEL, *FEATURES, accepted)
        rows.write.partitionBy("accepted").parquet(f"{place}/lines")
        new.write.parquet(f"{place}/shards")
        write_marker(spark, f"{table}/_loads/{load}")
    typed = loaded_rows(spark, table)
    distribution, overall, _ = profile.class_profiles(typed.select(LABEL, *FEATURES))
    export_csv(distribution, f"{reports}/data_quality", [LABEL], replace=True)
    export_csv(overall, f"{reports}/feature_summary_overall", replace=True)
    counts = [
        rows.groupBy("shard").agg(F.count(F.lit(1)).alias(name))
        for rows, name in ((typed, "n_accepted"), (rejected_lines(spark, table), "n_rejected"))
    ]
    listed = found.join(counts[0], "shard", "left").join(counts[1], "shard", "left")
    now = [F.when(F.col("copy_of").isNull(), F.coalesce(c, F.lit(0))).otherwise(0).alias(c) for c in ("n_accepted", "n_rejected")]
    return listed.select("shard", "copy_of", *now)
