"""Exact deduplication by naming blocks of text.

Every text is cut into blocks of a fixed size.  The distinct blocks are sorted
and numbered, so a block's number is its name.  Then every two neighbouring
names get a name in turn, again by sorting and numbering the distinct pairs,
until each text has one name.  Two texts have the same name after the same
number of steps exactly when they are equal.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelwise.llm.storage import stored

#: Stands for the missing neighbour of a text's last name.
NO_NAME = -1


def _number(distinct: DataFrame, keys: list[str]) -> DataFrame:
    """Number rows that differ: each partition is sorted, and its numbers follow those of the one before."""
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def block_key(block: Column, attempt: int) -> Column:
    """128 bits by which a document finds the names of its blocks without carrying their text."""
    return F.struct(
        F.xxhash64(F.lit(2 * attempt), block).alias("high"), F.xxhash64(F.lit(2 * attempt + 1), block).alias("low")
    )


def _name_blocks(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Names of the distinct blocks by key, and the attempt at which no two blocks had the same key."""
    for attempt in count():
        distinct = blocks.groupBy("block").agg(F.lit(1).alias("one"))
        named = _number(distinct, ["block"]).select(block_key(F.col("block"), attempt).alias("key"), "name")
        names = stored(named, "block-names")
        if names.groupBy("key").count().where("count > 1").isEmpty():
            return names, attempt


def name_texts(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Give equal texts the same ``(steps, name)`` and different texts different ones.

    Returns a row a document: ``row`` (a number of its own), ``doc_id``,
    ``text_sha256``, ``steps`` and ``name``.  A null text counts as empty.
    """
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select("doc_id", content.alias("text"))
    last = F.greatest(F.lit(0), F.floor((F.octet_length("text") - 1) / block_bytes)).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.substring(F.col("text"), i * block_bytes + 1, F.lit(block_bytes))
    )
    names, attempt = _name_blocks(texts.select(F.explode(blocks).alias("block")))
    documents = stored(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(blocks, lambda x: block_key(x, attempt)).alias("keys"),
        ),
        "block-keys",
    )
    level = documents.select("row", F.size("keys").alias("names"), F.posexplode("keys").alias("position", "key"))
    level = level.join(names, "key").select("row", "names", "position", "name")
    finished = []
    for steps in count():
        level = stored(level, "text-names")
        finished.append(level.where("names = 1").select("row", F.lit(steps).alias("steps"), "name"))
        several = level.where("names > 1")
        if several.isEmpty():
            break
        side = F.col("position") % 2
        pairs = several.groupBy("row", "names", F.floor(F.col("position") / 2).alias("position")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(NO_NAME)).alias("right"),
        )
        pairs = stored(pairs, "name-pairs")
        names = stored(_number(pairs.select("left", "right").distinct(), ["left", "right"]), "pair-names")
        level = pairs.join(names, ["left", "right"]).select(
            "row", F.ceil(F.col("names") / 2).cast("int").alias("names"), "position", "name"
        )
    return documents.drop("keys").join(reduce(DataFrame.unionByName, finished), "row")


def find_exact_copies(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Which row stays of each group of equal ``text``: the one with the largest ``doc_id``.

    Returns a row for every row of ``docs``: ``doc_id``, ``keep_id`` (the id of
    the row that stays), ``group_size``, ``kept`` and ``text_sha256``.  Texts
    are compared byte by byte; null counts as empty.  Null ids rank lowest.
    Where the largest id is repeated within a group, one of its rows stays.
    Other columns of ``docs`` are not read.
    """
    named = stored(name_texts(docs, block_bytes), "named-texts")
    groups = named.groupBy("steps", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")
    )
    groups = stored(groups, "copies")
    return named.join(groups, ["steps", "name"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )
