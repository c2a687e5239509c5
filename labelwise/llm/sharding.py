"""Even shards by consistent hashing with bounded loads.

The ring has a fixed number of cells.  Each shard stands at many of them by
its virtual nodes, and a cell belongs to the first virtual node clockwise.  A
key goes to its cell's shard while that has room; keys that find it full go on
clockwise to the next shard with room.  Loads are therefore even whatever the
hashes do, and when a shard is added most rows stay where they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN_SCHEMA = "cell int, first bigint, last bigint, shard int, first_slot bigint"


def ring_owners(shards: int, cells: int, virtual_nodes: int) -> np.ndarray:
    """The shard at each cell's next virtual node; the virtual nodes of a shard don't depend on the other shards."""
    nodes = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            nodes.setdefault(xxhash.xxh64_intdigest(f"{shard}/{node}") % cells, shard)
    at = np.array(sorted(nodes))
    return np.array([nodes[x] for x in at])[np.searchsorted(at, np.arange(cells)) % len(at)]


def assign_cells(counts: np.ndarray, owners: np.ndarray, room: np.ndarray) -> pd.DataFrame:
    """Deal the keys of each cell to shards.

    ``counts`` has the keys of each cell, ``room`` how many each shard takes.
    Returns runs: keys ``first`` to ``last`` (exclusive) of a cell go to
    ``shard``, into slots from ``first_slot`` on.
    """
    room, used, runs, over = room.copy(), np.zeros(len(room), np.int64), [], []

    def deal(cell: int, shard: int, first: int, last: int) -> int:
        last = min(last, first + int(room[shard]))
        if last > first:
            runs.append((cell, first, last, shard, int(used[shard])))
            room[shard] -= last - first
            used[shard] += last - first
        return last

    for cell in np.flatnonzero(counts):
        placed = deal(int(cell), int(owners[cell]), 0, int(counts[cell]))
        if placed < counts[cell]:
            over.append((int(cell), placed))
    changes = np.flatnonzero(owners != np.roll(owners, 1))  # where the ring passes to another shard
    for cell, placed in over:
        at = np.searchsorted(changes, cell, "right")
        while placed < counts[cell]:
            placed = deal(cell, int(owners[changes[at % len(changes)]]), placed, int(counts[cell]))
            at += 1
    return pd.DataFrame(runs, columns=[x.split()[0] for x in RUN_SCHEMA.split(", ")])


def shard_documents(
    docs: DataFrame, shards: int, *, slack: float = 0.0, cells: int = 1 << 16, virtual_nodes: int = 128
) -> DataFrame:
    """Give every row a shard by its ``doc_id``, and a slot in it.

    A shard takes at most ``1 + slack`` times the mean number of rows.  Without
    slack, numbers of rows differ by one at most; with more, fewer rows leave
    the shard that their hash names.  Returns ``doc_id``, ``size`` (UTF-8 bytes
    of the text and one more), ``text_crc32``, ``shard`` and ``slot``, gapless
    from 0 in each shard.  A null text counts as empty.  Rows that repeat an id
    or have none are ranked by size and checksum.

    Only these few columns are shuffled, once, by cell; what the cells' counts
    need on the driver is bounded by ``cells``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(cells)).cast("int")
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    ).withColumn("cell", place)
    counts = np.zeros(cells, np.int64)
    found = docs.select("doc_id").withColumn("cell", place).groupBy("cell").count().toPandas()
    counts[found["cell"].to_numpy(int)] = found["count"]
    total = int(counts.sum())
    room = np.array([total // shards + (shard < total % shards) for shard in range(shards)])
    room = np.maximum(room, int(total * (1 + slack) / shards)) if slack else room
    runs = assign_cells(counts, ring_owners(shards, cells, virtual_nodes), room)
    runs = docs.sparkSession.createDataFrame(runs, RUN_SCHEMA)
    order = Window.partitionBy("cell").orderBy("doc_id", "size", "text_crc32")
    return (
        rows.withColumn("rank", F.row_number().over(order) - 1)
        .join(F.broadcast(runs), "cell")
        .where("rank >= first AND rank < last")
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot")
        )
    )
