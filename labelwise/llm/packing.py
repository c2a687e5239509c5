"""Packing of documents into sequences of a fixed number of tokens.

How to pack depends only on how many pieces there are of each length, so the
plan is made from that histogram, whose size the sequence length bounds.  It
first joins lengths that fill a sequence exactly: the longest piece left with
one, two or three others whose sum is its gap, as often as their counts allow.
What remains goes, longest first, where it leaves the least room.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelwise.llm.storage import stored
from labelwise.llm.tokens import ID, encode_column

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class _Sums:
    """Which sums one, two and three of the available lengths make, as sets of bits."""

    def __init__(self, left: list[int]):
        self.left = left
        self.ones = self.twos = self.threes = 0
        for length, count in enumerate(left):
            if count:
                self.ones |= 1 << length
        self._index()

    def _index(self) -> None:
        self.lengths = [x for x in range(len(self.left) - 1, 0, -1) if self.left[x]]
        within = (1 << len(self.left)) - 1
        self.twos = self.threes = 0
        for length in self.lengths:
            self.twos |= self.ones << length & within
        for length in self.lengths:
            self.threes |= self.twos << length & within

    def remove(self, length: int) -> None:
        self.ones &= ~(1 << length)
        self._index()

    def _enough(self, lengths: tuple[int, ...]) -> bool:
        return all(self.left[x] >= n for x, n in Counter(lengths).items())

    def filling(self, first: int, gap: int) -> tuple[int, ...] | None:
        """Up to three lengths that fill the gap beside ``first``, the largest possible first."""
        if self.ones >> gap & 1 and self._enough((first, gap)):
            return (gap,)
        if self.twos >> gap & 1:
            for a in self.lengths:
                if gap > a >= gap - a and self.ones >> gap - a & 1 and self._enough((first, a, gap - a)):
                    return a, gap - a
        if self.threes >> gap & 1:
            for a in self.lengths:
                if a < gap <= 3 * a and self.twos >> gap - a & 1:
                    for b in self.lengths:
                        c = gap - a - b
                        if a >= b >= c > 0 and self.ones >> c & 1 and self._enough((first, a, b, c)):
                            return a, b, c
        return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Lengths that share a sequence, and how many sequences are made that way.

    ``counts`` has the number of pieces of each length, 1 to ``capacity``.
    Every piece is used exactly once.
    """
    left = [0] * (capacity + 1)
    for length, count in counts.items():
        left[length] = count
    plan: list[tuple[tuple[int, ...], int]] = []
    if left[capacity]:
        plan.append(((capacity,), left[capacity]))
        left[capacity] = 0
    sums = _Sums(left)
    for first in range(capacity - 1, 0, -1):
        while left[first] and (rest := sums.filling(first, capacity - first)):
            uses = Counter((first, *rest))
            times = min(left[x] // n for x, n in uses.items())
            plan.append(((first, *rest), times))
            for length, n in uses.items():
                left[length] -= n * times
                if not left[length]:
                    sums.remove(length)
    return plan + _best_fit(left, capacity)


def _best_fit(left: list[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, for all pieces of a length and all sequences alike at once."""
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity, 0, -1):
        count = left[length]
        while count:
            gap = min((x for x in open_by_gap if x >= length), default=None)
            lengths, alike = open_by_gap[gap].pop() if gap else ((), count)
            room = gap or capacity
            if gap and not open_by_gap[gap]:
                del open_by_gap[gap]
            each = min(room // length, count)
            filled = min(alike, count // each)
            open_by_gap.setdefault(room - each * length, []).append((lengths + (length,) * each, filled))
            count -= each * filled
            if gap and alike > filled:
                open_by_gap.setdefault(gap, []).append((lengths, alike - filled))
    return [x for alike in open_by_gap.values() for x in alike]


def _cut(tokenizer: str, end_id: int, capacity: int) -> Callable:
    """A task that encodes documents and cuts those over ``capacity``; only the first piece may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], ID).tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in encode_column(batch, tokenizer):
                ids = memoryview(ids + end)
                total = len(ids) // ID.itemsize
                bounds = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    crc = zlib.crc32(ids[start * ID.itemsize : stop * ID.itemsize])
                    rows.append((doc_id, piece, start, stop - start, crc))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, types)], names=[x.split()[0] for x in PIECE_SCHEMA.split(", ")]
            )

    return cut


def _place(plan: list[tuple[tuple[int, ...], int]]) -> Callable:
    """A task that looks up each piece's sequence by its length and its rank among pieces of that length."""
    used: Counter[int] = Counter()
    runs, sequences = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            runs.append((length, used[length], sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    length, rank, sequence, offset = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    key = (length << 44) + rank

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            at = np.searchsorted(key, (rows["length"].to_numpy() << 44) + rows["rank"].to_numpy(), "right") - 1
            rows["sequence_id"] = sequence[at] + rows["rank"].to_numpy() - rank[at]
            rows["offset"] = offset[at]
            yield rows.drop(columns="rank")

    return place


def _parts_of(histogram: dict[int, int], capacity: int, part_pieces: int) -> Column:
    """In how many parts pieces of a length are ranked, looked up by ``length``."""
    parts = [histogram.get(length, 0) // part_pieces + 1 for length in range(capacity)]
    return F.get(F.split(F.lit(",".join(map(str, parts))), ",").cast("array<bigint>"), F.col("length").cast("int"))


def pack_documents(
    docs: DataFrame, tokenizer: str, *, capacity: int = 2048, end_id: int = 0, part_pieces: int = 50_000
) -> DataFrame:
    """Pack the ``text`` of every row into as few sequences of at most ``capacity`` tokens as the plan finds.

    ``tokenizer`` is the tokenizer file's text; each document ends with
    ``end_id``, and a null or empty text is that id alone.  A document longer
    than ``capacity`` is cut into pieces of that length, of which the first may
    be shorter.  Returns a row a piece: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``.  Repeated or null ids are packed like any
    others.  Full pieces are sequences of their own and need no plan.  Others
    of one length are ranked in parts of about ``part_pieces``, so that a
    length which many documents share is no single task's work.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cut = docs.mapInArrow(_cut(tokenizer, end_id, capacity), PIECE_SCHEMA)
    pieces = stored(cut.withColumn("row", F.monotonically_increasing_id()), "pieces")
    columns = [x.split()[0] for x in PIECE_SCHEMA.split(", ")]
    shorter = pieces.where(F.col("length") < capacity)
    histogram = {x["length"]: x["count"] for x in shorter.groupBy("length").count().collect()}
    plan = plan_sequences(histogram, capacity)
    full = pieces.where(F.col("length") == capacity).select(
        *columns, (F.col("row") + sum(times for _, times in plan)).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    part = F.pmod(F.xxhash64("row"), _parts_of(histogram, capacity, part_pieces))
    shorter = shorter.withColumn("part", part)
    counts = shorter.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    ranked = (
        shorter.withColumn("within", within)
        .join(counts.select("length", "part", before.alias("before")), ["length", "part"])
        .withColumn("rank", F.col("before") + F.col("within"))
        .select(*columns, "rank")
    )
    return full.unionAll(ranked.mapInPandas(_place(plan), f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint"))
