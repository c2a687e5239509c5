"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of its shingles' hashes: the value that
more than half of them have.  Fingerprints that differ in few bits agree on
some of their parts, so only those that share two parts are compared.  The
comparison is bit-sliced: bit planes are stored one after the other, so one
machine word holds one bit of 64 fingerprints, and the distances of 64 pairs
are counted at once by carry-save adders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.llm.components import connected_components
from labelwise.llm.storage import stored

BITS = 64
HASH_SEED = 42
#: Planes after which pairs that are too far apart are given up.
PLANES_AT_ONCE = 8


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed integer, zero where there are no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(shingle_words, len(words))
    shingles = max(0, len(words) - size + 1) if words else 0
    ones = np.zeros(BITS, np.int64)
    for at in range(0, shingles, 65_536):
        part = words[at : at + 65_536 + size - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.array([xxhash.xxh64_intdigest(x, HASH_SEED) for x in joined], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<i8")[0])


def _fingerprints(shingle_words: int) -> Callable:
    @F.pandas_udf(T.LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: fingerprint(x, shingle_words), na_action=None).astype("int64")

    return fingerprints


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def _split(bits: list[int], parts: int) -> list[int]:
    """Masks of ``parts`` runs of bits, as equal in size as can be."""
    bounds = [len(bits) * i // parts for i in range(parts + 1)]
    return [sum(1 << b for b in bits[i:j]) for i, j in zip(bounds, bounds[1:])]


def first_masks(radius: int) -> list[int]:
    """Every two of ``radius + 2`` parts: fingerprints within the radius agree on one of these masks at least."""
    parts = _split(list(range(BITS)), radius + 2)
    return [_signed(a | b) for a, b in combinations(parts, 2)]


def finer_masks(mask: int, radius: int) -> list[int]:
    """Masks with more bits, such that fingerprints within the radius that agree on ``mask`` agree on one of them."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [_signed(mask & (1 << BITS) - 1 | part) for part in _split(free, radius + 1)]


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes: row b has bit b of all fingerprints, 64 of them a word; one word of padding follows."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    words = -(-len(prints) // 64) + 1
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, words * 8 - packed.shape[1])))).view("<u8")


def _near_pairs(prints: np.ndarray, ends: np.ndarray, steps: range, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions ``i, i + step``, both before the end of i's bucket, within the radius of each other."""
    planes = _planes(prints)
    words, at = planes.shape[1] - 1, np.arange(len(prints))
    pairs = np.packbits([at + step < ends for step in steps], axis=1, bitorder="little")
    pairs = np.pad(pairs, ((0, 0), (0, words * 8 - pairs.shape[1]))).view("<u8")
    step, word = np.nonzero(pairs)
    near, step = pairs[step, word], step + steps.start
    counters = [np.zeros_like(near) for _ in range((radius + 1).bit_length())]
    for first in range(0, BITS, PLANES_AT_ONCE):
        other, bits = word + step // 64, (step % 64).astype("<u8")
        after = np.minimum(other + 1, words)
        for plane in planes[first : first + PLANES_AT_ONCE]:
            moved = plane[other] >> bits | plane[after] << (np.uint64(64) - bits)
            carry = (plane[word] ^ moved) & near
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            above, equal = np.zeros_like(near), near
            for i in range(len(counters) - 1, -1, -1):
                if radius >> i & 1:
                    equal = equal & counters[i]
                else:
                    above |= equal & counters[i]
                    equal = equal & ~counters[i]
            near = near & ~above
        left = np.flatnonzero(near)  # words in which all pairs are too far apart are given up
        word, step, near, counters = word[left], step[left], near[left], [x[left] for x in counters]
    found, bit = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return word[found] * 64 + bit, word[found] * 64 + bit + step[found]


def link_buckets(
    prints: np.ndarray, buckets: np.ndarray, radius: int, most_words: int = 1 << 16
) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within the radius of each other in the same bucket.

    Rows of a bucket lie together.  At most one link a row is returned, from
    its position to the first position that it reaches within its bucket.
    """
    root = np.arange(len(prints))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    _, first, number, sizes = np.unique(buckets, return_index=True, return_inverse=True, return_counts=True)
    sizes, step = sizes[number], 1
    while len(rows := np.flatnonzero(sizes > step)):
        ends = np.searchsorted(rows, first[number[rows]]) + sizes[rows]
        steps = range(step, min(2 * step, step + 1 + most_words * 64 // len(rows)))
        for a, b in zip(*_near_pairs(prints[rows], ends, steps, radius)):
            a, b = rows[a], rows[b]
            if root[a] != root[b]:
                a, b = find(a), find(b)
                root[max(a, b)] = min(a, b)
        while (root != root[root]).any():
            root = root[root]
        step = steps.stop
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return linked, root[linked]


LINK_SCHEMA = "a bigint, b bigint, mask bigint"


def _compare(radius: int, most: int, batch_rows: int = 1 << 17) -> Callable:
    """A task that links the fingerprints of each bucket; its rows come sorted by bucket.

    Buckets of more than ``most`` rows are not compared: their rows are passed
    on with their mask, for finer buckets.
    """

    def out(a: np.ndarray, b: np.ndarray, masks: np.ndarray | None = None) -> pd.DataFrame:
        return pd.DataFrame({"a": a, "b": b, "mask": pd.array([None] * len(a) if masks is None else masks, "Int64")})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []  # rows of fingerprint and mask, not compared yet
        passed = None  # the large bucket whose first rows have been passed on

        def compared(rows: np.ndarray, ended: bool) -> Iterator[pd.DataFrame]:
            """Deal with whole buckets; hold back the last one while more of it may come."""
            nonlocal held, passed
            prints, masks = rows
            keys = prints & masks
            new = np.r_[True, (np.diff(keys) != 0) | (np.diff(masks) != 0)]
            starts, bucket = np.flatnonzero(new), np.cumsum(new) - 1
            sizes = np.diff(np.r_[starts, len(prints)])
            large = sizes > most
            large[0] |= passed == (masks[0], keys[0])
            if not ended:
                passed = (masks[-1], keys[-1]) if large[-1] else None
            go_on = large[bucket]
            if go_on.any():
                yield out(prints[go_on], prints[go_on], masks[go_on])
            kept = ended or large[-1]
            whole = ~go_on if kept else ~go_on & (bucket < len(starts) - 1)
            held = [] if kept else [rows[:, starts[-1] :]]
            values = prints[whole]
            a, b = link_buckets(values, bucket[whole], radius)
            yield out(values[a], values[b])

        for batch in batches:
            held.append(np.array([batch["fingerprint"], batch["mask"]], np.int64))
            if sum(x.shape[1] for x in held) >= batch_rows:
                yield from compared(np.concatenate(held, axis=1), False)
        if sum(x.shape[1] for x in held):
            yield from compared(np.concatenate(held, axis=1), True)

    return compare


def link_fingerprints(prints: DataFrame, radius: int, bucket_rows: int = 1 << 13) -> DataFrame:
    """Links ``a, b`` that join every two distinct ``fingerprint`` values within ``radius`` bits, directly or by others.

    Buckets with more than ``bucket_rows`` fingerprints are parted by more of
    their bits until they are small enough, so a corpus full of near copies of
    one text needs no large comparison.
    """
    masks = F.array(*map(F.lit, first_masks(radius)))
    rows = prints.select("fingerprint", F.explode(masks).alias("mask"))
    links = []
    while True:
        key = F.col("fingerprint").bitwiseAND(F.col("mask"))
        sorted_rows = rows.repartition("mask", key).sortWithinPartitions("mask", key)
        found = stored(sorted_rows.mapInPandas(_compare(radius, bucket_rows), LINK_SCHEMA), "fingerprint-links")
        links.append(found.where("mask IS NULL").select("a", "b"))
        large = [x["mask"] for x in found.where("mask IS NOT NULL").select("mask").distinct().collect()]
        if not large:
            break
        finer = F.create_map(*(x for m in large for x in (F.lit(m), F.array(*map(F.lit, finer_masks(m, radius))))))
        rows = found.where("mask IS NOT NULL").select(
            F.col("a").alias("fingerprint"), F.explode(finer[F.col("mask")]).alias("mask")
        )
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def find_near_copies(docs: DataFrame, *, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints can be reached from each other in steps of at most ``radius`` bits.

    Letters A to Z are lower-cased, words are parted by ASCII white space, and
    shingles of ``shingle_words`` words count as often as they occur.  A text
    with fewer words is one shingle; one without words, or null, has
    fingerprint zero.  Returns ``doc_id``, ``fingerprint`` (an integer) and
    ``component_id``, the smallest ``doc_id`` of the group.  Rows with a null
    id are grouped too, but never name a group that has another id.
    """
    made = _fingerprints(shingle_words)(F.col("text").cast("string"))
    marked = stored(docs.select("doc_id", made.alias("fingerprint")), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(prints, radius)).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    named = stored(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "group-names")
    of_print = stored(grouped.join(named, "component").select("fingerprint", "component_id"), "groups")
    return marked.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
