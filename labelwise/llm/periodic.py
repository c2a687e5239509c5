"""Stretches of text that repeat with a period, found from an enhanced suffix array.

A stretch with period p holds a square, two equal neighbours of p words, that
branches: the words after its halves differ.  The suffixes at the two halves
then lie in different children of an interval of the suffix array whose common
prefix is p words long.  So for each interval the suffixes of the smaller child
look p words ahead and back for a partner in the other one.  Squares are then
turned back to the start of their stretch.  No tree is built: intervals are
pairs of bounds, and all of them are handled by array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from labelwise.llm.words import hash_runs, slices

RUNS_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, kept: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
#: Suffixes that look for a partner at a time.
LOOKS_AT_ONCE = 1 << 21
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of words as themselves, white space as 0; a zero byte in a text becomes one that UTF-8 never uses.
_WORD_BYTES = np.arange(256, dtype=np.uint8)
_WORD_BYTES[[0]] = 255
_WORD_BYTES[[32, *range(9, 14)]] = 0


def _repeated_parts(words: np.ndarray, doc: np.ndarray, width: int) -> np.ndarray:
    """Marks words in a stretch of ``width`` (a power of two) that its document has more than once."""
    grams, size = words, 1
    while size < width:
        grams = grams[:-size] * _STEP ^ (grams[size:] + np.uint64(size)) * np.uint64(0xC2B2AE3D27D4EB4F)
        grams ^= grams >> np.uint64(31)
        size *= 2
    marked = np.zeros(len(words) + 1, np.int32)
    at = np.flatnonzero(doc[: len(grams)] == doc[width - 1 :]) if len(grams) else np.zeros(0, np.int64)
    keys = grams[at] ^ doc[at].astype(np.uint64) * _STEP
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    np.add.at(marked, at[again], 1)
    np.add.at(marked, at[again] + width, -1)
    return np.cumsum(marked[:-1]) > 0


def _names(first: np.ndarray) -> list[np.ndarray]:
    """Names in order of all stretches of 1, 2, 4, ... items, until each is unique; -1 stands past the end."""
    found = np.unique(first, return_inverse=True)[1]
    names, n = [np.append(found, -1)], len(first)
    while found.max(initial=0) + 1 < n:
        size = 1 << len(names) - 1
        after = np.full(n, -1)
        after[: max(0, n - size)] = found[size:]
        found = np.unique(found * (n + 1) + after + 1, return_inverse=True)[1]
        names.append(np.append(found, -1))
    return names


def _common(names: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many items follow alike at ``a`` and ``b``."""
    length = np.zeros(len(a), np.int64)
    for level in range(len(names) - 1, -1, -1):
        length += (names[level][a + length] == names[level][b + length]).astype(np.int64) << level
    return length


def _intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between neighbours in the suffix array where its left part begins and its right part ends."""
    depths = lcp.tolist()
    left, right, open_borders = [0] * len(depths), [len(depths)] * len(depths), [0]
    for border in range(1, len(depths)):
        depth = depths[border]
        while depths[open_borders[-1]] > depth:
            right[open_borders.pop()] = border
        left[border] = open_borders[-1]
        open_borders.append(border)
    return np.array(left), np.array(right)


def _squares(order: np.ndarray, rank: np.ndarray, lcp: np.ndarray, longest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and periods of branching squares; ``longest`` is the longest period of interest at each suffix."""
    left, right = _intervals(lcp)
    borders = np.flatnonzero((lcp > 0) & (lcp <= longest[order]))
    before, after = borders - left[borders], right[borders] - borders
    size = np.minimum(before, after)
    for some in np.array_split(np.arange(len(borders)), int(size.sum()) // LOOKS_AT_ONCE + 1):
        border, count = borders[some], size[some]
        in_left = before[some] <= after[some]
        begin = np.where(in_left, left[border], border)
        place = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        suffix, period = order[place], np.repeat(lcp[border], count)
        other_begin = np.repeat(np.where(in_left, border, left[border]), count)
        other_end = np.repeat(np.where(in_left, right[border], border), count)
        for partner in (suffix + period, suffix - period):
            inside = (partner >= 0) & (partner < len(order))
            at = rank[np.where(inside, partner, 0)]
            found = inside & (at >= other_begin) & (at < other_end)
            yield np.minimum(suffix, partner)[found], period[found]


def find_runs(words: np.ndarray, doc: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """All runs of a slice of documents as rows ``start, length, period``, by start and period.

    ``words`` are numbers that stand for words, ``doc`` their documents in
    ascending order.  A run with period p has at least ``min_length`` words and
    ``min_repeats * p``, so its first words come again; only such parts of a
    document are indexed.
    """
    again = min_length - min_length // min_repeats
    kept = np.flatnonzero(_repeated_parts(words, doc, 1 << max(1, again).bit_length() - 1))
    if not len(kept):
        return np.zeros((0, 3), np.int64)
    part = np.cumsum((np.diff(kept, prepend=-2) != 1) | (np.diff(doc[kept], prepend=-1) != 0))
    # Words of different parts have different names, so nothing is alike across parts.
    word = np.unique(words[kept], return_inverse=True)[1]
    names = _names(part * (len(kept) + 1) + word)
    rank = names[-1][:-1]
    order = np.empty(len(kept), np.int64)
    order[rank] = np.arange(len(kept))
    lcp = np.zeros(len(kept), np.int64)
    lcp[1:] = _common(names, order[:-1], order[1:])
    longest = np.bincount(part)[part] // min_repeats
    runs = []
    for start, period in _squares(order, rank, lcp, longest):
        end = start + 2 * period
        for level in range(len(names) - 1, -1, -1):
            back = start - (1 << level)
            first = np.maximum(back, 0)
            turns = (back >= 0) & (names[level][first] == names[level][first + period])
            start = np.where(turns, back, start)
        enough = end - start >= np.maximum(min_length, min_repeats * period)
        runs.append(np.stack([kept[start], end - start, period], axis=1)[enough])
    found = np.concatenate(runs)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    first = np.ones(len(found), bool)  # a stretch of period p also repeats with 2p, 3p, ...
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _without(text: bytes, runs: np.ndarray) -> bytes:
    """The text's words but for repetitions, joined by spaces."""
    words = text.split()
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()])


def periodic_runs(text: Column, *, min_length: int = 24, min_repeats: int = 3) -> Column:
    """The runs of each text, and the text with each run cut to its first period.

    Words are parted by white space (space, tab to carriage return) and
    numbered from 0.  A run is a longest stretch in which words ``period``
    apart are the same, with its smallest period; it has at least
    ``min_length`` words and ``min_repeats`` periods.  The result has ``runs``
    (``start, length, period``, by start and period) and ``kept``, the words
    outside repetitions joined by single spaces.  A null or empty text has no
    runs and an empty ``kept``.  Words are told apart by 64-bit hashes.
    """

    @arrow_udf(RUNS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        sizes, found, kept = [], [], []
        for _, data, begins in slices(texts.to_pylist()):
            starts, words = hash_runs(_WORD_BYTES[data])
            bounds = np.searchsorted(starts, begins)
            doc = np.repeat(np.arange(len(begins) - 1), np.diff(bounds))
            runs = find_runs(words, doc, min_length, min_repeats)
            ends = np.searchsorted(runs[:, 0], bounds)
            runs[:, 0] -= np.repeat(bounds[:-1], np.diff(ends))
            found.append(runs)
            sizes.append(np.diff(ends))
            whole = data.tobytes()
            for i, (begin, end) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
                text = whole[begin:end]
                own = runs[ends[i] : ends[i + 1]] if ends[i + 1] > ends[i] else None
                kept.append(b" ".join(text.split()) if own is None else _without(text, own))
        runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
        offsets = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
        items = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], fields=list(_RUN))
        lists = pa.ListArray.from_arrays(pa.array(offsets), items)
        return pa.StructArray.from_arrays([lists, pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "kept"])

    return find(text)
