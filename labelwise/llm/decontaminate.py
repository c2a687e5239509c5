"""Benchmark passages in documents, found by their rare words first and word order second.

A passage that has most of an item's words lacks few of them, so it has some of
any larger set of them.  For each item that set is its rarest words in the
corpus: stretches of a document with enough of these are candidates, and no
other stretch can hold the item.  A candidate is a leak if it has the item's
words in the item's order, all but a few; or fewer of them, as in a paraphrase,
together with the item's answer.

The corpus is read twice, once for document frequencies and once to search,
and never shuffled.  The benchmark is the query set; it is taken in blocks of
items, each of which fits in every task's memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.llm.words import Words, hashed_words

#: Words a passage for document frequencies has, and words that may stand between those of an item.
STRIDE = 16
RARE_WORDS = 5
#: A candidate has at least so many of an item's rare words, or this share of its length if that is more.
LEAST_RARE, RARE_SHARE = 3, 0.2
#: Rare words found in texts are handled in parts of about so many, a longer text in one.
MATCHES_AT_ONCE = 1 << 21
LEAKS = T.ArrayType(
    T.StructType([T.StructField("item_id", T.LongType()), T.StructField("similarity", T.DoubleType())])
)


class _Item(NamedTuple):
    item_id: int | None
    words: list[int]
    places: dict[int, int]  # of each word, one bit a place
    answer: frozenset[int]
    least_answer: int  # how many of the answer's words a paraphrase has
    short: bool  # found only word for word, with its answer


class _Index(NamedTuple):
    """What a task needs to search for a block of items.

    An entry is a rare word of an item; entries are in the order of the vocabulary.
    """

    items: list[_Item]
    vocabulary: np.ndarray
    bounds: np.ndarray  # the entries of word i are bounds[i] to bounds[i + 1]
    owners: np.ndarray  # the item of each entry
    times: np.ndarray  # how often the item has the entry's word
    needed: np.ndarray  # how many words of each item's entries a candidate has
    reach: np.ndarray  # a window is two of these long and begins at every one, so any text of that length lies whole in one


def _numbers(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Each word's number in the sorted vocabulary; its length for other words."""
    at = np.searchsorted(vocabulary, hashes)
    at[at == len(vocabulary)] = 0
    return np.where(vocabulary[at] == hashes, at, len(vocabulary))


def _counter(vocabulary: np.ndarray) -> Callable:
    """A task that counts, for each word of the vocabulary, the passages of one stride that have it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, passages = np.zeros(len(vocabulary) + 1, np.int64), 0
        for batch in batches:
            for words in hashed_words(batch["text"]):
                lengths = np.diff(words.bounds)
                place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], lengths)
                passage = np.cumsum(place % STRIDE == 0) - 1
                numbers = _numbers(words.hashes, vocabulary)
                known = numbers < len(vocabulary)
                pairs = np.unique(passage[known] * len(vocabulary) + numbers[known])
                counts[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
                passages += int((-(-lengths // STRIDE)).sum())
        counts[-1] = passages
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"word": found, "n": counts[found]})

    return count


def _document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    found = docs.select("text").mapInPandas(_counter(vocabulary), "word long, n long").groupBy("word").agg(F.sum("n"))
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for word, n in found.collect():  # a row for each word of the block of items
        counts[word] = n
    return counts[:-1], int(counts[-1])


def _index(docs: DataFrame, items: pd.DataFrame, least_share: float, least_words: int) -> _Index | None:
    """The rare words of a block of items, or None if there is nothing to search for."""
    rows = [next(iter(hashed_words([text]))).hashes for text in items["text"]]
    answers = [next(iter(hashed_words([answer]))).hashes.tolist() for answer in items["answer"]]
    kept = [i for i, words in enumerate(rows) if len(words) > 1 or len(words) and answers[i]]
    if not kept:
        return None
    vocabulary = np.unique(np.concatenate([rows[i] for i in kept]))
    frequency, _ = _document_frequencies(docs, vocabulary)
    found, needed, entries = [], [], []
    for i in kept:
        size = len(rows[i])
        numbers, times = np.unique(np.searchsorted(vocabulary, rows[i]), return_counts=True)
        rarest = np.argsort(frequency[numbers], kind="stable")
        numbers, times = numbers[rarest], times[rarest]
        short = size < least_words
        lacking = 0 if short else size - math.ceil(least_share * size - 1e-9)
        total = np.cumsum(times)
        used = min(len(total), int(np.searchsorted(total, lacking + max(LEAST_RARE, int(RARE_SHARE * size)))) + 1)
        needed.append(int(total[used - 1]) - lacking)
        entries.append(np.stack([numbers[:used], np.full(used, len(found)), times[:used]]))
        places: dict[int, int] = {}
        for place, word in enumerate(rows[i].tolist()):
            places[word] = places.get(word, 0) | 1 << place
        if answers[i] or short:
            known = frozenset(answers[i])
            least_known = len(known)
        else:
            known = frozenset(vocabulary[numbers[:RARE_WORDS]].tolist())
            least_known = len(known) // 2 + 1
        item_id = items["item_id"].iloc[i]
        item_id = None if pd.isna(item_id) else int(item_id)
        found.append(_Item(item_id, rows[i].tolist(), places, known, least_known, short))
    words, owners, times = np.concatenate(entries, axis=1)
    order = np.argsort(words, kind="stable")
    used, begins = np.unique(words[order], return_index=True)
    reach = np.array([len(item.words) + STRIDE for item in found])
    bounds = np.append(begins, len(order))
    return _Index(found, vocabulary[used], bounds, owners[order], times[order], np.array(needed), reach)


def common_subsequence(item: list[int], places: dict[int, int], words: list[int]) -> int:
    """Length of the longest common subsequence of an item and other words, for all places of the item at once."""
    free = everything = (1 << len(item)) - 1
    for word in words:
        if matched := free & places.get(word, 0):
            free = (free + matched | free - matched) & everything
    return len(item) - free.bit_count()


def _candidates(words: Words, index: _Index) -> Iterator[tuple[int, int, int]]:
    """Text, item and first word of each window that has enough of the item's rare words."""
    numbers = _numbers(words.hashes, index.vocabulary)
    places = np.flatnonzero(numbers < len(index.vocabulary))
    begins = index.bounds[numbers[places]]
    counts = index.bounds[numbers[places] + 1] - begins
    ends = np.cumsum(counts)
    text_begin = np.repeat(words.bounds[:-1], np.diff(words.bounds))
    # a part of the places at a time, cut between texts
    cuts = [0]
    while cuts[-1] < len(places):
        done = ends[cuts[-1] - 1] if cuts[-1] else 0
        last = places[min(np.searchsorted(ends, done + MATCHES_AT_ONCE), len(places) - 1)]
        text_end = words.bounds[np.searchsorted(words.bounds, last, "right")]
        cuts.append(int(np.searchsorted(places, text_end)))
    for low, high in zip(cuts, cuts[1:]):
        count = counts[low:high]
        entry = np.arange(count.sum()) + np.repeat(begins[low:high] - np.cumsum(count) + count, count)
        place = np.repeat(places[low:high], count)
        item = index.owners[entry]
        start = place - (place - text_begin[place]) % index.reach[item]
        # each word of an item counts once a stretch
        matches = np.unique((item * len(numbers) + start) * len(index.owners) + entry)
        stretch, entry = np.divmod(matches, len(index.owners))
        first = np.flatnonzero(np.diff(stretch, prepend=-1))
        found = np.add.reduceat(index.times[entry], first)
        item, start = np.divmod(stretch[first], len(numbers))
        reach, text = index.reach[item], text_begin[start]
        follows = (np.diff(item) == 0) & (np.diff(start) == reach[:-1]) & (np.diff(text) == 0)
        both = found + np.append(np.where(follows, found[1:], 0), 0)
        here = both >= index.needed[item]
        # the window before begins in a stretch without any rare word
        before = (found >= index.needed[item]) & (start > text) & ~np.insert(follows, 0, False)
        item, begin = np.append(item[here], item[before]), np.append(start[here], (start - reach)[before])
        owner = np.searchsorted(words.bounds, begin, "right") - 1
        yield from zip(owner.tolist(), item.tolist(), begin.tolist())


def _searcher(index: _Index, verbatim: float, paraphrase: float) -> Callable:
    """A function that finds the leaked items of each text."""

    def search(texts: pd.Series) -> pd.Series:
        leaks: list[dict[int, float]] = [{} for _ in range(len(texts))]
        for words in hashed_words(texts):
            for owner, number, begin in _candidates(words, index):
                item, found = index.items[number], leaks[words.first_text + owner]
                if found.get(number, 0) == 1:
                    continue
                size = len(item.words)
                stop = min(int(words.bounds[owner + 1]), begin + 2 * (size + STRIDE))
                near = words.hashes[begin:stop].tolist()
                answered = len(item.answer.intersection(near)) >= item.least_answer
                if item.short:
                    if answered and any(near[i : i + size] == item.words for i in range(len(near) - size + 1)):
                        found[number] = 1.0
                    continue
                share = common_subsequence(item.words, item.places, near) / size
                if share >= verbatim or share >= paraphrase and answered:
                    found[number] = max(share, found.get(number, 0))
        return pd.Series(
            [[{"item_id": index.items[i].item_id, "similarity": x} for i, x in sorted(y.items())] for y in leaks],
            index=texts.index,
            dtype=object,
        )

    return search


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    verbatim: float = 0.8,
    paraphrase: float = 0.6,
    least_words: int = 8,
    items_at_once: int = 5_000,
) -> Column:
    """A column with the benchmark items that each row's ``text`` contains, and how much of each.

    ``similarity`` is the share of the item's words found in order near one
    place of the document.  ``verbatim`` of them are a leak; ``paraphrase`` of
    them are one if the answer's words are there too.  The answer is the
    benchmark's ``answer`` column where it has one, else most of the item's
    rarest words.  Items of fewer than ``least_words`` words, whose words meet
    by chance, are leaks only word for word and together with their answer, if
    they have one; a single word without an answer is not searched for.  Letter
    case, punctuation and white space don't count.  Null items are left out, and
    repeated ones are searched for once.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"), answer.alias("answer"))
    items = items.where("text IS NOT NULL").distinct()
    columns, block = [], []
    texts = docs.select(F.col("text").cast("string").alias("text"))

    def add(rows: list) -> None:
        frame = pd.DataFrame(rows, columns=["item_id", "text", "answer"]).sort_values(["item_id", "text"])
        if index := _index(texts, frame, min(verbatim, paraphrase), least_words):
            search = _searcher(index, verbatim, paraphrase)
            columns.append(F.pandas_udf(search, LEAKS)(F.col("text").cast("string")))

    for row in items.toLocalIterator():
        block.append(tuple(row))
        if len(block) == items_at_once:
            add(block)
            block = []
    if block:
        add(block)
    return F.concat(*columns) if columns else F.array().cast(LEAKS)
