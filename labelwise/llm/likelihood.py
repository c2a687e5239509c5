"""How likely texts are under a language model learned from a corpus.

All training texts are counted: frequent words are numbered for the recurrent
network, and the others share one output of it, within which each has its share
by count.  So every word has a chance, and those of all words add up to one.
The network learns from all training texts, a part of them in each round, in
several places at once, whose weights are averaged after the round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelwise.llm.recurrent import Network
from labelwise.llm.storage import stored
from labelwise.llm.words import hash_runs, slices

#: Words with outputs of their own in the network.
NUMBERED = 4096
#: Different words that a task counts before it hands them on.
COUNTED_AT_ONCE = 1 << 20
#: Words that a task scores together.
WORDS_AT_ONCE = 1 << 22
#: Stands for the end of a text.
END = 0
SCORED_SCHEMA = (
    "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, log_counts double, score double, "
    "absent array<bigint>"
)
#: Bytes of words with A to Z in lower case, white space as 0; a zero byte in a text becomes one that UTF-8 never uses.
_WORD_BYTES = np.arange(256, dtype=np.uint8)
_WORD_BYTES[ord("A") : ord("Z") + 1] += 32
_WORD_BYTES[0] = 255
_WORD_BYTES[[32, *range(9, 14)]] = 0


def _tokens(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of some texts and how many each has, with an end after each text."""
    for _, data, begins in slices(texts):
        starts, words = hash_runs(_WORD_BYTES[data])
        bounds = np.searchsorted(starts, begins)
        yield np.insert(words.view(np.int64), bounds[1:], END), np.diff(bounds) + 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task that counts its words; more different ones than fit are handed on in parts."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        words, counts = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(words)
        words = words[order]
        first = np.flatnonzero(np.diff(words, prepend=words[0] - 1))
        return words[first], np.add.reduceat(counts[order], first)

    def batch(words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])

    for texts in batches:
        for words, _ in _tokens(texts.column("text").to_pylist()):
            held.append(np.unique(words, return_counts=True))
            if sum(len(x) for x, _ in held) > 2 * COUNTED_AT_ONCE:
                held = [merged()]
                if len(held[0][0]) > COUNTED_AT_ONCE:
                    yield batch(*held.pop())
    if held:
        yield batch(*merged())


class Vocabulary(NamedTuple):
    """Frequent words in order of their hashes, with their counts and numbers, and sums over the whole corpus.

    The last entry is no word but stands for all that are not here: its count is 0.
    """

    words: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    first: np.ndarray
    tokens: int
    distinct: int
    others: int

    def numbered(self) -> Vocabulary:
        """The same with the numbered words only, which is all that learning needs."""
        return _indexed(*(x[:-1][self.numbers[:-1] < NUMBERED] for x in self[:3]), *self[4:])

    def find(self, words: np.ndarray) -> np.ndarray:
        """Places of words in the vocabulary, -1 for others.  Hashes are spread evenly, so the search starts next to them."""
        shift = np.uint64(65 - len(self.first).bit_length())
        at = self.first[words.view(np.uint64) >> shift].astype(np.int64)
        pending = np.arange(len(words))
        while len(pending):
            pending = pending[self.words[at[pending]] < words.view(np.uint64)[pending]]
            at[pending] += 1
        return np.where(self.words[at] == words.view(np.uint64), at, -1)


def _indexed(words: np.ndarray, counts: np.ndarray, numbers: np.ndarray, *sums: int) -> Vocabulary:
    order = np.argsort(words)
    bits = max(1, len(words).bit_length())
    first = np.searchsorted(words[order], np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    words = np.append(words[order], np.uint64((1 << 64) - 1))
    numbers = np.append(numbers[order], NUMBERED).astype(np.int16)
    return Vocabulary(words, np.append(counts[order], 0), numbers, first.astype(np.int32), *sums)


def _vocabulary(counts: DataFrame, kept_words: int) -> tuple[Vocabulary, int, np.ndarray]:
    """The vocabulary, the least count of its words, and the counts of numbered ones."""
    by_count = sorted(((x["n"], x["count"]) for x in counts.groupBy("n").count().collect()), reverse=True)
    least, kept = (by_count[0][0] + 1 if by_count else 1), 0
    for n, words in by_count:
        kept += words
        if kept > kept_words:
            break
        least = n
    found = counts.where(F.col("n") >= least).toArrow()
    words, n = (found.column(x).to_numpy() for x in ("word", "n"))
    if END not in words:  # no training texts, or nothing but ties
        words, n = np.append(words, END), np.append(n, 0)
    words = words.astype(np.int64).view(np.uint64)
    order = np.lexsort((words, -n, words != END))
    numbers = np.full(len(words), NUMBERED)
    numbers[order[:NUMBERED]] = np.arange(min(NUMBERED, len(words)))
    numbered = np.zeros(NUMBERED)
    numbered[: min(NUMBERED, len(words))] = n[order[:NUMBERED]]
    tokens, distinct = sum(a * b for a, b in by_count), sum(b for _, b in by_count)
    others = int(tokens - numbered.sum() + distinct - np.count_nonzero(numbered) + 1)
    vocabulary = _indexed(words, n, numbers, tokens, distinct, others)
    return vocabulary, least, numbered


def _learner(vocabulary: Vocabulary, numbered: np.ndarray, weights: np.ndarray | None) -> Callable:
    """A task that trains the network on its texts, from given weights on."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(numbered, vocabulary.others)
        if weights is not None:
            network.load(weights)
        parts, sizes = [], []
        for batch in batches:
            for words, size in _tokens(batch.column("text").to_pylist()):
                parts.append(vocabulary.numbers[vocabulary.find(words)])
                sizes.append(size)
        if parts:
            words, bounds = np.concatenate(parts), np.cumsum(np.concatenate([[0], *sizes]))
            # More texts side by side cost less a word, but leave fewer steps to learn in.
            streams = int(np.clip(len(words) // 8192, 64, 256))
            network.learn(words, bounds, 0, streams=streams, window=16, rate=0.3)
            row = {"part": [0], "tokens": [len(words)], "weights": [network.weights().tobytes()]}
            yield pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int64()), ("tokens", pa.int64()), ("weights", pa.binary())]))

    return learn


def _mean(rows: pd.DataFrame) -> pd.DataFrame:
    total = rows["tokens"].sum()
    mean = sum(np.frombuffer(x, np.float32) * (n / total) for x, n in zip(rows["weights"], rows["tokens"]))
    return pd.DataFrame({"part": [0], "tokens": [total], "weights": [mean.astype(np.float32).tobytes()]})


def _trained(texts: DataFrame, vocabulary: Vocabulary, numbered: np.ndarray, share: float, rounds: int, learner_tokens: int) -> np.ndarray:
    """The network's weights after some rounds, each on texts of its own."""
    vocabulary = vocabulary.numbered()
    schema, weights = "part bigint, tokens bigint, weights binary", None
    learners = int(vocabulary.tokens * share / rounds / learner_tokens) + 1
    place = F.pmod(F.xxhash64("doc_id", F.lit("learn")), F.lit(1_000_000)) / 1_000_000
    for number in range(rounds):
        some = texts.where((place >= share * number / rounds) & (place < share * (number + 1) / rounds))
        # Each task gives one set of weights, so their number is fixed here, not by the session's partitions.
        some = some.repartition(learners).sortWithinPartitions("doc_id", F.xxhash64("text"))
        models, left = some.select("text").mapInArrow(_learner(vocabulary, numbered, weights), schema), learners
        while left > 1:  # a task averages few models, whatever their number
            left = -(-left // 16)
            models = models.groupBy(F.pmod(F.xxhash64("weights"), F.lit(left))).applyInPandas(_mean, schema)
        for row in models.collect():
            weights = np.frombuffer(row["weights"], np.float32)
    return Network(numbered, vocabulary.others).weights() if weights is None else weights


def _scorer(vocabulary: Vocabulary, numbered: np.ndarray, weights: np.ndarray) -> Callable:
    """A task that scores texts, leaving out the counts of words beyond the vocabulary."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(numbered, vocabulary.others).load(weights)
        logs = np.log10(vocabulary.counts + 1)

        def scored(rows: pa.RecordBatch, held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            number, sizes, known, log_counts, shares, beyond, absent = (np.concatenate(x) for x in zip(*held))
            chances = network.log_chances(number, np.cumsum(np.concatenate([[0], sizes])), 0) / np.log(10)
            ends = np.cumsum(np.concatenate([[0], beyond])).astype(np.int32)
            columns = [
                rows.column("doc_id"),
                rows.column("learned"),
                pa.array(sizes),
                pa.array(known),
                pa.array(log_counts),
                pa.array(chances + shares),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(absent)),
            ]
            return pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in SCORED_SCHEMA.split(", ")])

        def looked_up(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
            """Numbers of the words for the network, and what else a text's score needs, summed by text."""
            at = vocabulary.find(words)
            number, log_count, absent = vocabulary.numbers[at].astype(np.int32), logs[at], at < 0
            share = np.where(number == NUMBERED, log_count - np.log10(vocabulary.others), 0)
            known = (vocabulary.counts[at] > 0).astype(np.int64)
            begins = np.cumsum(sizes) - sizes
            sums = (np.add.reduceat(x, begins) for x in (known, log_count, share, absent.astype(np.int64)))
            return number, sizes, *sums, words[absent]

        for batch in batches:
            held, words_held, done, seen = [], 0, 0, 0
            for words, sizes in _tokens(batch.column("text").to_pylist()):
                held.append(looked_up(words, sizes))
                words_held += len(words)
                seen += len(sizes)
                if words_held > WORDS_AT_ONCE or seen == batch.num_rows:
                    yield scored(batch.slice(done, seen - done), held)
                    held, words_held, done = [], 0, seen

    return score


def score_likelihood(
    docs: DataFrame,
    learned: Column,
    *,
    kept_words: int = 500_000,
    share: float = 1.0,
    rounds: int = 3,
    learner_tokens: int = 2_000_000,
) -> DataFrame:
    """The log10 likelihood of each ``text``, learning from the rows where ``learned`` holds.

    Texts are lower-cased (A to Z) and parted at white space; each ends with an
    end token, so a null or empty text has one token.  Returns a row for each
    row of ``docs``, repeated or null ids too: ``doc_id, learned, n_tokens``;
    ``n_known``, its tokens that training texts have; ``train_tokens``;
    ``base_score``, under counts with one added; and ``score``, under the
    network.  Without training texts both scores rest on no counts.

    Counts and the network's weights learn from all training texts, each read
    once; a ``share`` below 1 trains the network on fewer.  The ``kept_words`` most frequent
    words are sent to all tasks; counts of others are joined.  Words are told
    apart by 64-bit hashes.
    """
    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(learned, F.lit(False)).alias("learned"),
    )
    texts = docs.where("learned")
    counted = texts.select("text").mapInArrow(_count, "word bigint, n bigint")
    counts = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    vocabulary, least, numbered = _vocabulary(counts, kept_words)
    weights = _trained(texts, vocabulary, numbered, share, rounds, learner_tokens)
    scored = docs.mapInArrow(_scorer(vocabulary, numbered, weights), SCORED_SCHEMA)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    absent = scored.select("row", F.explode("absent").alias("word")).join(counts.where(F.col("n") < least), "word", "left")
    rest = absent.groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more")
    )
    more = F.coalesce("more", F.lit(0.0))
    chance = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "learned",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * chance).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
