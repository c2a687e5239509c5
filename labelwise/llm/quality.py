"""Text quality from word vectors learned on the corpus itself.

Random indexing gives every word a vector: the sum of sparse random vectors of
the words beside it, over the whole corpus.  Besides words there are shapes
(where letters, digits and signs stand in a word, and whether it repeats the
one before), which tell prose from lists, shouting and noise.  A document is
the mean of its vectors.  A network of two layers learns the label from that,
and one temperature, fitted on rows kept apart, makes its scores probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.llm.storage import stored
from labelwise.llm.words import LETTERS, SHAPES, hash_runs, slices

#: Words and shapes share this many vectors each, by hash, so the model's size doesn't depend on the corpus.
WORDS, SHAPE_KINDS, SIZE = 1 << 14, 1 << 11, 32
NEIGHBOURS = (1, 2)
NONZERO = 4
ROWS_A_BLOCK = 1 << 11
REPEATED = np.uint64(0x5851F42D4C957F2D)


def _terms(texts: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of texts: the first text's number, how many there are, and of every term its text and its row.

    Words come first, then shapes.
    """
    for first, data, begins in slices(texts):
        starts, words = hash_runs(LETTERS[data])
        shapes = SHAPES[data]
        same = np.concatenate([[False], (shapes[1:] == shapes[:-1]) & (shapes[1:] != 0)])
        kept = np.flatnonzero(~same)  # a run of equal signs counts once
        places, kinds = hash_runs(shapes[kept])
        _, tokens = hash_runs(np.where(shapes != 0, data, 0).astype(np.uint8))
        repeats = np.concatenate([[False], tokens[1:] == tokens[:-1]]) if len(tokens) else np.zeros(0, bool)
        kinds = np.where(repeats, kinds ^ REPEATED, kinds)
        owner = np.searchsorted(begins, np.concatenate([starts, kept[places]]), "right") - 1
        rows = np.concatenate([words % np.uint64(WORDS), WORDS + kinds % np.uint64(SHAPE_KINDS)]).astype(np.int64)
        yield first, len(begins) - 1, owner, rows


def _learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum up the neighbours' random vectors for each term of a partition's texts."""
    rows = WORDS + SHAPE_KINDS
    random = np.random.default_rng(0)
    places, signs = random.integers(0, SIZE, (NONZERO, rows)), random.choice([-1.0, 1.0], (NONZERO, rows))
    total = np.zeros(rows * SIZE)
    for batch in batches:
        for _, _, owner, terms in _terms(batch["text"]):
            for by in NEIGHBOURS:
                beside = (owner[by:] == owner[:-by]) & ((terms[by:] < WORDS) == (terms[:-by] < WORDS))
                left, right = terms[:-by][beside], terms[by:][beside]
                for at, sign in zip(places, signs):
                    total += np.bincount(left * SIZE + at[right], sign[right], len(total))
                    total += np.bincount(right * SIZE + at[left], sign[left], len(total))
    for block, part in enumerate(total.reshape(-1, ROWS_A_BLOCK * SIZE)):
        yield pd.DataFrame({"block": [block], "sums": [part.astype(np.float32).tobytes()]})


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the partitions' sums of each block, one row at a time."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, part in zip(batch["block"], batch["sums"]):
            sums[block] = sums.get(block, 0) + np.frombuffer(part, np.float32).astype(float)
    for block, total in sums.items():
        yield pd.DataFrame({"block": [block], "sums": [total.tobytes()]})


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """A unit vector for each row of the table of words and shapes, from the ``text`` of all documents."""
    parts = docs.select(F.col("text").cast("string")).mapInPandas(_learn, "block int, sums binary")
    added = parts.repartition("block").mapInPandas(_add_up, "block int, sums binary")
    table = np.zeros((WORDS + SHAPE_KINDS, SIZE))
    for row in added.collect():  # as many rows as the table has blocks
        table[row["block"] * ROWS_A_BLOCK :][:ROWS_A_BLOCK] = np.frombuffer(row["sums"]).reshape(-1, SIZE)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def document_vectors(vectors: np.ndarray, text: Column) -> Column:
    """The mean vector of each text's words, and that of its shapes; zeros where there are none."""

    def pool(texts: pd.Series) -> pd.Series:
        out = np.zeros((len(texts), 2 * SIZE), np.float32)
        for first, count, owner, terms in _terms(texts):
            for side, chosen in enumerate((terms < WORDS, terms >= WORDS)):
                own, rows = owner[chosen], terms[chosen]
                if len(own):
                    starts = np.flatnonzero(np.diff(own, prepend=-1))
                    sums = np.add.reduceat(vectors[rows], starts, axis=0)
                    n = np.diff(np.append(starts, len(own)))[:, None]
                    out[first + own[starts], side * SIZE : (side + 1) * SIZE] = sums / n
        return pd.Series(list(out), index=texts.index)

    return F.pandas_udf(pool, T.ArrayType(T.FloatType()))(text.cast("string"))


class QualityModel(NamedTuple):
    """A network with one hidden layer; ``temperature`` divides its output before it becomes a probability."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.tanh((features - self.centre) / self.spread @ self.hidden + self.hidden_bias)
        return (hidden @ self.out + self.out_bias) / self.temperature

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features), -50, 50)))


def fit_network(features: np.ndarray, labels: np.ndarray, *, units: int = 32, epochs: int = 60) -> QualityModel:
    """Train on four fifths of the rows and fit the temperature on the rest."""
    random = np.random.default_rng(0)
    order = random.permutation(len(labels))
    apart, rows = order[: len(labels) // 5], order[len(labels) // 5 :]
    x, y = features[rows], labels[rows]
    centre, spread = x.mean(0), x.std(0) + 1e-3
    x = (x - centre) / spread
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    weights = [
        random.standard_normal((x.shape[1], units)) / np.sqrt(x.shape[1]),
        np.zeros(units),
        random.standard_normal(units) / np.sqrt(units),
        np.array(np.log(share / (1 - share))),
    ]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(y)), max(1, len(y) // 128)):
            step += 1
            hidden = np.tanh(x[batch] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-(hidden @ weights[2] + weights[3]))) - y[batch]) / len(batch)
            back = np.outer(error, weights[2]) * (1 - hidden**2)
            slopes = [x[batch].T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error, error.sum()]
            for i, slope in enumerate(slopes):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                rate = 0.003 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                weights[i] = weights[i] - rate * mean[i] / (np.sqrt(square[i]) + 1e-8)
    model = QualityModel(centre, spread, *weights[:3], float(weights[3]))
    if not len(apart):
        return model
    logits, signs = model.logits(features[apart]), 2 * labels[apart] - 1
    choices = np.geomspace(0.25, 16, 61)
    losses = [np.logaddexp(0, -signs * logits / t).mean() for t in choices]
    return model._replace(temperature=float(choices[int(np.argmin(losses))]))


def score_quality(
    docs: DataFrame, labels: DataFrame, *, training_rows: int = 50_000
) -> DataFrame:
    """A probability for every row of ``docs`` that its label would be 1.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; others and nulls are left
    out).  Word vectors come from all of ``docs``.  The network learns from at
    most about ``training_rows`` labelled rows, picked by a hash of their id.
    Returns ``doc_id`` and ``score``; an empty or null text is scored as a
    document without words.  Without any labelled row every score is 0.5.
    """
    vectors = learn_word_vectors(docs)
    pooled = stored(docs.select("doc_id", document_vectors(vectors, F.col("text")).alias("features")), "doc-vectors")
    known = labels.where("label IN (0, 1)").select("doc_id", F.col("label").cast("double"))
    share = min(1.0, training_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = pooled.join(sample, "doc_id").select("features", "label").toPandas()
    if rows.empty:
        return pooled.select("doc_id", F.lit(0.5).alias("score"))
    model = fit_network(np.stack(rows["features"]).astype(float), rows["label"].to_numpy())

    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(features).astype(float)) if len(features) else [], dtype=float)

    scored = F.pandas_udf(score, T.DoubleType())
    return pooled.select("doc_id", scored("features").alias("score"))
