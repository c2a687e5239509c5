"""Hard negatives, periodic runs and likelihoods against plain versions, on rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelwise.llm import recurrent
from labelwise.llm.hard_negatives import mine_hard_negatives
from labelwise.llm.likelihood import score_likelihood
from labelwise.llm.periodic import find_runs, periodic_runs
from labelwise.llm.recurrent import CLASS_WORDS, Network

ITEMS = "item_id bigint, label int, vector array<double>, score int, windows string"


def plain_negatives(rows, anchor, positives=5, negatives=3):
    items = {}
    for item, label, vector, *_ in rows:
        if item is not None and label is not None and vector is not None and None not in vector:
            items.setdefault(item, (label, vector))
    found = set()
    for a in filter(anchor, items):
        score = {i: sum(x * y for x, y in zip(items[a][1], v)) for i, (_, v) in items.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if items[i][0] == items[a][0]][:positives]:
            fits = [i for i in best if items[i][0] != items[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:negatives], 1)}
    return found


@pytest.mark.parametrize("anchors_at_once", [100_000, 7])
def test_hard_negatives_equal_trying_all_rows(spark, anchors_at_once):
    r = random.Random(3)
    rows = [(i, r.choice([0, 1, 2, None]), [float(r.randint(-9, 20)) for _ in range(4)], 1, "x") for i in range(300)]
    rows += [(300 + i, i % 2, [5.0, 5.0, 5.0, 5.0], 1, "x") for i in range(40)]  # ties
    rows += [rows[10], (None, 1, [1.0], 1, "x"), (900, 1, None, 1, "x"), (901, 1, [1.0, None, 1.0, 1.0], 1, "x")]
    rows += [(902, 1, [0.0] * 4, 1, "x"), (903, 1, [30.0], 1, "x"), (950, 2, [-50.0] * 4, 1, "x")]
    items = spark.createDataFrame(rows, ITEMS).repartition(3)
    found = mine_hard_negatives(items, F.col("item_id") % 10 == 0, anchors_at_once=anchors_at_once).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_hard_negatives_of_nothing(spark):
    items = spark.createDataFrame([], ITEMS)
    assert mine_hard_negatives(items, F.col("item_id") % 10 == 0).collect() == []
    alone = spark.createDataFrame([(10, 1, [1.0], 1, "x")], ITEMS)
    assert mine_hard_negatives(alone, F.col("item_id") % 10 == 0).collect() == []


def plain_runs(words, min_length, min_repeats):
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(min_length, min_repeats * period):
                found.setdefault((start, length), period)
            at = at + 1 if at == start else at
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("min_length,min_repeats", [(24, 3), (2, 2), (10, 2), (5, 4)])
def test_runs_equal_trying_all_periods(min_length, min_repeats):
    r = random.Random(min_length)
    for _ in range(100):
        texts = []
        for _ in range(r.randrange(5)):
            text = []
            while r.random() < 0.8:
                unit = [r.randrange(3) for _ in range(r.randint(1, 14))]
                text += (unit * 8)[: r.randint(1, 8 * len(unit))] if r.random() < 0.6 else text[: r.randrange(30)]
            texts.append(text)
        sizes = [len(x) for x in texts]
        words = np.array([x for text in texts for x in text], np.uint64)
        found = find_runs(words, np.repeat(np.arange(len(texts)), sizes), min_length, min_repeats)
        begins = np.cumsum([0, *sizes])
        plain = [(s + b, n, p) for b, text in zip(begins, texts) for s, n, p in plain_runs(text, min_length, min_repeats)]
        assert [tuple(x) for x in found.tolist()] == sorted(plain, key=lambda x: (x[0], x[2]))


def test_periodic_runs_of_texts(spark):
    long = "x " * 40_000
    texts = [None, "", " \n", "one", "Go on. " * 12 + "and  end", long, "a\x00b a " * 30, "é\xa0ü " * 24]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {x.id: x.found for x in docs.select("id", periodic_runs(F.col("text")).alias("found")).collect()}
    runs = [[tuple(run) for run in found[i].runs] for i in range(len(texts))]
    assert runs == [[], [], [], [], [(0, 24, 2)], [(0, 40_000, 1)], [(0, 60, 2)], [(0, 24, 1)]]
    assert [found[i].kept for i in range(len(texts))] == ["", "", "", "one", "Go on. and end", "x", "a\x00b a", "é\xa0ü"]


def test_likelihoods_count_all_words_and_beat_them(spark):
    """Texts made up so that each word tells the next, which counts alone can't know."""
    r = random.Random(5)
    texts = [None, "", "ODD odd", "unseen\x00word " * 3]
    for _ in range(600):
        at = r.randrange(50)
        texts.append(" ".join(f"W{(at + i) % 50}" if r.random() < 0.95 else f"rare{r.randrange(9999)}" for i in range(60)))
    rows = [(i, x, i % 5 != 3, "w") for i, x in enumerate(texts)] + [(7, texts[7], True, "w"), (None, "w1", False, "w")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean, word string").repartition(3)
    plain = [((x or "").lower().split(" ") if x else []) + ["\n"] for _, x, *_ in rows]
    plain = [[w for w in words if w] for words in plain]
    counts = Counter(w for words, row in zip(plain, rows) if row[2] for w in words)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(
        (-1 if row[0] is None else row[0], len(words), sum(w in counts for w in words), total,
         round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), 6))
        for words, row in zip(plain, rows)
    )
    for kept_words in (1_000_000, 60):
        found = score_likelihood(docs, F.col("learn"), kept_words=kept_words, share=1.0, learner_tokens=4_000).collect()
        got = [(-1 if x.doc_id is None else x.doc_id, x.n_tokens, x.n_known, x.train_tokens, round(x.base_score, 6)) for x in found]
        assert sorted(got) == want
        new = [x for x in found if not x.learned and x.n_tokens > 50]
        assert sum(x.score for x in new) > 0.8 * sum(x.base_score for x in new)


def test_likelihoods_learn_the_order_of_words_in_every_text(spark):
    """Turning one made-up training text round changes no count, but what the network learned, whichever text it is."""
    texts = [" ".join(f"w{(7 * i + j) % 20}" for j in range(40)) for i in range(4)]

    def score(texts):
        docs = spark.createDataFrame([*((i, x, True) for i, x in enumerate(texts)), (99, "w1 w2 w3", False)], "doc_id bigint, text string, learn boolean")
        return score_likelihood(docs, F.col("learn")).where("doc_id = 99").first()

    before = score(texts)
    for i, text in enumerate(texts):
        after = score([*texts[:i], " ".join(reversed(text.split())), *texts[i + 1 :]])
        assert after.base_score == before.base_score and after.score != before.score


def test_likelihoods_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    found = {x.doc_id: x for x in score_likelihood(docs, F.lit(False)).collect()}
    assert (found[1].n_tokens, found[1].n_known, found[1].train_tokens, found[1].base_score) == (3, 0, 0, 0)
    assert score_likelihood(docs.limit(0), F.lit(True)).count() == 0


def test_chances_of_all_words_add_up_to_one():
    counts = np.arange(2 * CLASS_WORDS)[::-1]
    network, n = Network(counts, 9.0, width=8), 2 * CLASS_WORDS + 1
    words = np.stack([np.full(n, 3), np.full(n, 70), np.arange(n)], axis=1).ravel()
    both = network.log_chances(words, np.arange(0, 3 * n + 1, 3), 0)
    before = network.log_chances(np.array([3, 70]), np.array([0, 2]), 0)
    assert np.exp(both - before).sum() == pytest.approx(1, abs=1e-4)


def test_gradient_of_the_network():
    """Slopes equal differences of the loss, for a few weights of each kind."""
    network = Network(np.ones(CLASS_WORDS), 5.0, width=5, seed=1)
    r = np.random.default_rng(2)
    for name in ("inputs", "turns", "classes", "words"):
        weights = getattr(network, name)
        setattr(network, name, weights.astype(float) + r.normal(0, 0.3, weights.shape))
    read, target = r.integers(0, CLASS_WORDS + 1, (2, 6, 3))
    first, state = np.zeros((6, 3), bool), r.normal(0, 0.5, (3, 5))
    first[3, 1] = True

    def loss():
        total, now = 0.0, state
        for word, begins, meant in zip(read, first, target):
            now = network.step(np.where(begins[:, None], 0, now), word)[0]
            flat = np.hstack([now, np.ones((3, 1))])
            for rows, chances, column, _ in network._outputs(flat, meant):
                total -= chances[np.arange(len(chances)), column].sum()
        return total / target.size

    slopes = network._slopes(state, read, first, target)[1]
    for name, slope in zip(("inputs", "turns", "classes", "words"), slopes):
        flat = getattr(network, name).reshape(-1)
        for at in np.argsort(-np.abs(slope), axis=None)[:4]:
            flat[at] += 1e-4
            above = loss()
            flat[at] -= 2e-4
            below = loss()
            flat[at] += 1e-4
            assert slope.ravel()[at] == pytest.approx((above - below) / 2e-4, rel=1e-3, abs=1e-5)


@pytest.mark.parametrize("most", [1, 40, 1 << 10])
def test_slopes_and_chances_of_parts_equal_those_of_the_whole(monkeypatch, most):
    """Rows worked on together bound memory and change no result; words that are read often or once are all summed."""
    size, r = 4 * CLASS_WORDS, np.random.default_rng(4)
    network = Network(np.arange(size)[::-1], 9.0, width=8)
    network.words += r.normal(0, 0.3, network.words.shape).astype(np.float32)
    read, target = np.minimum(r.zipf(1.3, (2, 12, 30)) - 1, size)
    first, state = r.random((12, 30)) < 0.1, np.zeros((30, 8), np.float32)
    monkeypatch.setattr(recurrent, "ROWS_AT_ONCE", 1 << 20)
    slopes = network._slopes(state, read, first, target)[1]
    chances = network.log_chances(target.ravel(), np.array([0, 100, 100, 360]), 0)
    monkeypatch.setattr(recurrent, "ROWS_AT_ONCE", most)
    for whole, parts in zip(slopes, network._slopes(state, read, first, target)[1]):
        assert parts == pytest.approx(whole, abs=1e-6)
    assert network.log_chances(target.ravel(), np.array([0, 100, 100, 360]), 0) == pytest.approx(chances, rel=1e-5)
    rows, sums = r.normal(size=(read.size, 5)), np.zeros((size + 1, 5))
    np.add.at(sums, read.ravel(), rows)
    assert recurrent._summed(rows, read.ravel(), size + 1) == pytest.approx(sums)
