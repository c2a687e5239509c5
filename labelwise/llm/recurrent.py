"""A gated recurrent network over word numbers, with its output split into classes.

A word's chance is that of its class times its own within the class, so a step
looks at some hundred outputs instead of all words.  Words are numbered by
frequency, ``CLASS_WORDS`` to a class; the last number stands for all others,
which are a class of their own.

States, gates and outputs have a row for each text but lie in memory column by
column, so that each gate is one stretch and rows are summed side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

CLASS_WORDS = 64
#: Words that are scored together, to bound memory.
WORDS_AT_ONCE = 1 << 16
#: Rows of outputs that are worked on together, few enough for a processor's cache.
ROWS_AT_ONCE = 1 << 10
_SHAPES = ("inputs", "turns", "classes", "words")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=1, keepdims=True)
    x -= np.log(np.exp(x).sum(axis=1, keepdims=True))
    return x


def _with_ones(states: list[np.ndarray]) -> np.ndarray:
    """The states below each other, with a column of ones for the biases."""
    rows = np.ones((sum(map(len, states)), states[0].shape[1] + 1), states[0].dtype)
    np.concatenate(states, out=rows[:, :-1])
    return rows


def _summed(rows: np.ndarray, numbers: np.ndarray, size: int) -> np.ndarray:
    """The sum of each number's rows.

    The first class and the last number have most rows and are summed by
    products; of the others neighbours are added first, then pairs, fours and so on.
    """
    order = np.argsort(numbers.astype(np.int16), kind="stable")
    rows, numbers = rows.take(order, axis=0), numbers[order]
    begin, end = np.searchsorted(numbers, [CLASS_WORDS, size - 1])
    sums = np.zeros((size, rows.shape[1]), rows.dtype)
    sums[:CLASS_WORDS] = (np.arange(CLASS_WORDS)[:, None] == numbers[:begin]).astype(rows.dtype) @ rows[:begin]
    sums[-1] = np.ones(len(rows) - end, rows.dtype) @ rows[end:]
    rows, numbers = rows[begin:end], numbers[begin:end]
    starts = np.flatnonzero(np.diff(numbers, prepend=-1))
    counts = np.diff(starts, append=len(rows))
    rank, step = np.arange(len(rows)) - np.repeat(starts, counts), 1
    left = np.repeat(counts, counts) - rank
    while step < counts.max(initial=0):
        into = np.flatnonzero((rank % (2 * step) == 0) & (left > step))
        rows[into] += rows.take(into + step, axis=0)
        step *= 2
    sums[numbers[starts]] = rows.take(starts, axis=0)
    return sums


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


class Network:
    """The weights: what each word adds to the gates, what the state adds, and the outputs with their biases."""

    def __init__(self, counts: np.ndarray, others: float, width: int = 32, seed: int = 0):
        """``counts`` of the numbered words, a whole number of classes, and of all ``others`` together."""
        random, size = np.random.default_rng(seed), len(counts)
        self.width, self.numbered = width, size
        self.inputs = random.normal(0, 0.1, (size + 1, 3 * width)).astype(np.float32)
        self.turns = random.normal(0, width**-0.5, (width, 3 * width)).astype(np.float32)
        mass = counts.reshape(-1, CLASS_WORDS).astype(float)
        self.classes = np.zeros((width + 1, len(mass) + 1), np.float32)
        self.classes[-1] = np.log(np.append(mass.sum(axis=1), others) + 1)
        self.words = np.zeros((len(mass), width + 1, CLASS_WORDS), np.float32)
        self.words[:, -1] = np.log(mass + 1)

    def weights(self) -> np.ndarray:
        return np.concatenate([getattr(self, x).ravel() for x in _SHAPES])

    def load(self, weights: np.ndarray) -> Network:
        for name in _SHAPES:
            shape = getattr(self, name).shape
            part, weights = np.split(weights, [int(np.prod(shape))])
            setattr(self, name, part.reshape(shape).astype(np.float32))
        return self

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state of each row after ``word``, with the gates that led there."""
        width = self.width
        given, turned = np.asfortranarray(self.inputs.take(word, axis=0)), (self.turns.T @ state.T).T
        gates = _sigmoid(given[:, : 2 * width] + turned[:, : 2 * width])
        keep, reset = gates[:, :width], gates[:, width:]
        fresh = reset * turned[:, 2 * width :]
        fresh += given[:, 2 * width :]
        np.tanh(fresh, out=fresh)
        after = state - fresh
        after *= keep
        after += fresh
        return after, keep, reset, fresh, turned[:, 2 * width :]

    def _outputs(self, states: np.ndarray, target: np.ndarray, chances_of: Callable = _log_softmax) -> Iterator[tuple]:
        """Log chances of classes, then of words within theirs: some rows, their chances, the column meant, class bounds."""
        group = target // CLASS_WORDS
        for begin in range(0, len(target), ROWS_AT_ONCE):
            rows = slice(begin, begin + ROWS_AT_ONCE)
            yield rows, chances_of((self.classes.T @ states[rows].T).T), group[rows], None
        order = np.argsort(group.astype(np.int16), kind="stable")
        bounds = np.searchsorted(group[order], np.arange(len(self.words) + 1))
        for begin in range(0, bounds[-1], ROWS_AT_ONCE):
            rows = order[begin : min(begin + ROWS_AT_ONCE, bounds[-1])]
            some, cuts = states.take(rows, axis=0), np.clip(bounds - begin, 0, len(rows))
            chances = np.empty((CLASS_WORDS, len(rows)), np.result_type(states, self.words))
            for number in np.flatnonzero(np.diff(cuts)):
                part = slice(cuts[number], cuts[number + 1])
                np.matmul(self.words[number].T, some[part].T, out=chances[:, part])
            yield rows, chances_of(chances.T), target[rows] % CLASS_WORDS, cuts

    def log_chances(self, words: np.ndarray, bounds: np.ndarray, start: int) -> np.ndarray:
        """The natural log chance of each text's words, each text from its beginning to its end.

        ``start`` is what is read before the first word.  Texts of like length
        are read side by side, a word of each at a time.
        """
        sizes = np.diff(bounds)
        found = np.zeros(len(sizes))
        order = np.argsort(-sizes, kind="stable")
        order = order[sizes[order] > 0]
        state, word = np.zeros((len(order), self.width), np.float32), np.full(len(order), start)
        states, targets, texts, held = [], [], [], 0
        for at in range(int(sizes.max(initial=0))):
            active = order[: int(np.searchsorted(-sizes[order], -at, "left"))]
            state = self.step(state[: len(active)], word[: len(active)])[0]
            word = words[bounds[active] + at]
            states.append(state)
            targets.append(word)
            texts.append(active)
            held += len(active)
            if held > WORDS_AT_ONCE or at + 1 == sizes[order[0]]:  # the state goes on into the next window
                target, text = np.concatenate(targets), np.concatenate(texts)
                chance = np.zeros(len(target))
                for rows, chances, column, _ in self._outputs(_with_ones(states), target):
                    chance[rows] += chances[np.arange(len(chances)), column]
                found += np.bincount(text, chance, len(found))
                states, targets, texts, held = [], [], [], 0
        return found

    def learn(self, words: np.ndarray, bounds: np.ndarray, start: int, *, streams: int, window: int, rate: float) -> None:
        """One pass over the texts, with errors carried back through ``window`` words and states carried on."""
        read = np.concatenate([[start], words[:-1]])
        first = np.zeros(len(words), bool)
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        read[first] = start
        streams = min(streams, max(1, len(words) // window))
        length = len(words) // streams
        read, first, words = (x[: streams * length].reshape(streams, length).T for x in (read, first, words))
        state = np.zeros((streams, self.width), np.float32)
        squares = [np.full_like(getattr(self, x), 1e-3) for x in _SHAPES]
        for at in range(0, length, window):
            part = slice(at, at + window)
            state, slopes = self._slopes(state, read[part], first[part], words[part])
            for name, square, slope in zip(_SHAPES, squares, slopes):
                weights = getattr(self, name)
                if name == "inputs":  # other words' slopes are 0
                    rows = np.flatnonzero(np.bincount(read[part].ravel()))
                    slope = slope.take(rows, axis=0)
                    square[rows] += slope * slope
                    weights[rows] -= rate * slope / np.sqrt(square.take(rows, axis=0))
                else:
                    square += slope * slope
                    weights -= rate * slope / np.sqrt(square)

    def _slopes(self, state: np.ndarray, read: np.ndarray, first: np.ndarray, target: np.ndarray) -> tuple:
        """The state after a window and the gradient of its mean loss."""
        width, count = self.width, target.size
        steps, states = [], []
        for word, begins in zip(read, first):
            state = (state.T * ~begins).T
            after = self.step(state, word)
            steps.append((state, *after[1:]))
            state = after[0]
            states.append(state)
        flat = _with_ones(states)
        classes, words, back = np.zeros_like(self.classes), np.zeros_like(self.words), np.empty_like(flat)
        for rows, error, column, cuts in self._outputs(flat, target.ravel(), _softmax):
            error[np.arange(len(error)), column] -= 1
            error /= count
            if cuts is None:
                classes += flat[rows].T @ error
                np.matmul(error, self.classes.T, out=back[rows])
                continue
            before, behind = flat.take(rows, axis=0), np.empty((len(rows), width + 1), flat.dtype)
            for number in np.flatnonzero(np.diff(cuts)):
                part = slice(cuts[number], cuts[number + 1])
                words[number] += before[part].T @ error[part]
                np.matmul(error[part], self.words[number].T, out=behind[part])
            back[rows] += behind
        back = back[:, :width].reshape(*target.shape, width)
        given = np.empty((*target.shape, 3 * width), flat.dtype)
        turns, carried = np.zeros_like(self.turns), np.zeros_like(state)
        gates = np.empty((len(state), 3 * width), flat.dtype, order="F")
        for at in range(len(steps) - 1, -1, -1):
            before, keep, reset, fresh, turned = steps[at]
            slope = carried
            slope += back[at]
            let_in = 1 - keep
            into = gates[:, 2 * width :]
            np.multiply(slope, let_in, out=into)
            into *= 1 - fresh * fresh
            np.multiply(slope, before - fresh, out=gates[:, :width])
            gates[:, :width] *= keep * let_in
            np.multiply(into, turned, out=gates[:, width : 2 * width])
            gates[:, width : 2 * width] *= reset * (1 - reset)
            given[at] = gates
            into *= reset
            turns += before.T @ gates
            carried = (self.turns @ gates.T).T
            carried += slope * keep
            carried *= ~first[at][:, None]
        inputs = _summed(given.reshape(-1, 3 * width), read.ravel(), len(self.inputs))
        return state, (inputs, turns, classes, words)
