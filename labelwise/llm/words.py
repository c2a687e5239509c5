"""Words of many texts at once, as numbers.

Texts are read as one array of bytes, so finding, lower-casing and hashing all
words takes a few array operations instead of work for each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

#: Texts are handled in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 21
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WEIGHTS = np.random.default_rng(0).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _letters() -> np.ndarray:
    """For each byte the one it counts as: letters, digits and all bytes beyond ASCII make words, 0 parts them."""
    table = np.arange(256, dtype=np.uint8)
    ascii_word = [x < 128 and chr(x).isalnum() for x in range(256)]
    table[(table < 128) & ~np.array(ascii_word)] = 0
    table[ord("A") : ord("Z") + 1] += 32
    return table


LETTERS = _letters()
#: The same for shapes of words: white space parts them, a, A, 1 stand for letters and digits, other characters for themselves.
SHAPES = np.array(
    [
        0 if chr(x).isspace() and x < 128
        else ord("a") if x > 127 or chr(x).islower()
        else ord("A") if chr(x).isupper()
        else ord("1") if chr(x).isdigit()
        else x
        for x in range(256)
    ],
    np.uint8,
)


class Words(NamedTuple):
    """Hashes of the words of a slice of texts, in order; the words of text i are ``bounds[i]`` to ``bounds[i + 1]``."""

    first_text: int
    hashes: np.ndarray
    bounds: np.ndarray


def hash_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the runs of non-zero bytes, and a 64-bit hash of each."""
    inside = np.concatenate([[False], values != 0])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.arange(starts[0], len(values)) - np.repeat(starts, np.diff(np.append(starts, len(values))))
    weighted = values[starts[0] :] * _WEIGHTS[place & 255]
    hashes = np.add.reduceat(weighted, starts - starts[0]) * _MIX
    return starts, hashes ^ hashes >> np.uint64(29)


def slices(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts' bytes by slice: number of the first text, all bytes, and where each text begins and the last ends."""
    held: list[bytes] = []
    first = size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass") + b"\n"
        if held and size + len(data) > SLICE_BYTES:
            yield first, np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)])
            first, held, size = first + len(held), [], 0
        held.append(data)
        size += len(data)
    if held:
        yield first, np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)])


def hashed_words(texts: Iterable[str | None]) -> Iterator[Words]:
    """All words of all texts: runs of letters and digits, with A to Z in lower case."""
    for first, data, begins in slices(texts):
        starts, hashes = hash_runs(LETTERS[data])
        yield Words(first, hashes, np.searchsorted(starts, begins))
