"""Token ids of whole texts, by the ``tokenizers`` library.

Byte-level BPE never joins characters across the start of a word, so a text's
ids are those of its pieces, one after the other.  A batch of texts is cut into
pieces by array operations, equal pieces are found once a batch, and each
Python worker keeps the ids of the pieces it has met, so the library is asked
only for new ones.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Ids travel as little-endian unsigned 32-bit integers.
ID = np.dtype("<u4")
#: Bytes of text that are encoded at a time, to bound memory; a longer text is encoded on its own.
BYTES_AT_ONCE = 1 << 23
#: Pieces that are looked up at a time.
PIECES_AT_ONCE = 1 << 18
#: New pieces that are given to the library as one text.
NEW_AT_ONCE = 64
#: A slot of the table of pieces without a piece.
_EMPTY = -1
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: Masks that keep so many low bytes of eight.
_LOW = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Bytes that may belong to white space.
_SPACES = re.compile(rb"[\t-\r \xc2\xe1-\xe3]")

# Classes of bytes: space, other white space, letter, digit, other ASCII character, part of a longer character.
_SPACE, _BREAK, _LETTER, _DIGIT, _MARK, _LONG = range(6)


def _classes() -> np.ndarray:
    table = np.full(256, _MARK, np.uint8)
    table[128:] = _LONG
    for x in range(128):
        if chr(x).isalpha():
            table[x] = _LETTER
        elif chr(x).isdigit():
            table[x] = _DIGIT
    table[9:14] = _BREAK
    table[32] = _SPACE
    return table


def _cuts() -> np.ndarray:
    """For the classes of two neighbouring bytes (``8 * first + second``) whether a piece surely ends between them."""
    cuts = np.zeros(64, bool)
    for first in (_LETTER, _DIGIT, _MARK):
        cuts[[8 * first + _SPACE, 8 * first + _BREAK]] = True
    for second in (_LETTER, _DIGIT, _MARK):
        cuts[8 * _BREAK + second] = True
    cuts[[8 * _LETTER + _DIGIT, 8 * _LETTER + _MARK, 8 * _DIGIT + _LETTER, 8 * _DIGIT + _MARK]] = True
    return cuts


CLASSES, CUTS = _classes(), _cuts()
#: The same for an end before the first of the two: white space before a word is never joined with other white space.
CUTS_BEFORE = np.zeros(64, bool)
CUTS_BEFORE[[8 * first + second for first in (_SPACE, _BREAK) for second in (_LETTER, _DIGIT, _MARK)]] = True


def tokenizer_text(path: str) -> str:
    """The tokenizer file's text, read where the job is planned, so that executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Marks bytes of UTF-8 texts at which a new piece surely begins; ``bounds`` are the texts' own.

    Pieces end where white space follows other characters, around the last line
    break before a word, and where letters or digits end.  Accented Latin letters count as letters;
    after any other longer character nothing is cut.
    """
    begins = np.zeros(len(data), bool)
    if len(data) < 2:
        return begins
    kinds = CLASSES[data]
    pairs = kinds[:-1] << np.uint8(3)
    pairs |= kinds[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    pairs[inner - 1] = 8 * _LONG + _LONG  # what follows belongs to another text
    begins[1:] = CUTS[pairs]
    begins[:-1] |= CUTS_BEFORE[pairs]
    after = np.flatnonzero((kinds[:-1] == _LONG) & (kinds[1:] != _LONG) & (kinds[1:] != _LETTER))
    after = after[after > 0]
    accented = (data[after - 1] == 0xC3) & (data[after] != 0x97) & (data[after] != 0xB7)
    begins[after[accented] + 1] = True
    return begins


class PieceTable:
    """Numbers of the pieces met so far, as a hash table in arrays, and the ids of each.

    A piece of at most 15 bytes is its own key, so no two share a number.
    """

    def __init__(self, slots: int):
        self.number = np.full(slots, _EMPTY, np.int32)
        self.keys = np.zeros((slots, 2), np.uint64)
        self.ends = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, ID)
        self.count = 0

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each key, and where keys not met before first stand; these get the next numbers in this order."""
        mixed = keys[:, 0] * _MIX[0] ^ keys[:, 1] * _MIX[1]
        mixed ^= mixed >> np.uint64(32)
        slot = (mixed * _MIX[0] >> np.uint64(65 - len(self.number).bit_length())).astype(np.int64)
        numbers = np.empty(len(keys), np.int64)
        pending, new, places = np.arange(len(keys)), [], []
        while len(pending):
            at = slot[pending]
            held = self.number[at]
            if (empty := held == _EMPTY).any():
                claim, free = pending[empty], at[empty]
                self.number[free] = -2 - claim  # of several that want a slot, one gets it
                won = self.number[free] == -2 - claim
                self.keys[free[won]] = keys[claim[won]]
                new.append(claim[won])
                places.append(free[won])
                held = self.number[at]
            same = (self.keys[at] == keys[pending]).all(axis=1)
            numbers[pending[same]] = held[same]
            pending = pending[~same]
            slot[pending] = slot[pending] + 1 & len(self.number) - 1
        first = np.concatenate(new) if new else np.zeros(0, np.int64)
        if len(first):
            order = np.argsort(first)
            first = first[order]
            self.number[np.concatenate(places)[order]] = np.arange(self.count, self.count + len(first))
            fresh = numbers < 0
            numbers[fresh] = self.count + np.searchsorted(first, -2 - numbers[fresh])
        return numbers, first

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Give the next numbers their ids."""
        used = int(self.ends[self.count])
        if self.count + len(sizes) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(len(self.ends) + len(sizes), np.int64)])
        if used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(ids), ID)])
        self.ids[used : used + len(ids)] = ids
        self.ends[self.count + 1 : self.count + 1 + len(sizes)] = used + np.cumsum(sizes)
        self.count += len(sizes)


class Encoder:
    """Turns texts into ids; null texts have none and special tokens are never added.

    ``kept_pieces`` bounds what is kept of known pieces, at about 60 bytes
    each; it has no effect on results.  When so many are known, the encoder
    starts anew.
    """

    def __init__(self, tokenizer: str, kept_pieces: int = 2_500_000):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kept_pieces = kept_pieces
        self.slots = 1 << (2 * PIECES_AT_ONCE + kept_pieces).bit_length()
        self.known = PieceTable(self.slots)
        parts = json.loads(tokenizer)
        split = parts.get("pre_tokenizer") or {}
        added = [re.escape(x["content"].encode()) for x in parts.get("added_tokens") or ()]
        self.added = re.compile(b"|".join(added)) if added else None
        line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.by_piece = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
            and not parts.get("normalizer")
            and len(line_break) == 1
        )
        self.line_break = line_break[0] if line_break else -1

    def _library(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        texts = [x.decode("utf-8", "replace") for x in texts]
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), ID, sizes.sum()), sizes

    def _together(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces without line breaks or white space at their end.

        Several make one text, with a line break after each, which costs far less than one by one.
        """
        groups = [b"\n".join(pieces[at : at + NEW_AT_ONCE]) + b"\n" for at in range(0, len(pieces), NEW_AT_ONCE)]
        ids, _ = self._library(groups)
        breaks = ids == self.line_break
        return ids[~breaks], np.diff(np.flatnonzero(breaks), prepend=-1) - 1

    def _learn(self, pieces: list[bytes]) -> None:
        """Give new pieces the next numbers of the table."""
        for at in range(0, len(pieces), PIECES_AT_ONCE):
            part = pieces[at : at + PIECES_AT_ONCE]
            search = _SPACES.search
            plain = (self.by_piece and x != b" " and search(x, x[0] == 32) is None for x in part)
            apart = ~np.fromiter(plain, bool, len(part))
            if not apart.any():
                self.known.add(*self._together(part))
                continue
            sizes = np.zeros(len(part), np.int64)
            found = []
            for which, encode in ((~apart, self._together), (apart, self._library)):
                ids, sizes[which] = encode([part[i] for i in np.flatnonzero(which).tolist()])
                found.append(ids)
            starts = np.cumsum(sizes) - sizes
            ids = np.zeros(sizes.sum(), ID)
            for which, part_ids in zip((~apart, apart), found):
                ids[_ranges(starts[which], sizes[which])] = part_ids
            self.known.add(ids, sizes)

    def _numbers(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The numbers of the pieces of ``data``, which has 16 bytes more than they need."""
        if self.known.count > self.kept_pieces or self.known.ends[self.known.count] > 16 * self.kept_pieces:
            self.known = PieceTable(self.slots)
        text = bytes(data[starts[0] : starts[-1] + sizes[-1]])
        base = int(starts[0])
        short = np.flatnonzero(sizes <= 15)
        eight = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
        length = sizes[short]
        keys = np.empty((len(short), 2), np.uint64)
        keys[:, 0] = eight[starts[short]] & _LOW[np.minimum(length, 8)]
        keys[:, 1] = eight[starts[short] + 8] & _LOW[np.maximum(length - 8, 0)] | length.astype(np.uint64) << np.uint64(56)
        numbers = np.empty(len(starts), np.int64)
        numbers[short], new = self.known.find(keys)

        def pieces(which: np.ndarray) -> list[bytes]:
            begin = starts[which] - base
            return [text[start:stop] for start, stop in zip(begin.tolist(), (begin + sizes[which]).tolist())]

        self._learn(pieces(short[new]))
        long = np.flatnonzero(sizes > 15)
        if len(long):
            found = pieces(long)
            order = {piece: self.known.count + i for i, piece in enumerate(dict.fromkeys(found))}
            self._learn(list(order))
            numbers[long] = [order[piece] for piece in found]
        return numbers

    def encode_array(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's begin and the last one's end."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
        size, begin = int(bounds[-1] - bounds[0]), int(bounds[0])
        bounds = bounds - begin
        if not size:
            return np.zeros(0, ID), np.zeros(len(bounds), np.int64)
        data = np.zeros(size + 16, np.uint8)
        data[:size] = np.frombuffer(texts.buffers()[2], np.uint8, size, begin)
        begins = piece_starts(data[:size], bounds) if self.by_piece else np.zeros(size, bool)
        if self.added:  # the library looks for these before it looks for words
            for place in {int(np.searchsorted(bounds, x.start(), "right")) for x in self.added.finditer(data)}:
                begins[bounds[place - 1] : bounds[place]] = False
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(begins)
        lengths = np.diff(starts, append=size)
        parts, counts = [], []
        for at in range(0, len(starts), PIECES_AT_ONCE):
            numbers = self._numbers(data, starts[at : at + PIECES_AT_ONCE], lengths[at : at + PIECES_AT_ONCE])
            first = self.known.ends[numbers]
            count = self.known.ends[numbers + 1] - first
            parts.append(self.known.ids[_ranges(first, count)])
            counts.append(count)
        before = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        return np.concatenate(parts), before[np.searchsorted(starts, bounds)]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as one ``bytes`` of 32-bit integers."""
        ids, bounds = self.encode_array(pa.array(texts, pa.string()))
        return [ids[start:stop].tobytes() for start, stop in pairwise(bounds.tolist())]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of ranges that begin at ``starts``, one range after the other."""
    stops = np.cumsum(sizes)
    places = np.repeat(starts - stops + sizes, sizes)
    places += np.arange(len(places))
    return places


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: str) -> Encoder:
    """The encoder that all tasks of a Python worker share, with the pieces it knows.

    Spark runs a task for each core, so the library's own threads would only get in each other's way.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer)


def encode_column(batch: pa.RecordBatch, tokenizer: str) -> Iterator[tuple[int | None, bytes]]:
    """The ``doc_id`` and the ids of the ``text`` of each row, some megabytes of text at a time."""
    encoder = worker_encoder(tokenizer)
    texts = batch.column("text")
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
    edges = [*np.flatnonzero(np.diff(groups, prepend=-1)).tolist(), batch.num_rows]
    for start, stop in pairwise(edges):
        ids, bounds = encoder.encode_array(texts.slice(start, stop - start))
        data = memoryview(ids).cast("B")
        for doc_id, (first, last) in zip(batch.column("doc_id").slice(start, stop - start).to_pylist(), pairwise((bounds * ID.itemsize).tolist())):
            yield doc_id, bytes(data[first:last])
