"""Token counts under a unigram vocabulary, without making the tokens.

The best segmentation of a word is the one whose pieces have the largest sum
of scores.  An Aho-Corasick automaton finds all pieces in a word in one pass;
each position then needs only the best score so far and the number of pieces
that it took.  Where two segmentations are equally good, the one whose last
piece is longest wins, as in the ``tokenizers`` library's unigram model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
#: How much worse than the worst piece a character is that no piece covers.
UNKNOWN_PENALTY = 10.0
#: Longer words are counted anew each time, so that the words kept take bounded memory.
KEPT_WORD_CHARS = 64


def read_pieces(path: str) -> tuple[list[tuple[str, float]], bool]:
    """The pieces and scores of a sentencepiece model file, and whether it spells unknown characters as bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    whole = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    return [(model.id_to_piece(i), model.get_score(i)) for i in whole], any(map(model.is_byte, ids))


class PieceCounter:
    """Counts pieces word by word; ``cached_words`` bounds the number of words whose counts are kept."""

    def __init__(self, pieces: Iterable[tuple[str, float]], byte_fallback: bool, cached_words: int = 500_000):
        self.automaton, self.single, worst = ahocorasick.Automaton(), set(), 0.0
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
            worst = min(worst, score)
            if len(piece) == 1:
                self.single.add(piece)
            elif SPACE in piece.lstrip(SPACE):
                raise ValueError(f"the piece {piece!r} spans words")
        self.automaton.make_automaton()
        self.unknown = worst - UNKNOWN_PENALTY
        self.byte_fallback, self.cached_words = byte_fallback, cached_words
        self.words: dict[str, tuple[int, float]] = {}

    def _word(self, word: str) -> tuple[int, float]:
        """Number and total score of the best pieces of one word, its leading space included."""
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for last, piece in self.automaton.iter(word):  # at each end the longest piece comes first
            ends[last].append(piece)
        scores, counts, unknown = [0.0], [0], [False]
        for last, found in enumerate(ends):
            best, count, is_unknown = None, 0, False
            for length, score in found:
                start = last + 1 - length
                if best is None or scores[start] + score > best:
                    best, count = scores[start] + score, counts[start] + 1
            if word[last] not in self.single and (best is None or scores[last] + self.unknown > best):
                best, is_unknown = scores[last] + self.unknown, True
                if self.byte_fallback:
                    count = counts[last] + len(word[last].encode("utf-8", "surrogatepass"))
                else:  # unknown characters in a row are one token
                    count = counts[last] + (not unknown[last])
            scores.append(best)
            counts.append(count)
            unknown.append(is_unknown)
        return counts[-1], scores[-1]

    def count(self, text: str | None) -> tuple[int, float]:
        """Number of pieces of the text and the sum of their scores; white space parts words."""
        total, score, known = 0, 0.0, self.words
        for word in (text or "").replace(SPACE, " ").split():
            found = known.get(word)
            if found is None:
                found = self._word(SPACE + word)
                if len(word) <= KEPT_WORD_CHARS:
                    if len(known) >= self.cached_words:
                        known.clear()
                    known[word] = found
            total += found[0]
            score += found[1]
        return total, score


def count_pieces(pieces: list[tuple[str, float]], byte_fallback: bool) -> Callable[[Column], Column]:
    """A function that gives a column of texts a struct of ``n_tokens`` and ``score``.

    A null, empty or blank text has no tokens and score 0.  Rows are
    independent, so there is no shuffle.
    """
    schema = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("score", T.DoubleType())])
    state: list[PieceCounter] = []  # made once a task

    @F.pandas_udf(schema)
    def counted(texts: pd.Series) -> pd.DataFrame:
        if not state:
            state.append(PieceCounter(pieces, byte_fallback))
        return pd.DataFrame(map(state[0].count, texts), columns=["n_tokens", "score"])

    return lambda text: counted(text.cast("string"))
