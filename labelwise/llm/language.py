"""Language identification: known words first, then shorter and shorter pieces of unknown ones.

A language is known by how often it uses its words.  A word that the model
doesn't have is judged by its character n-grams, beginning with the longest;
shorter ones are asked only where none of the longer is known.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.llm.storage import stored

UNKNOWN = "und"
LONGEST_GRAM = 4
_WORD = re.compile(r"[^\W\d_]+")
COUNT_SCHEMA = "lang string, term string, n bigint"


def words_of(text: str | None) -> list[str]:
    """The runs of letters of a text, in lower case; none if it has no letter."""
    words = _WORD.findall((text or "").lower())
    return words if any(map(str.isalpha, "".join(words[:50]) or "")) or any(map(str.isalpha, words)) else []


def grams_of(word: str, size: int) -> list[str]:
    """The word's character n-grams; its ends count as characters."""
    word = f" {word} "
    return [word[i : i + size] for i in range(len(word) - size + 1)]


def _counted(terms: Callable, most: int = 500_000) -> Callable:
    """A task that counts terms by language and passes its counts on before they outgrow its memory."""

    def frame(counts: dict[str, Counter]) -> pd.DataFrame:
        rows = [(lang, term, n) for lang, found in counts.items() for term, n in found.items()]
        return pd.DataFrame(rows, columns=["lang", "term", "n"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            terms(batch, counts)
            if sum(map(len, counts.values())) > most:
                yield frame(counts)
                counts = {}
        yield frame(counts)

    return count


def _count_words(batch: pd.DataFrame, counts: dict[str, Counter]) -> None:
    for lang, text in zip(batch["lang"], batch["text"]):
        counts.setdefault(lang, Counter()).update(words_of(text))


def _count_grams(batch: pd.DataFrame, counts: dict[str, Counter]) -> None:
    for lang, word, n in zip(batch["lang"], batch["term"], batch["n"]):
        found = counts.setdefault(lang, Counter())
        for size in range(1, LONGEST_GRAM + 1):
            for gram in grams_of(word, size):
                found[gram] += n


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The ``most`` terms with the highest count of each language; first of each of 64 parts, then of all."""
    order = [F.col("n").desc(), F.col("term")]
    part = F.pmod(F.xxhash64("term"), F.lit(64))
    for by in (["lang", part], ["lang"]):
        counts = counts.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
        counts = counts.where(F.col("rank") <= most)
    return counts.drop("rank")


class LanguageModel:
    """Log frequencies of words and n-grams in each language."""

    def __init__(self, words: pd.DataFrame, grams: pd.DataFrame):
        self.languages = sorted(words["lang"].unique())
        self.words, self.word_table = self._table(words)
        self.grams, self.gram_table = self._table(grams)

    def _table(self, counts: pd.DataFrame) -> tuple[dict[str, int], np.ndarray]:
        terms = {term: i for i, term in enumerate(counts["term"].unique())}
        table = np.full((len(terms), len(self.languages)), 0.5)  # a term may be missing by chance
        column = {lang: i for i, lang in enumerate(self.languages)}
        table[counts["term"].map(terms).to_numpy(int), counts["lang"].map(column).to_numpy(int)] += counts["n"]
        return terms, np.log(table / table.sum(0))

    def _known_grams(self, word: str) -> list[int]:
        """The longest n-grams of a word of which the model has any."""
        for size in range(LONGEST_GRAM, 0, -1):
            if known := [self.grams[gram] for gram in grams_of(word, size) if gram in self.grams]:
                return known
        return []

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """The likeliest language of each text and its probability among the languages known."""
        out = []
        for text in texts:
            words = words_of(text)
            if not words or not self.languages:
                out.append((UNKNOWN, 0.0))
                continue
            counts = Counter(words)
            seen = [(self.words[word], n) for word, n in counts.items() if word in self.words]
            grams: list[int] = []
            shares: list[float] = []
            for word, n in counts.items():
                if word not in self.words and (known := self._known_grams(word)):
                    grams += known
                    shares += [n / len(known)] * len(known)
            rows, times = np.array(seen, int).reshape(-1, 2).T
            scores = times @ self.word_table[rows] + np.array(shares) @ self.gram_table[np.array(grams, int)]
            best = int(scores.argmax())
            out.append((self.languages[best], float(1 / np.exp(scores - scores[best]).sum())))
        return pd.DataFrame(out, columns=["lang", "score"])


def fit_language_model(docs: DataFrame, *, max_words: int = 20_000, max_grams: int = 40_000) -> LanguageModel:
    """Learn from every row whose ``lang`` isn't null.

    All their words are counted.  The model keeps the most frequent
    ``max_words`` words and ``max_grams`` n-grams of each language, so it has
    the same size however large the corpus is; rarer words are left to the
    n-grams.
    """
    labelled = docs.where("lang IS NOT NULL").select(F.col("lang").cast("string"), F.col("text").cast("string"))
    words = labelled.mapInPandas(_counted(_count_words), COUNT_SCHEMA).groupBy("lang", "term").agg(F.sum("n").alias("n"))
    words = stored(words, "word-counts")
    grams = words.mapInPandas(_counted(_count_grams), COUNT_SCHEMA).groupBy("lang", "term").agg(F.sum("n").alias("n"))
    return LanguageModel(_most_frequent(words, max_words).toPandas(), _most_frequent(grams, max_grams).toPandas())


def identify_language(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` for each text; ``und`` and 0 where it is null or has no letter."""
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])

    @F.pandas_udf(schema)
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    return predicted(text.cast("string"))
