"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and decides on its
own which stay; the last packs them.  Stages are written out in between, so a
stopped run loses one stage at most.  A document is known by its ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelwise.llm.decontaminate import leaked_items
from labelwise.llm.exact_dedup import find_exact_copies
from labelwise.llm.jobs import SEQUENCE_TOKENS, table, tokenizer_file
from labelwise.llm.language import UNKNOWN, fit_language_model, identify_language
from labelwise.llm.packing import pack_documents
from labelwise.llm.simhash import find_near_copies
from labelwise.llm.storage import stored
from labelwise.llm.tokens import tokenizer_text


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``; a null id counts as a value."""
    ids = ids.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def _row_key(digest: Column) -> Column:
    """A row's id and the digest of its text in one value that is never null."""
    return F.concat(digest, F.coalesce(F.col("doc_id").cast("string"), F.lit("")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language: null texts and those without a letter."""
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(identify_language(model, F.col("text"))["lang"] != UNKNOWN)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each text, that with the largest ``doc_id``.

    A row is known by its id together with a digest of its text, so another
    text under the same id is judged on its own.  Texts are shuffled once: the
    repeated rows of an id meet where its row was looked up.
    """
    kept = find_exact_copies(docs).where("kept").select(_row_key(F.col("text_sha256")).alias("key")).distinct()
    digest = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"), 256)
    rows = docs.select(_row_key(digest).alias("key"), F.struct("*").alias("doc")).join(kept, "key", "left_semi")
    repeats = Window.partitionBy("key").orderBy("key")
    return rows.withColumn("repeat_no", F.row_number().over(repeats)).where("repeat_no = 1").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest ``doc_id``.

    Texts that share an id count as one document here: they stay or go together.
    """
    return _only(docs, find_near_copies(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return docs.where(F.size(leaked_items(docs, table(spark, data_dir, "benchmark"))) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer_text(tokenizer_file("byte_bpe_50k.json")), capacity=SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
