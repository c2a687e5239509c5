"""Named corpus jobs of ``(spark, data_dir)``.

``data_dir`` holds the tables ``documents`` (``doc_id, text, lang, source``),
``pages`` (``page_id, url, html``), ``benchmark`` (``item_id, text``) and
``labels`` (``doc_id, quality``), each as ``<table>.parquet``.  Every job reads
all rows and whole texts.  Tokenizer files lie in ``tokenizer_dir``, by default
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm.decontaminate import leaked_items
from labelwise.llm.exact_dedup import find_exact_copies
from labelwise.llm.html import extract_main_text
from labelwise.llm.language import fit_language_model, identify_language
from labelwise.llm.likelihood import score_likelihood
from labelwise.llm.packing import pack_documents
from labelwise.llm.quality import score_quality
from labelwise.llm.sharding import shard_documents
from labelwise.llm.simhash import find_near_copies
from labelwise.llm.token_files import read_token_store, write_token_store
from labelwise.llm.tokens import tokenizer_text
from labelwise.llm.unigram import count_pieces, read_pieces
from labelwise.sources.storage import scratch_path

SHARDS = 8
SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fold_of(doc_id: str, folds: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without the menus, adverts and other blocks around it."""
    pages = table(spark, data_dir, "pages")
    return pages.select("page_id", "url", extract_main_text(pages).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids as a token store, and list what is read back from it."""
    path = scratch_path(spark, "token-store")
    write_token_store(
        table(spark, data_dir, "documents"), path, tokenizer_text(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    )
    return read_token_store(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = find_near_copies(table(spark, data_dir, "documents"), shingle_words=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of equal numbers of documents, for trainers that each read one."""
    placed = shard_documents(table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into as few training sequences as possible."""
    tokenizer = tokenizer_text(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return pack_documents(table(spark, data_dir, "documents"), tokenizer, capacity=SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, verbatim or paraphrased."""
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", F.explode(leaked_items(docs, table(spark, data_dir, "benchmark"))).alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.similarity")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    held_out = fold_of("doc_id", 5) == 0
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(table(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= 0.3).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs, held_out = table(spark, data_dir, "documents"), fold_of("doc_id", 4) == 2
    model = fit_language_model(docs.where(~held_out))
    found = docs.select(
        "doc_id", held_out.alias("held_out"), identify_language(model, F.col("text")).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return find_exact_copies(table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document has under a unigram vocabulary, to plan a training run's size."""
    counted = count_pieces(*read_pieces(tokenizer_file("piece_bpe_32k.model", tokenizer_dir)))
    found = table(spark, data_dir, "documents").select("doc_id", counted(F.col("text")).alias("found"))
    return found.select("doc_id", "found.n_tokens", "found.score")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model learned from six sevenths of them."""
    held_out = fold_of("doc_id", 7) == 2
    scored = score_likelihood(table(spark, data_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
