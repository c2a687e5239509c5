"""Each stage of the corpus pipeline on small tables with missing, repeated and no rows."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, key string, doc string, repeat_no int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", f"k{i}", "d", 7) for i, text in rows], SCHEMA)


def ids(df):
    return sorted((x.doc_id for x in df.select("doc_id").collect()), key=lambda x: (x is not None, x))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    items = spark.createDataFrame([(1, prose(1000, 30)), (2, None)], "item_id bigint, text string")
    items.write.parquet(f"{path}/benchmark.parquet")
    return path


def test_documents_without_a_language_go(spark, data_dir):
    docs = table(spark, [(1, prose(1, 20)), (2, None), (3, ""), (4, "12 34 !"), (None, prose(2, 20)), (1, prose(1, 20))])
    assert ids(pipeline.keep_known_languages(spark, docs, data_dir)) == [None, 1, 1]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert ids(pipeline.keep_known_languages(spark, unlabelled, data_dir)) == [None, 1, 1]


def test_one_row_of_each_text_stays(spark, data_dir):
    same = "word " * 3000
    rows = [(1, "a"), (2, "a"), (2, "b"), (2, "b"), (3, "b"), (3, "c"), (None, "d"), (None, "a"), (4, None), (5, ""), (6, same)]
    kept = pipeline.drop_exact_copies(spark, table(spark, [*rows, (7, same)]), data_dir)
    assert kept.columns == [x.split()[0] for x in SCHEMA.split(", ")]
    found = sorted(((x.text or "")[:1], x.doc_id, x.key, x.repeat_no) for x in kept.collect())
    largest = [("", 5), ("a", 2), ("b", 3), ("c", 3), ("d", None), ("w", 7)]
    assert found == [(text, i, f"k{i}", 7) for text, i in largest]


def test_one_document_of_near_copies_stays(spark, data_dir):
    text = prose(3, 4000)
    docs = table(spark, [(5, text), (2, text + " end"), (9, prose(4, 400)), (9, prose(4, 400)), (None, prose(5, 400))])
    assert ids(pipeline.drop_near_copies(spark, docs, data_dir)) == [None, 2, 9, 9]


def test_documents_with_benchmark_items_go(spark, data_dir):
    leak = f"{prose(6, 50)} {prose(1000, 30)} {prose(7, 50)}"
    docs = table(spark, [(1, leak), (2, prose(8, 130)), (3, None), (None, leak), (4, "")])
    assert ids(pipeline.drop_benchmark_leaks(spark, docs, data_dir)) == [2, 3, 4]


def test_whole_run(spark, data_dir):
    texts = [prose(i, 60 + 40 * i) for i in range(12)]
    rows = [*enumerate(texts), (20, texts[3]), (21, None), (22, f"{texts[4]} {prose(1000, 30)}"), (23, "5")]
    table(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    pieces = pipeline.run(spark, data_dir).collect()
    assert {x.doc_id for x in pieces} == {*range(12), 20} - {3}
    by_sequence = {}
    for x in pieces:
        by_sequence.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for placed in by_sequence.values():
        ends = [0, *(offset + length for offset, length in sorted(placed))]
        assert [offset for offset, _ in sorted(placed)] == ends[:-1] and ends[-1] <= pipeline.SEQUENCE_TOKENS


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES], ids=[name for name, _ in pipeline.STAGES])
def test_stages_of_no_documents(spark, data_dir, stage):
    assert stage(spark, table(spark, []), data_dir).count() == 0
