"""Token ids on disk: one small compressed frame a document, found by offset.

A token store is a folder of two Parquet datasets.  ``dictionary`` has one row:
a zstandard dictionary trained on serialised id arrays, and its hash.
``blocks`` has the documents in ascending order of their ids, some hundreds a
row: the frames one after the other, the offset at which each ends, and the
hash of the dictionary that reads them.  The dictionary lets short documents
shrink although each is compressed on its own, so one document can be read
without its neighbours.  Parquet carries the frames so that Spark's commit
protocol applies and the store can lie wherever Spark can write.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelwise.llm.tokens import ID, Encoder, encode_column

BLOCK_SCHEMA = (
    "part int, block int, first_id bigint, last_id bigint, doc_ids array<bigint>, ends array<bigint>, "
    "frames binary, tokens bigint, id_bytes int, dictionary_hash string"
)


def _narrow(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, ID).astype(f"<u{width}").tobytes()


def _wide(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, f"<u{width}").astype(ID).tobytes()


def _trainer(tokenizer: str, end_id: int, width: int, size: int) -> Callable:
    """A task that trains the dictionary on the id arrays of all rows it gets."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, samples = np.array([end_id], ID).tobytes(), []
        for batch in batches:
            for _, ids in encode_column(batch, tokenizer):
                ids = _narrow(ids + end, width)
                samples += [ids[at : at + 65_536] for at in range(0, len(ids), 65_536)]
        try:
            data = zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
        except zstandard.ZstdError:  # too few ids to learn from
            data = b""
        yield pa.RecordBatch.from_pydict({"data": [data], "hash": [hashlib.sha256(data).hexdigest()]})

    return train


def _writer(tokenizer: str, end_id: int, width: int, dictionary: bytes, block_documents: int, block_bytes: int):
    """A task that turns its sorted documents into blocks."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], ID).tobytes()
        data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(level=3, dict_data=data, write_dict_id=False).compress
        known, number = hashlib.sha256(dictionary).hexdigest(), 0
        doc_ids: list[int | None] = []
        ends: list[int] = []
        frames, tokens, part = bytearray(), 0, 0

        def block() -> pa.RecordBatch:
            present = [x for x in doc_ids if x is not None]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([number], pa.int32()),
                    pa.array([min(present, default=None)], pa.int64()),
                    pa.array([max(present, default=None)], pa.int64()),
                    pa.array([doc_ids], pa.list_(pa.int64())),
                    pa.array([ends], pa.list_(pa.int64())),
                    pa.array([bytes(frames)], pa.binary()),
                    pa.array([tokens], pa.int64()),
                    pa.array([width], pa.int32()),
                    pa.array([known], pa.string()),
                ],
                names=[x.split()[0] for x in BLOCK_SCHEMA.split(", ")],
            )

        for batch in batches:
            part = batch.column("part")[0].as_py() if batch.num_rows else part
            for doc_id, ids in encode_column(batch, tokenizer):
                doc_ids.append(doc_id)
                frames += compress(_narrow(ids + end, width))
                ends.append(len(frames))
                tokens += len(ids) // ID.itemsize + 1
                if len(doc_ids) >= block_documents or len(frames) >= block_bytes:
                    yield block()
                    doc_ids, ends, frames, tokens, number = [], [], bytearray(), 0, number + 1
        if doc_ids:
            yield block()

    return write


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    *,
    end_id: int = 0,
    dictionary_bytes: int = 65_536,
    training_documents: int = 2_000,
    block_documents: int = 512,
    block_bytes: int = 8_000_000,
) -> None:
    """Encode the ``text`` of each row and write it below ``path``, in ascending order of ``doc_id``.

    ``tokenizer`` is the tokenizer file's text.  Every document ends with
    ``end_id``; a null or empty text is that id alone.  Null ids come first,
    repeated ids stay side by side.  The dictionary is trained on about
    ``training_documents`` documents, picked by a hash of their id; it changes
    the size of the files, never what is read from them.
    """
    spark = docs.sparkSession
    width = 2 if Encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    share = min(1.0, training_documents / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample.repartition(1).mapInArrow(
        _trainer(tokenizer, end_id, width, dictionary_bytes), "data binary, hash string"
    ).write.parquet(f"{path}/dictionary")
    dictionary = _dictionary(spark, path)
    (
        docs.repartitionByRange(F.col("doc_id"))
        .sortWithinPartitions("doc_id")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(_writer(tokenizer, end_id, width, dictionary, block_documents, block_bytes), BLOCK_SCHEMA)
        .write.option("compression", "uncompressed")
        .parquet(f"{path}/blocks")
    )


def _dictionary(spark: SparkSession, path: str) -> bytes:
    rows = spark.read.parquet(f"{path}/dictionary").collect()
    return bytes(rows[0]["data"]) if rows else b""


def _reader(dictionary: bytes, wanted: frozenset[int] | None) -> Callable:
    """A task that reads documents out of blocks, all or only those wanted."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = hashlib.sha256(dictionary).hexdigest()
        data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        decompress = zstandard.ZstdDecompressor(dict_data=data).decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != known:
                    raise ValueError(f"block written with dictionary {row['dictionary_hash']}, not {known}")
                out: dict[str, list] = {"doc_id": [], "start": [], "ids": []}
                begin, start, frames = 0, row["start"], memoryview(row["frames"])
                for doc_id, end in zip(row["doc_ids"], row["ends"]):
                    if wanted is None or doc_id in wanted:
                        ids = _wide(decompress(frames[begin:end]), row["id_bytes"])
                        out["doc_id"].append(doc_id)
                        out["start"].append(start)
                        out["ids"].append(ids)
                        start = None if start is None else start + len(ids) // ID.itemsize
                    begin = end
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(out["doc_id"], pa.int64()),
                        pa.array(out["start"], pa.int64()),
                        pa.array(out["ids"], pa.binary()),
                    ],
                    names=list(out),
                )

    return read


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a token store.

    Columns: ``doc_id``; ``start``, the number of ids of all documents before
    it; ``ids``, its ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))  # a row for each file written
    before = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    within = F.sum("tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("tokens")
    starts = blocks.select("part", "block", within.alias("within")).join(before, "part")
    starts = starts.select("part", "block", (F.col("before") + F.col("within")).alias("start"))
    found = blocks.join(starts, ["part", "block"]).select(
        "doc_ids", "ends", "frames", "id_bytes", "dictionary_hash", "start"
    )
    return found.mapInArrow(_reader(_dictionary(spark, path), None), "doc_id bigint, start bigint, ids binary")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The ids of a few documents, decompressing these alone; ``start`` is null."""
    wanted = frozenset(doc_ids)
    near = F.exists(F.lit(sorted(wanted)), lambda x: x.between(F.col("first_id"), F.col("last_id")))
    blocks = spark.read.parquet(f"{path}/blocks").where(near)
    found = blocks.select(
        "doc_ids", "ends", "frames", "id_bytes", "dictionary_hash", F.lit(None).cast("bigint").alias("start")
    )
    return found.mapInArrow(_reader(_dictionary(spark, path), wanted), "doc_id bigint, start bigint, ids binary")
