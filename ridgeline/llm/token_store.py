"""A binary store of token ids that gives quick access to single short documents.

Documents are encoded, ended with an end id and compressed one by one with a zstandard
dictionary shared by all of them: short id arrays have too little content of their own
to compress well.  Frames are gathered into blocks of a few megabytes.

The store is a folder that Spark's writers commit, so a lost executor leaves no half
written file:

- ``dictionary``: one row with the dictionary, its SHA-256 and the end id;
- ``blocks``: one row per block: its range partition ``part`` and position ``seq`` in it,
  ``doc_ids``, ``offsets`` (where each frame starts in ``payload``, and its end),
  ``n_tokens`` per document, ``payload`` and the hash of the dictionary.

Blocks follow the order of the documents' ids, so (part, seq, position) is the order of ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.batches import slices
from ridgeline.llm.tokenizing import piece_encoder, share_tokenizer

# The dictionary is trained on this many documents at most, none longer than SAMPLE_CHARS:
# it serves short documents, and its own size is fixed.
SAMPLE_DOCS = 1_000
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 65_536
LEVEL = 3
BLOCK_BYTES = 4_000_000

_BLOCKS = pa.schema([
    ("part", pa.int32()), ("seq", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("offsets", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
    ("payload", pa.binary()), ("dictionary_sha256", pa.string())])
_BLOCKS_SPARK = ("part int, seq int, doc_ids array<long>, offsets array<long>, n_tokens array<long>, "
                 "payload binary, dictionary_sha256 string")


def train_dictionary(texts: list[str], definition: str) -> bytes:
    """A zstandard dictionary for serialized id arrays; empty when the sample is too small for one."""
    import zstandard

    samples = [ids for ids in piece_encoder(definition).encode(pa.array(texts, pa.string())) if ids]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    if len(samples) < 20 or size < 1_024:
        return b""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # samples too alike or too short to learn from
        return b""


@lru_cache(maxsize=1)
def _codecs(dictionary: bytes):
    import zstandard

    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return (zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_dict_id=False),
            zstandard.ZstdDecompressor(dict_data=shared))


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, doc_id: str = "doc_id",
                      text: str = "text", end_id: int = 0) -> None:
    """Encode every whole text and write the store to the new folder ``path``.

    A NULL text counts as empty: its document holds the end id alone.  Rows with a NULL
    id come first; rows with equal ids are all kept, in the order of their texts.
    """
    spark = docs.sparkSession
    tokenizer = share_tokenizer(spark, tokenizer_path)
    given = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sample = [r["text"] for r in given.where(F.length("text").between(1, SAMPLE_CHARS)).select("text")
              .limit(SAMPLE_DOCS).collect()]
    trained = train_dictionary(sample, tokenizer.value)
    digest = hashlib.sha256(trained).hexdigest()
    shared = spark.sparkContext.broadcast(trained)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = _codecs(shared.value)[0]
        encoder = piece_encoder(tokenizer.value)
        part, seq, size = TaskContext.get().partitionId(), 0, 0
        ids, frames, counts = [], [], []

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            row = [part, seq, list(ids), offsets, list(counts), b"".join(frames), digest]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCKS)], schema=_BLOCKS)

        # Words that texts share are looked up once per slice.
        for batch in slices(batches, "text", max_bytes=8_000_000, max_rows=10_000):
            for i, encoded in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                frame = compressor.compress(encoded + end)
                ids.append(i)
                frames.append(frame)
                counts.append(len(encoded) // 4 + 1)
                size += len(frame)
                if size >= BLOCK_BYTES:
                    yield block()
                    seq, size = seq + 1, 0
                    ids, frames, counts = [], [], []
        if ids:
            yield block()

    # Spark samples the columns that divide the rows on its driver: the texts' beginnings keep their order.
    (given.repartitionByRange("doc_id", F.substring("text", 1, 16)).sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, _BLOCKS_SPARK).write.parquet(f"{path}/blocks"))
    spark.createDataFrame([(bytearray(trained), digest, end_id)],
                          "dictionary binary, sha256 string, end_id long").write.parquet(f"{path}/dictionary")


def _dictionary(spark: SparkSession, path: str) -> tuple[bytes, str]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    stored = bytes(row["dictionary"])
    if hashlib.sha256(stored).hexdigest() != row["sha256"]:
        raise ValueError(f"the dictionary in {path} does not match its hash")
    return stored, row["sha256"]


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> dict[int, list[int]]:
    """The token ids, end id included, of a few documents, decompressing only their own frames."""
    decompressor = _codecs(_dictionary(spark, path)[0])[1]
    wanted = F.array(*[F.lit(i).cast("long") for i in doc_ids])
    at = F.explode(F.arrays_zip("doc_ids", F.slice("offsets", 1, F.size("doc_ids")).alias("start"),
                                F.slice("offsets", 2, F.size("doc_ids")).alias("end"))).alias("at")
    rows = (spark.read.parquet(f"{path}/blocks").where(F.arrays_overlap("doc_ids", wanted)).select("payload", at)
            .where(F.col("at.doc_ids").isin(doc_ids))
            .select("at.doc_ids", F.expr("substring(payload, int(at.start) + 1, int(at.end - at.start))").alias("frame")))
    return {r["doc_ids"]: np.frombuffer(decompressor.decompress(bytes(r["frame"])), "<u4").tolist()
            for r in rows.collect()}


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): every document's ids read back from the store.

    ``start`` is the number of ids of all documents before it; ``ids`` are the
    little-endian unsigned 32-bit ids as bytes.
    """
    dictionary, digest = _dictionary(spark, path)
    shared = spark.sparkContext.broadcast(dictionary)
    blocks = spark.read.parquet(f"{path}/blocks")
    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    # One row per range partition, as many as the write had tasks.
    parts = sorted(blocks.groupBy("part").agg(F.sum(total)).collect())
    starts = dict(zip([p for p, _ in parts], np.cumsum([0, *(n for _, n in parts)]).tolist()))
    first = spark.createDataFrame(list(starts.items()), "part int, part_start long")
    within = blocks.select("part", "seq", total.alias("n"))
    # A partition holds few blocks, so its running sum is a short window.
    before = F.sum("n").over(Window.partitionBy("part").orderBy("seq")) - F.col("n")
    at = within.select("part", "seq", before.alias("block_start")).join(F.broadcast(first), "part").select(
        "part", "seq", (F.col("part_start") + F.col("block_start")).alias("block_start"))
    placed = blocks.join(at, ["part", "seq"]).select(
        "block_start", "doc_ids", "offsets", "n_tokens", "payload", "dictionary_sha256")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = _codecs(shared.value)[1]
        for batch in batches:
            for row in range(batch.num_rows):
                start, ids, offsets, counts, payload, sha = (c[row].as_py() for c in batch.columns)
                if sha != digest:
                    raise ValueError("a block was written with another dictionary")
                starts = start + np.cumsum([0, *counts])[:-1]
                for lo in range(0, len(ids), 1_000):
                    hi = min(lo + 1_000, len(ids))
                    found = [decompressor.decompress(payload[offsets[i]:offsets[i + 1]]) for i in range(lo, hi)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[lo:hi], pa.int64()), pa.array(starts[lo:hi], pa.int64()),
                         pa.array(counts[lo:hi], pa.int64()), pa.array(found, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
