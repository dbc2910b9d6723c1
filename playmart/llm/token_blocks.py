"""Token ids as fixed-width bit-packed blocks with random access.

Every id takes the fewest bits that hold the vocabulary.  A block holds the ids
of consecutive whole documents with its own offset, so any document, or any range of
ids, is unpacked by numpy from one block.  The files are Parquet: Spark's
committer makes them safe against lost executors on any storage.

``<folder>/blocks``: ``part, block, first_id`` (ids before it in its part),
``n_ids, width, payload, doc_ids, doc_lengths``.
``<folder>/parts``: ``part, part_first_id`` (ids in all parts before it).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.tokens import encoder, tokenizer_definition

BLOCKS = (
    "part int, block int, first_id long, n_ids long, width int, payload binary, "
    "doc_ids array<long>, doc_lengths array<long>"
)
BLOCK_FIELDS = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
    ("width", pa.int32()), ("payload", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_lengths", pa.list_(pa.int64())),
])
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"
DOCUMENT_FIELDS = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()),
])


def bits_for(vocabulary_size: int) -> int:
    """Fewest bits that hold every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Ids as one little-endian bit stream of ``width`` bits each."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return raw[:, : width // 8].tobytes()
    bits = np.unpackbits(raw, axis=1, bitorder="little")[:, :width]
    return np.packbits(bits.reshape(-1), bitorder="little").tobytes()


def unpack_bits(payload: bytes, width: int, start: int, count: int) -> np.ndarray:
    """The ``count`` ids from position ``start``; reads only the bytes that hold them."""
    first, last = start * width // 8, ((start + count) * width + 7) // 8
    raw = np.frombuffer(payload, np.uint8)[first:last]
    out = np.zeros((count, 4), np.uint8)
    if width % 8 == 0:
        out[:, : width // 8] = raw.reshape(count, width // 8)
    else:
        skip = start * width - first * 8
        bits = np.unpackbits(raw, bitorder="little")[skip : skip + count * width]
        packed = np.packbits(bits.reshape(count, width), axis=1, bitorder="little")
        out[:, : packed.shape[1]] = packed
    return out.view("<u4").reshape(-1)


def write_token_blocks(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, ids_per_block: int = 1 << 16
) -> None:
    """Encode every text and write the ids in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``.  Null ids sort first, rows that share
    an id are ordered by their text, and a null or empty text has the end id alone.
    Texts move once, to be ordered; they are encoded after that.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = encoder(shared.value)
        width = bits_for(max(ready.vocabulary_size, end_id + 1))
        part, number, first = TaskContext.get().partitionId(), 0, 0
        names, parts, held = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            row = [[part], [number], [first], [held], [width], [pack_bits(ids, width)], [names], [[len(p) // 4 for p in parts]]]
            return pa.record_batch([pa.array(v, f.type) for v, f in zip(row, BLOCK_FIELDS)], schema=BLOCK_FIELDS)

        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.slice(at, 1000)
                for name, ids in zip(some["doc_id"].to_pylist(), ready.encode(some["text"].to_pylist())):
                    names.append(name)
                    parts.append(ids + end)
                    held += len(parts[-1]) // 4
                    if held >= ids_per_block:
                        yield block()
                        number, first, names, parts, held = number + 1, first + held, [], [], 0
        if names:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").orderBy("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(f"{folder}/blocks")
    totals = docs.sparkSession.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per written part
    totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_first_id")).write.parquet(
        f"{folder}/parts"
    )


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document from the files: ``doc_id, start`` (ids before it), ``n_tokens, ids``."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                b = {name: batch[name][row] for name in batch.schema.names}
                lengths = np.array(b["doc_lengths"].as_py(), np.int64)
                starts = np.cumsum(lengths) - lengths
                ids = unpack_bits(b["payload"].as_buffer(), b["width"].as_py(), 0, b["n_ids"].as_py()).tobytes()
                yield pa.record_batch([
                    b["doc_ids"].values,
                    pa.array(starts + b["first_id"].as_py() + b["part_first_id"].as_py()),
                    pa.array(lengths),
                    pa.array([ids[a * 4 : (a + n) * 4] for a, n in zip(starts.tolist(), lengths.tolist())], pa.binary()),
                ], schema=DOCUMENT_FIELDS)

    blocks, parts = spark.read.parquet(f"{folder}/blocks"), spark.read.parquet(f"{folder}/parts")
    return blocks.join(F.broadcast(parts), "part").mapInArrow(documents, DOCUMENTS)  # parts: a row per written file


def read_id_range(spark: SparkSession, folder: str, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of the whole corpus; only the blocks that hold them are read."""
    parts = F.broadcast(spark.read.parquet(f"{folder}/parts"))
    first = F.col("first_id") + F.col("part_first_id")
    held = (
        spark.read.parquet(f"{folder}/blocks").join(parts, "part")
        .where((first < start + count) & (first + F.col("n_ids") > start))
        .select(first.alias("first"), "n_ids", "width", "payload").orderBy("first").toLocalIterator()
    )
    found = [np.empty(0, "<u4")]
    for b in held:
        a, z = max(start, b["first"]), min(start + count, b["first"] + b["n_ids"])
        found.append(unpack_bits(b["payload"], b["width"], a - b["first"], z - a))
    return np.concatenate(found)
