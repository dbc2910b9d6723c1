"""Packing documents into training sequences by powers of two.

A document of n tokens is cut into pieces whose lengths are the binary digits of
n (and as many full sequences as fit), so each piece is a sequence of its own:
no sequence holds two documents and none needs padding.  Sequences of one
length form a bucket from which a loader draws its batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.tokens import token_ids


def binary_pieces(length: Column, longest: int) -> Column:
    """Array of (start, length): full pieces of ``longest``, then one per binary digit."""
    full = F.when(length >= longest, F.sequence(F.lit(0), F.floor(length / longest).cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )
    piece = lambda start, size: F.struct(start.cast("long").alias("start"), size.cast("long").alias("length"))
    rest = F.array(*(F.lit(1 << k) for k in reversed(range(longest.bit_length() - 1))))
    return F.concat(
        F.transform(full, lambda i: piece(i.cast("long") * longest, F.lit(longest))),
        F.transform(
            F.filter(rest, lambda size: length.bitwiseAND(size.cast("long")) > 0),
            # what follows this digit and the digit itself are the lowest bits of the length
            lambda size: piece(length - F.pmod(length, size.cast("long") * 2), size),
        ),
    )


def pack_by_binary_length(
    docs: DataFrame, tokenizer_path: str, sequence_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Sequences of at most ``sequence_length`` tokens, one piece of one document each.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text is one sequence with the end id alone.  Returns one row per piece:
    ``doc_id, start, length, ids`` (little-endian unsigned 32-bit), ``doc_tokens,
    sequence_id, offset``.  Sequence ids are unique and ascend by length, so equal
    lengths lie together.  Nothing is shuffled: each input task packs its own rows.
    """
    if sequence_length & (sequence_length - 1):
        raise ValueError("the sequence length must be a power of two")
    ids = token_ids(docs.sparkSession, F.col("text"), tokenizer_path, end_id)
    encoded = docs.select("doc_id", ids.alias("all_ids"))
    n_tokens = (F.octet_length("all_ids") / 4).cast("long")
    pieces = F.transform(
        binary_pieces(F.col("doc_tokens"), sequence_length),
        lambda p: F.struct(
            p["start"].alias("start"),
            p["length"].alias("length"),
            F.substring(F.col("all_ids"), (p["start"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int")).alias("ids"),
        ),
    )
    rows = encoded.withColumn("doc_tokens", n_tokens).select("doc_id", "doc_tokens", F.explode(pieces).alias("piece"))
    bucket = F.log2("piece.length").cast("long")
    return rows.select(
        "doc_id",
        "piece.*",
        "doc_tokens",
        (F.shiftleft(bucket, 56) + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_length_buckets(sequences: DataFrame, folder: str) -> None:
    """Write packed sequences with one sub-folder per length, for loaders that batch equal lengths."""
    sequences.write.partitionBy("length").parquet(folder)
