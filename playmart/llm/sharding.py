"""Shards of nearly equal bytes by histogram sort.

Rows are ordered by a key that spreads texts evenly and keeps equal texts
together.  Candidate borders are probed by the exact bytes below them, counted in
every partition; each round probes between the two candidates around every
wanted share until all borders are within tolerance.  Then the rows are
exchanged once, already knowing where each belongs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.sources.storage import stored

#: Candidates between two neighbouring probes in each round.
PROBES = 32
#: Bytes that one task of the exchange should write.
TASK_BYTES = 64 << 20
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def row_size(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def order_key(doc_id: Column, text: Column) -> Column:
    """Long whose upper half hashes the text and whose lower half hashes id and text."""
    low = F.lit((1 << 32) - 1)
    return F.shiftleft(F.xxhash64(text), 32).bitwiseOR(F.xxhash64(doc_id, text).bitwiseAND(low))


def below(rows: DataFrame, probes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a ``key`` under each of the ascending ``probes``.

    A task returns one sum per probe interval; only those sums are shuffled and collected.
    """
    borders = np.array(probes, np.int64)

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(len(borders) + 1, np.int64), np.zeros(len(borders) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(borders, batch["key"].to_numpy(), side="right")
            np.add.at(total, at, batch["size"].to_numpy())
            np.add.at(count, at, 1)
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total), pa.array(count)], ["at", "bytes", "rows"])

    sums = rows.mapInArrow(histogram, "at long, bytes long, rows long").groupBy("at").agg(F.sum("bytes"), F.sum("rows"))
    found = np.zeros((len(borders) + 1, 2), np.int64)
    for at, total, count in sums.collect():  # a row per probe
        found[at] = total, count
    return tuple(found[:-1].cumsum(0).T)


def splitters(rows: DataFrame, parts: int, tolerance: float) -> tuple[list[int], np.ndarray]:
    """Ascending key borders that cut ``rows`` (``key``, ``size``) into ``parts`` of equal bytes, and the rows before each.

    Every border is within ``tolerance`` of a part's bytes, or as near as one key allows.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    wanted = np.arange(1, parts) * total / parts
    low, high = np.full(parts - 1, LOWEST, object), np.full(parts - 1, HIGHEST, object)
    best, off, before = low.copy(), np.full(parts - 1, np.inf), np.zeros(parts - 1, np.int64)
    while ((open_ := (off > tolerance * total / parts) & (high - low > 1))).any():
        probes = sorted({int(a) + (int(z) - int(a)) * k // PROBES for a, z in zip(low[open_], high[open_]) for k in range(1, PROBES)} - {LOWEST})
        size, count = below(rows, probes)
        for i in np.flatnonzero(open_):
            at = int(np.searchsorted(size, wanted[i]))  # the first probe with as many bytes below
            for j in (at - 1, at):
                if 0 <= j < len(probes) and abs(size[j] - wanted[i]) < off[i]:
                    best[i], off[i], before[i] = probes[j], abs(size[j] - wanted[i]), count[j]
            low[i] = max(low[i], probes[at - 1]) if at else low[i]
            high[i] = min(high[i], probes[at]) if at < len(probes) else high[i]
    return [int(b) for b in best], before


def shard_by_bytes(docs: DataFrame, shards: int = 16, tolerance: float = 0.001) -> DataFrame:
    """Rows of ``docs`` (``doc_id``, ``text``) with ``size, shard`` and ``slot``, their place in the shard from 0.

    Shards hold equal bytes within ``tolerance`` of a shard, or one row.  Equal texts lie
    next to each other and cross a border only where the shares demand it; rows that
    repeat both id and text stay together.  A large shard is written by several tasks.
    """
    keys = stored(docs.select(order_key(F.col("doc_id"), F.col("text")).alias("key"), row_size(F.col("text")).alias("size")))
    total = keys.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, round(total / TASK_BYTES / shards))
    borders, before = splitters(keys, shards * per_shard, tolerance)
    first_rows = np.append(0, before)
    base = [int(n - first_rows[i - i % per_shard]) for i, n in enumerate(first_rows)]
    bounds = np.array(borders, np.int64)

    @F.arrow_udf("int")
    def range_of(key: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, key.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    placed = docs.withColumn("_key", order_key(F.col("doc_id"), F.col("text"))).withColumn("_range", range_of("_key"))
    place = Window.partitionBy("_range").orderBy("_key")
    return placed.select(
        *docs.columns,
        row_size(F.col("text")).alias("size"),
        F.floor(F.col("_range") / per_shard).cast("int").alias("shard"),
        (F.get(F.array(*map(F.lit, base)), F.col("_range")) + F.row_number().over(place) - 1).cast("long").alias("slot"),
    )
