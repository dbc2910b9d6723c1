"""The trie of conversations: which ones start alike, how often, and what sharing their start would save.

A node is a distinct sequence of first turns.  Conversations are cut into blocks
of a fixed number of turns, and each block has the digest of everything up to its end.  Conversations are grouped
by these digests first, so a start that very many share is a few groups counted within
tasks.  Turns inside a block are compared only where siblings diverge, that
is, where different blocks follow the same start, and only between distinct blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.sources.storage import stored

#: Digest of the empty start, the root of the trie.
ROOT = hashlib.sha256(b"").digest()
BLOCKS = "conv_id long, above binary, below binary, first_depth int, last boolean, nodes array<binary>, words array<long>"


def turn_blocks(turns: DataFrame, turns_per_block: int) -> DataFrame:
    """A row per block of turns: digests of the start above it, of the start with it, and of each turn's start in it.

    A task reads each conversation turn by turn, so a very long one is never held whole.
    """
    fields = pa.schema([
        ("conv_id", pa.int64()), ("above", pa.binary()), ("below", pa.binary()), ("first_depth", pa.int32()),
        ("last", pa.bool_()), ("nodes", pa.list_(pa.binary())), ("words", pa.list_(pa.int64())),
    ])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, depth, above, nodes, words, rows = None, 0, ROOT, [], [], []

        def end(last: bool) -> None:
            rows.append((conversation, above, nodes[-1], depth - len(nodes) + 1, last, nodes, words))

        def ready() -> pa.RecordBatch:
            return pa.record_batch([pa.array(v, f.type) for v, f in zip(zip(*rows), fields)], schema=fields)

        for batch in batches:
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != conversation:
                    if nodes:
                        end(True)
                    conversation, depth, above, nodes, words = conv_id, 0, ROOT, [], []
                elif len(nodes) == turns_per_block:
                    end(False)
                    above, nodes, words = nodes[-1], [], []
                role, text = role.encode(), text.encode()
                start = nodes[-1] if nodes else above
                nodes.append(hashlib.sha256(b"%b%d:%b%b" % (start, len(role), role, text)).digest())
                words.append(len(text.split()))
                depth += 1
            if len(rows) >= 1000:
                yield ready()
                rows.clear()
        if nodes:
            end(True)
        if rows:
            yield ready()

    plain = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    # by a hash, as Spark may drop a repartition by a column that both sides of a union seem to be dealt out by
    ordered = plain.repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(blocks, BLOCKS)


@dataclass
class ConversationTrie:
    """``nodes``: one row per node.  ``ends``: each conversation and the node that it ends at."""

    nodes: DataFrame
    ends: DataFrame


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, turns_per_block: int = 4) -> ConversationTrie:
    """The trie of ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn`` (null first), then role and text; null role or text is empty, and rows
    without a ``conv_id`` are left out.  ``conversations`` names further ``conv_id`` values that may have no turn: they end at the root.
    No conversation gives no node.

    ``nodes``: ``node`` (digest), ``depth, conv_id`` (smallest member), ``parent_conv_id, n_convs,
    n_children, n_leaves`` (childless nodes below, or itself) and ``saved_tokens``: words that a
    cache of starts would save in the subtree, its own last turn included.
    """
    turns = turns.where("conv_id is not null")
    blocks = stored(turn_blocks(turns.select(F.col("conv_id").cast("long"), "turn", "role", "text"), turns_per_block))
    known = turns.select(F.col("conv_id").cast("long"))
    if conversations is not None:
        known = known.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    known = known.distinct()

    distinct = stored(blocks.groupBy("above", "below").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("first_depth").alias("first_depth"),
        F.any_value("nodes").alias("nodes"), F.any_value("words").alias("words"),
    ))
    forks = distinct.groupBy("above").agg((F.count("*") > 1).alias("fork"))
    turns_of = F.transform("nodes", lambda node, i: F.struct(
        node.alias("node"), F.when(i == 0, F.col("above")).otherwise(F.get("nodes", i - 1)).alias("parent"),
        (F.col("first_depth") + i).alias("depth"), F.get("words", i).alias("words"),
    ))
    opened = stored(distinct.join(forks, "above").select("below", "fork", "n_convs", "conv_id", F.inline(turns_of)))

    shared = opened.where("fork").groupBy("node").agg(
        F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.any_value("words").alias("words"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
    )
    columns = ["node", "parent", "depth", "words", "n_convs", "conv_id"]
    root = known.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("depth"),
        F.lit(0).cast("long").alias("words"), "n_convs", "conv_id",
    )
    nodes = stored(shared.select(*columns).unionByName(opened.where("not fork").select(*columns)).unionByName(root))

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    owned = stored(
        nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")).withColumn("leaf", (F.col("n_children") == 0).cast("long"))
    )
    # A node belongs to its smallest member.  Its subtree is what its members own, but for what its
    # own smallest member owns above it; so sums over members, counted like them, give sums over subtrees.
    sums = lambda *names: [F.sum(n).alias(n) for n in names]
    shares = stored(owned.groupBy("conv_id").agg(*sums("saved", "leaf")))
    per_block = blocks.join(shares, "conv_id").groupBy("below").agg(*sums("saved", "leaf"))
    below = opened.select("below", "fork", "node").join(per_block, "below")
    totals = (
        below.where("fork").groupBy("node").agg(*sums("saved", "leaf"))
        .unionByName(below.where("not fork").select("node", "saved", "leaf"))
        .unionByName(shares.agg(*sums("saved", "leaf")).select(F.lit(ROOT).alias("node"), "saved", "leaf"))
        .toDF("node", "members_save", "n_leaves")
    )
    above = F.sum("saved").over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1))
    parents = owned.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    result = owned.withColumn("above", F.coalesce(above, F.lit(0))).join(totals, "node").join(parents, "parent", "left").select(
        "node", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("members_save") - F.col("above")).alias("saved_tokens"),
    )
    turnless = known.join(blocks.select("conv_id").distinct(), "conv_id", "left_anti").select(F.lit(ROOT).alias("node"), "conv_id")
    return ConversationTrie(result, blocks.where("last").select(F.col("below").alias("node"), "conv_id").unionByName(turnless))


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ids that end at each node, ascending and joined by commas.

    A task feeds one id after the other to the digest, so no list of ids is held.
    """
    fields = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for node, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                if node == current:
                    digest.update(b",%d" % conv_id)
                    continue
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(b"%d" % conv_id)
            if done:
                yield pa.record_batch([pa.array(v) for v in zip(*done)], schema=fields)
        if current is not None:
            yield pa.record_batch([pa.array([current]), pa.array([digest.hexdigest()])], schema=fields)

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digests, "node binary, ends_sha256 string")
