"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has 64 bits, each set when more than half of the text's shingle
hashes set it.  Two fingerprints link when they differ in few bits.  Of the
fingerprint's blocks of bits some must agree in any linked pair, so fingerprints are
dealt out by every choice of agreeing blocks, and each task joins the tries of
its groups with themselves: node pairs descend together, gather differing bits,
and stop where the budget is exceeded.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.groups import whole_groups
from playmart.operators.components import connected_components
from playmart.sources.storage import stored

BITS = 64
#: Node pairs that one step of the join descends at a time; it bounds memory only.
STEP = 1 << 18


def fingerprint(text: bytes | None, words_per_shingle: int = 4) -> int:
    """SimHash of a UTF-8 text; 0 for one without words.

    A-Z are lower-cased, words are what ASCII white space separates, a text with
    fewer words than a shingle is one shingle, and repeated shingles count again.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), words_per_shingle
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(0, len(words) - size)].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:z], 42) for a, z in zip(starts, (ends[size - 1 :] - 1).tolist() or [len(line)])], "<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words_per_shingle: int) -> Column:
    """Fingerprints of a text column as signed longs (Spark has no unsigned type)."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t, words_per_shingle) for t in texts.to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of(text.cast("binary"))


def trie_pairs(
    keys: np.ndarray, groups: np.ndarray, budget: int, label: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``keys`` in one group that differ in at most ``budget`` bits.

    ``keys`` are sorted within ascending ``groups``, so a trie node is a range of
    indexes.  Node pairs that lie wholly inside one ``label`` are skipped: their
    members are connected already.
    """
    n = len(keys)
    change = np.append(np.flatnonzero(np.diff(label)) + 1, n)
    run_end = change[np.searchsorted(change, np.arange(n), side="right")] if n else change  # of the label at an index
    start = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if n else np.empty(0, np.int64)
    end = np.append(start[1:], n)[: len(start)]
    many = end - start > 1
    # a node pair: ranges [a, az) and [b, bz), the bit to look at next, bits that differ so far
    zero = np.zeros(many.sum(), np.int64)
    waiting = [np.stack([start[many], end[many], start[many], end[many], zero + BITS - 1, zero])]

    def split(lo: np.ndarray, hi: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """First index in each range whose ``bit`` is set: a binary search in all ranges at once."""
        lo, hi = lo.copy(), hi.copy()
        while (open_ := lo < hi).any():
            mid = (lo + hi) >> 1
            one = (keys[np.minimum(mid, n - 1)] >> bit.astype(np.uint64)) & np.uint64(1) == 1
            hi = np.where(open_ & one, mid, hi)
            lo = np.where(open_ & ~one, mid + 1, lo)
        return lo

    while waiting:
        step = waiting.pop()
        if step.shape[1] > STEP:
            waiting.append(step[:, STEP:])
            step = step[:, :STEP]
        a, az, b, bz, bit, gone = step
        one_label = (run_end[a] >= az) & (run_end[b] >= bz) & (label[a] == label[b])
        step = step[:, ~one_label]
        a, az, b, bz, bit, gone = step
        single = (az - a == 1) & (bz - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = np.bitwise_count(keys[x] ^ keys[y]) <= budget
            if near.any():
                yield x[near], y[near]
        step = step[:, ~single & (bit >= 0)]
        if not step.shape[1]:
            continue
        a, az, b, bz, bit, gone = step
        am, bm, same = split(a, az, bit), split(b, bz, bit), a == b
        down = bit - 1
        children = np.concatenate([
            np.stack([a, am, b, bm, down, gone]),
            np.stack([am, az, bm, bz, down, gone]),
            np.stack([a, am, bm, bz, down, gone + 1]),
            np.stack([am, az, b, bm, down, gone + 1])[:, ~same],  # a node with itself: this is the pair above
        ], axis=1)
        waiting.append(children[:, (children[1] > children[0]) & (children[3] > children[2]) & (children[5] <= budget)])


def joined_labels(pairs: Iterator[tuple[np.ndarray, np.ndarray]], label: np.ndarray) -> np.ndarray:
    """Smallest index connected to each index by ``pairs`` and by the ``label`` reached before."""
    root = label.copy()
    for x, y in pairs:
        while True:
            rx, ry = root[x], root[y]
            if (rx == ry).all():
                break
            np.minimum.at(root, np.maximum(rx, ry), np.minimum(rx, ry))
            while (root != (up := root[root])).any():
                root = up
    return root


def group_links(fingerprints_: np.ndarray, groups: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of each group as all near pairs would, at most one for each.

    Nearer pairs are joined first; each wider search then skips whole nodes that
    are connected, which keeps large groups of near copies cheap.
    """
    root = np.arange(len(fingerprints_))
    for bits in range(1, budget + 1):
        root = joined_labels(trie_pairs(fingerprints_, groups, bits, root), root)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return linked, root[linked]


def near_fingerprints(distinct: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct ``fingerprint`` values that connect all within ``max_bits``.

    ``blocks`` (more than ``max_bits``) is how many runs of bits a fingerprint is cut
    into; more blocks make more copies and smaller groups, never other links.
    """
    edges = np.linspace(0, BITS, blocks + 1).astype(int)
    masks = [
        sum(((1 << int(edges[i + 1] - edges[i])) - 1) << int(edges[i]) for i in chosen)
        for chosen in combinations(range(blocks), blocks - max_bits)
    ]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = F.array(*(
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(signed(m)).cast("long")).alias("agreed"))
        for i, m in enumerate(masks)
    ))
    dealt = distinct.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["choice", "agreed"], 1 << 18):
            f = rows["fingerprint"].to_numpy().view(np.uint64)
            choice, agreed = rows["choice"].to_numpy(), rows["agreed"].to_numpy()
            order = np.lexsort((f, agreed, choice))
            f, choice, agreed = f[order], choice[order], agreed[order]
            groups = np.cumsum(np.r_[0, (np.diff(choice) != 0) | (np.diff(agreed) != 0)])
            a, b = group_links(f, groups, max_bits)
            yield pa.record_batch([pa.array(f[a].view(np.int64)), pa.array(f[b].view(np.int64))], names=["a", "b"])

    keys = ["choice", "agreed"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(links, "a long, b long")


def near_duplicate_components(
    docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4, blocks: int = 6
) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component, component_id`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``.  Documents whose fingerprints differ in at
    most ``max_bits`` bits link; ``component`` names what links reach, and
    ``component_id`` is its smallest ``doc_id`` (null only when all its ids are null).
    ``text_hash`` tells apart rows that share an id.  Null, empty and blank texts
    have fingerprint 0 and link like others.  Equal fingerprints are joined as
    one, so thousands of copies cost one comparison.
    """
    prints = stored(docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        fingerprints(F.col("text"), words_per_shingle).alias("fingerprint"),
    ))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_fingerprints(distinct, max_bits, blocks))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("component")
    )
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id"
    )


def keep_one_of_each(docs: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: of each component the document with the smallest id.

    Rows without an id come last; rows that share the id are ordered by text hash,
    and of repeated rows one stays.
    """
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    rows = components.groupBy("component", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    first = rows.groupBy("component").agg(F.min(F.struct(rank.alias("rank"), "copies")).alias("first"))
    keep = stored(first.select(
        F.col("first.rank.doc_id").alias("keep_id"), F.col("first.rank.text_hash").alias("keep_hash"), "first.copies"
    ))
    text_hash = F.xxhash64(docs["text"])
    found = lambda wanted: docs.join(
        wanted, docs["doc_id"].eqNullSafe(wanted["keep_id"]) & (text_hash == wanted["keep_hash"]), "left_semi"
    )
    repeated = found(keep.where("copies > 1")).dropDuplicates(["doc_id", "text"])
    return found(keep.where("copies = 1")).unionByName(repeated)
