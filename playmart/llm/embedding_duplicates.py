"""Near-duplicate embeddings by spherical-cap filters.

Filters are directions on the sphere.  Each vector is decoded to all filters that it
exceeds, that is, to those nearly as close to it as its closest; two vectors
that link share such a filter, and only vectors that share one are compared.
The directions form a random product code: a vector's two halves each have
a code of their own, a filter is a pair of their words, and its inner product is
the sum of two parts.  So the filters of a vector are listed without trying them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.llm.groups import whole_groups
from playmart.operators.components import connected_components
from playmart.sources.storage import stored

#: Most vectors of one filter that are compared as one block; larger groups are cut into blocks.
BLOCK = 2048
#: Vectors a filter is meant to hold; with more vectors there are more filters.
PER_FILTER = 50
KEYS = ["label", "size", "filter", "first_part", "second_part"]


def packed(vector: Column, kind: str) -> Column:
    """Vectors as numbers of ``kind``; null for those that are null, zero or hold a null or non-finite component."""

    @F.arrow_udf("binary")
    def of(vectors: pa.Array) -> pa.Array:
        out = []
        for row in vectors:
            values = row.values
            x = None if values is None or values.null_count else np.asarray(values, kind)
            out.append(x.tobytes() if x is not None and np.isfinite(x).all() and x.any() else None)
        return pa.array(out, pa.binary())

    return of(vector.cast("array<float>" if kind == "<f4" else "array<double>"))


def unit_vectors(vectors: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """Packed vectors of one size as rows of length 1, in double precision."""
    x = np.frombuffer(b"".join(vectors.to_pylist()), kind).astype(float).reshape(len(vectors), -1)
    x = x / np.abs(x).max(1, keepdims=True)  # no square leaves the range of doubles
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class ProductCode:
    """``words`` x ``words`` filter directions for vectors of ``size`` components, the same in every task."""

    def __init__(self, size: int, words: int):
        draw = np.random.default_rng(size)
        self._turn = np.linalg.qr(draw.standard_normal((size, size)))[0]
        self._half = (size + 1) // 2
        code = lambda n: (lambda c: c / np.linalg.norm(c, axis=1, keepdims=True) / np.sqrt(2))(draw.standard_normal((words, n)))
        self._codes = code(self._half), code(max(1, size - self._half))

    def decode(self, x: np.ndarray, slack: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) of every filter whose inner product is within ``slack`` of the row's highest."""
        y = x @ self._turn
        first = y[:, : self._half] @ self._codes[0].T
        second = (y[:, self._half :] @ self._codes[1].T) if y.shape[1] > self._half else np.zeros((len(y), len(self._codes[1])))
        first, second = first.max(1, keepdims=True) - first, second.max(1, keepdims=True) - second
        row, a = np.nonzero(first <= slack)
        pair, b = np.nonzero(first[row, a][:, None] + second[row] <= slack)
        return row[pair], a[pair] * len(self._codes[1]) + b


def filters(vector: Column, kind: str, words: int, least_cosine: float) -> Column:
    """The filters (array of long, ascending) of packed vectors.

    Two linked vectors differ by at most sqrt(2 - 2 cos), of which about a share of
    1 / sqrt(size) shows along any one direction.  The slack is twice that.
    """

    @F.arrow_udf("array<bigint>")
    def of(vectors: pa.Array) -> pa.Array:
        out: list[np.ndarray | None] = [None] * len(vectors)
        sizes = pc.binary_length(vectors).to_numpy(zero_copy_only=False) // np.dtype(kind).itemsize
        for size in np.unique(sizes):
            code = ProductCode(int(size), words)
            slack = 2 * np.sqrt((2 - 2 * least_cosine) / size)
            rows = np.flatnonzero(sizes == size)
            for some in np.array_split(rows, len(rows) // 1000 + 1):
                row, found = code.decode(unit_vectors(vectors.take(pa.array(some)), kind), slack)
                for at, one in zip(some.tolist(), np.split(found, np.searchsorted(row, np.arange(1, len(some))))):
                    out[at] = one
        return pa.array(out, pa.list_(pa.int64()))

    return of(vector)


def shares_earlier(lists: list[np.ndarray], filter_: int) -> np.ndarray:
    """Whether each two of ``lists`` share a filter before ``filter_``."""
    earlier = [x[x < filter_] for x in lists]
    names, at = np.unique(np.concatenate(earlier), return_inverse=True)
    held = np.zeros((len(lists), len(names)), np.float32)
    held[np.repeat(np.arange(len(lists)), [len(x) for x in earlier]), at] = 1
    return held @ held.T > 0


def linked_in_group(x: np.ndarray, part: np.ndarray, least_cosine: float) -> np.ndarray:
    """Matrix of links: within the only part, or from one part to the other."""
    a, b = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
    linked = np.zeros((len(x), len(x)), bool)
    near = x[a] @ x[b].T >= least_cosine
    linked[np.ix_(a, b)] = near
    linked[np.ix_(b, a)] = near.T
    np.fill_diagonal(linked, False)
    return linked


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """Smallest index that links lead to from each index."""
    root, before = np.arange(len(linked)), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(linked, root[None, :], len(root)).min(1))
        root = root[root]
    return root


def near_duplicate_embeddings(
    embeddings: DataFrame, least_cosine: float = 0.98, id_column: str = "vec_id",
    vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row: how many others it links with, and its group.

    Rows link when their labels are equal and not null and their vectors have a
    cosine of ``least_cosine`` or more; vectors of different sizes never do.
    Vectors that are null, zero or hold null or non-finite components link with
    nothing.  ``component_id`` is the smallest id that links lead to, and ``kept`` says whether it is
    the row's own.  Equal vectors are compared once, whatever their number.
    """
    single = embeddings.schema[vector_column].dataType == T.ArrayType(T.FloatType())
    kind = "<f4" if single else "<f8"  # as narrow as the table's own numbers
    rows = stored(embeddings.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(label_column).cast("string").alias("label"),
        packed(F.col(vector_column), kind).alias("vector"),
    ))
    words = int(np.ceil(np.sqrt(max(16, rows.count() / PER_FILTER))))
    distinct = (
        rows.where("label is not null and vector is not null").groupBy("label", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()))
    distinct = stored(distinct.withColumn("filters", filters(F.col("vector"), kind, words, least_cosine)))
    entries = distinct.withColumn("size", F.octet_length("vector")).withColumn("filter", F.explode("filters"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, KEYS, 1 << 13):
            keys = np.stack([pc.dictionary_encode(table["label"]).combine_chunks().indices.to_numpy(), *(table[k].to_numpy() for k in KEYS[1:])])
            edges = np.flatnonzero(np.r_[True, (np.diff(keys) != 0).any(0), True])
            for a, z in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if z - a < 2:
                    continue
                group = table.slice(a, z - a)
                linked = linked_in_group(unit_vectors(group["vector"], kind), group["part"].to_numpy(), least_cosine)
                some = np.flatnonzero(linked.any(1))
                if not len(some):
                    continue
                linked, group = linked[np.ix_(some, some)], group.take(pa.array(some))
                lists = [np.array(x) for x in group["filters"].to_pylist()]
                new = linked & ~shares_earlier(lists, group["filter"][0].as_py())  # each link counts in one filter
                node = group["node"].to_numpy()
                yield pa.record_batch(
                    [pa.array(node), pa.array(node[smallest_reachable(linked)]), pa.array(new @ group["copies"].to_numpy())],
                    names=["node", "root", "links"],
                )

    counts = entries.groupBy("label", "size", "filter").count().where(F.col("count") > BLOCK)
    parts = counts.withColumn("parts", F.ceil(F.col("count") / BLOCK)).drop("count")
    dealt = (
        entries.join(parts, ["label", "size", "filter"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("label", "size", "filter", F.least("part", "other").alias("first_part"), F.greatest("part", "other").alias("second_part"),
                "part", "node", "vector", "copies", "filters")
    )
    found = stored(
        dealt.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInArrow(compared, "node long, root long, links long")
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (
        distinct.select("label", "vector", "node", "first_id", "copies").join(links, "node", "left").join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "root").select(
        "label", "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(groups, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
