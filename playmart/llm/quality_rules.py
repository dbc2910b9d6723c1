"""Quality rules: plain limits on a text, then robust outliers among its peers.

Each text becomes a vector of transformed statistics.  For every language and source the
minimum-covariance-determinant estimate finds the centre and spread of the
densest half of the texts: starting from the shortest half of each statistic, each step
refits both on the texts nearest to the last fit, which never raises the
determinant.  So up to nearly half of a group may be junk of one kind.  Texts whose Mahalanobis distance exceeds the limit are rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.llm.statistics import text_statistics
from playmart.sources.storage import stored

#: The statistics of the vector and the least spread each is taken to have, so
#: that one which hardly varies among clean texts doesn't reject small deviations.
#: Rates are per word.
TOLERANCE = {"word_length": 0.1, "symbols": 0.25, "stops": 0.25, "capitals": 0.25, "variety": 0.25}
SIZE = len(TOLERANCE)
FIT = T.StructType([
    T.StructField("center", T.ArrayType(T.DoubleType())),
    T.StructField("inverse", T.ArrayType(T.DoubleType())),
    T.StructField("log_determinant", T.DoubleType()),
])


def base_failed(counts: str = "counts") -> Column:
    """Fewer than 10 words, or over 20 % of the words in passages that repeat."""
    return (F.col(f"{counts}.n_words") < 10) | (
        F.col(f"{counts}.n_repeat_words") * 100 > F.col(f"{counts}.n_words") * 20
    )


def statistic_vector(counts: str = "counts") -> list[Column]:
    """Logarithms of rates, in the order of ``TOLERANCE``; a small constant keeps zero rates finite."""
    n = F.greatest(F.col(f"{counts}.n_words"), F.lit(1))
    rate = lambda name: F.log(F.col(f"{counts}.{name}") / n + 0.05)
    return [
        F.log((F.col(f"{counts}.word_chars") + 1) / n),
        rate("n_symbols"),
        rate("n_stops"),
        rate("n_upper"),
        # distinct words grow more slowly than words
        F.log((F.col(f"{counts}.n_distinct_words") + 1) / F.pow(n.cast("double"), 0.9)),
    ]


def squared_distance() -> Column:
    """Squared Mahalanobis distance of ``x`` under the row's ``center`` and ``inverse``."""
    off = [F.col("x")[i] - F.col("center")[i] for i in range(SIZE)]
    terms = [
        off[i] * off[j] * F.col("inverse")[i * SIZE + j] * (1 if i == j else 2)
        for i in range(SIZE) for j in range(i, SIZE)
    ]
    return sum(terms[1:], terms[0])


@F.arrow_udf(FIT)
def fit_of(centers: pa.Array, covariances: pa.Array) -> pa.Array:
    """Centre, inverse covariance and log determinant of each peer group."""
    least = np.square(list(TOLERANCE.values()))
    center = np.array(centers.to_pylist(), float).reshape(-1, SIZE)
    spread = np.nan_to_num(np.array(covariances.to_pylist(), float).reshape(-1, SIZE, SIZE)) + np.diag(least)
    return pa.array(
        [
            {"center": c, "inverse": np.linalg.inv(s).ravel(), "log_determinant": float(np.linalg.slogdet(s)[1])}
            for c, s in zip(center, spread)
        ],
        pa.struct([("center", pa.list_(pa.float64())), ("inverse", pa.list_(pa.float64())), ("log_determinant", pa.float64())]),
    )


def minimum_determinant_fits(rows: DataFrame, share: float = 0.51, most_steps: int = 10) -> DataFrame:
    """(``peer``, ``center``, ``inverse``) for each ``peer`` of ``rows`` (``peer``, ``x``).

    ``share`` of each group's rows is what the fit has to hold.  All rows count; they
    are summed within tasks before any shuffle, whatever a group's size.
    """
    x = [F.col("x")[i] for i in range(SIZE)]
    steps = 40
    quantiles = rows.groupBy("peer").agg(*(
        F.percentile_approx(v, [k / steps for k in range(steps + 1)], 1000).alias(f"q{i}") for i, v in enumerate(x)
    ))

    def shortest_half(q: Column) -> Column:
        half = lambda k: F.struct((q[k + steps // 2] - q[k]).alias("width"), ((q[k + steps // 2] + q[k]) / 2).alias("middle"))
        return F.array_min(F.array(*(half(k) for k in range(steps // 2 + 1))))

    halves = quantiles.select("peer", *(shortest_half(F.col(f"q{i}")).alias(f"h{i}") for i in range(SIZE)))
    start = F.array(*(
        F.pow(F.col(f"h{i}.width") / 1.349, 2) if i == j else F.lit(0.0) for i in range(SIZE) for j in range(SIZE)
    ))
    middles = F.array(*(F.col(f"h{i}.middle") for i in range(SIZE)))
    fits = stored(halves.select("peer", fit_of(middles, start).alias("fit")).select("peer", "fit.*"))
    determinant = None
    for _ in range(most_steps):
        near = rows.join(fits, "peer").select("peer", "x", squared_distance().alias("d2"))
        limits = stored(near.groupBy("peer").agg(F.percentile_approx("d2", share, 1000).alias("limit")))
        core = near.join(limits, "peer").where("d2 <= limit")
        moments = core.groupBy("peer").agg(
            F.array(*(F.avg(v) for v in x)).alias("mean"),
            F.array(*(F.covar_pop(x[i], x[j]) for i in range(SIZE) for j in range(SIZE))).alias("covariance"),
        )
        fits = stored(moments.select("peer", fit_of("mean", "covariance").alias("fit")).select("peer", "fit.*"))
        now = fits.agg(F.sum("log_determinant")).first()[0]
        if determinant is not None and now > determinant - 0.01:
            break
        determinant = now
    # the core is narrower than its group: scale so that the median distance is a normal vector's
    near = rows.join(fits, "peer").select("peer", squared_distance().alias("d2"))
    normal_median = SIZE * (1 - 2 / (9 * SIZE)) ** 3
    scale = near.groupBy("peer").agg(F.greatest(F.percentile_approx("d2", 0.5, 1000) / normal_median, F.lit(1.0)).alias("scale"))
    return stored(fits.join(scale, "peer").select(
        "peer", "center", F.transform("inverse", lambda v: v / F.col("scale")).alias("inverse")
    ))


def peer(level: int) -> Column:
    """Name of the group a text is compared in: 2 its language and source, 1 its language, 0 all."""
    return F.to_json(F.struct(
        F.lit(level).alias("level"),
        (F.col("lang") if level else F.lit(None).cast("string")).alias("lang"),
        (F.col("source") if level == 2 else F.lit(None).cast("string")).alias("source"),
    ))


#: Groups with more than one in so many texts are sent to all tasks: there are never more of them than this.
MOST_LARGE_GROUPS = 1000


def with_fits(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """``texts`` with the ``fit`` of their group ``p2``; ``groups`` has one row for each.

    Texts of large groups stay where they are, as those groups' fits are few; only
    texts of small groups are dealt out by group, so no task gets most of them.
    """
    total = groups.agg(F.coalesce(F.sum("texts"), F.lit(0))).first()[0]
    large = F.col("texts") * MOST_LARGE_GROUPS > total
    few, many = groups.where(large).drop("texts"), groups.where(~large).drop("texts")
    return texts.join(F.broadcast(few), "p2").unionByName(texts.join(F.broadcast(few.select("p2")), "p2", "left_anti").join(many, "p2"))


def apply_quality_rules(docs: DataFrame, max_distance: float = 8.0, least_peers: int = 200) -> DataFrame:
    """Verdict for every row of ``docs`` (``doc_id, text, lang, source``).

    Returns ``doc_id, text_hash, counts, base_failed, distance, kept``.  Texts that fail
    the plain limits (all null, empty and blank ones do) are no one's peers.  A
    language and source with fewer than ``least_peers`` texts is judged within its
    language, and a language with fewer within all texts; null counts as a
    language or source of its own.
    """
    table = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("lang").cast("string"),
                    F.col("source").cast("string"), text_statistics(F.col("text")).alias("counts"))
        .withColumn("base_failed", base_failed())
        .withColumn("x", F.array(*statistic_vector()))
    )
    passed = table.where("not base_failed")
    rows = passed.select(F.explode(F.array(peer(2), peer(1), peer(0))).alias("peer"), "x")
    fits = minimum_determinant_fits(rows)
    sizes = rows.groupBy("peer").count()
    enough = fits.join(sizes, "peer").select("peer", "center", "inverse", "count")
    # which fit counts is settled per language and source, before any text is joined
    groups = table.groupBy("lang", "source").agg(F.count("*").alias("texts"))
    groups = groups.select("texts", peer(2).alias("p2"), peer(1).alias("p1"), peer(0).alias("p0"))
    own = lambda name, least: enough.where(F.col("count") >= least).select(
        F.col("peer").alias(name), F.struct("center", "inverse").alias(f"{name}_fit")
    )
    for name, least in (("p2", least_peers), ("p1", least_peers), ("p0", 1)):
        groups = groups.join(own(name, least), name, "left")
    groups = stored(groups.select("p2", "texts", F.coalesce("p2_fit", "p1_fit", "p0_fit").alias("fit")))
    judged = with_fits(table.withColumn("p2", peer(2)), groups).select("*", "fit.*")
    return judged.withColumn("distance", F.sqrt(squared_distance())).select(
        "doc_id", "text_hash", "counts", "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= max_distance)).alias("kept"),
    )


def keep_good_texts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose verdict is to keep them; repeated rows all stay."""
    keep = verdicts.where("kept").select(
        F.col("doc_id").alias("keep_id"), F.col("text_hash").alias("keep_hash")
    ).distinct()
    return docs.join(
        keep, docs["doc_id"].eqNullSafe(keep["keep_id"]) & (F.xxhash64(docs["text"]) == keep["keep_hash"]), "left_semi"
    )
