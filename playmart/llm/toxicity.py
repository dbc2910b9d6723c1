"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Few toxic texts are ever confirmed, and a text without that label may be toxic.
The classifier therefore never sees a clean label: the share of toxic texts
corrects the unlabelled risk for the toxic texts hidden in it, and where the
corrected risk falls below zero, which is overfitting, training steps back.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.labelled import bounded_sample, texts_of

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that are features beside whole words.
STEMS = (4, 5)


def text_features(text: str | None) -> set[str]:
    """Distinct lower-case words of a text and their beginnings (marked by a trailing ``*``)."""
    words = set(WORD.findall((text or "").lower()))
    found = set(words)
    for size in STEMS:
        found.update([w[:size] + "*" for w in words if len(w) >= size])
    return found


@dataclass
class ToxicityModel:
    """A linear model over the presence of chosen features."""

    weights: dict[str, float]
    bias: float

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; a null text scores like an empty one."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf("double")
        def of(texts: pa.Array) -> pa.Array:
            total = [bias + sum(weights[f] for f in text_features(t) & weights.keys()) for t in texts.to_pylist()]
            return pa.array(1 / (1 + np.exp(-np.clip(np.array(total, float), -30, 30))))

        return of(text)


def feature_counts(sample: DataFrame) -> DataFrame:
    """Per feature: confirmed toxic texts and unlabelled texts that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, confirmed in zip(batch["text"].to_pylist(), batch["confirmed"].to_pylist()):
                seen[confirmed].update(text_features(text))
        for at, counter in enumerate(seen):
            names = pa.array(list(counter), pa.string())
            amounts, none = pa.array(list(counter.values()), pa.int64()), pa.array([0] * len(counter), pa.int64())
            yield pa.record_batch([names, *((amounts, none) if at else (none, amounts))], ["feature", "toxic", "other"])

    return sample.mapInArrow(count, "feature string, toxic long, other long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )


def fit_non_negative(
    rows: np.ndarray, columns: np.ndarray, confirmed: np.ndarray, n_columns: int, prior: float,
    steps: int = 400, rate: float = 0.1, decay: float = 1e-4,
) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear model with the least non-negative positive-unlabelled risk.

    The features present are given as pairs of row and column.  Logistic loss; Adam steps
    over all rows.
    """
    theta = np.zeros(n_columns + 1)
    theta[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    n_toxic, n_other = max(confirmed.sum(), 1), max((~confirmed).sum(), 1)
    for step in range(1, steps + 1):
        z = np.bincount(rows, theta[columns], len(confirmed)) + theta[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        loss_if_clean = np.logaddexp(0, z)
        clean_risk = loss_if_clean[~confirmed].sum() / n_other - prior * loss_if_clean[confirmed].sum() / n_toxic
        slope_clean = np.where(confirmed, -prior * p / n_toxic, p / n_other)
        slope_toxic = np.where(confirmed, prior * (p - 1) / n_toxic, 0.0)
        slope = slope_clean + slope_toxic if clean_risk >= 0 else -slope_clean
        gradient = np.append(np.bincount(columns, slope[rows], n_columns), slope.sum())
        gradient[:-1] += decay * theta[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, prior: float | None = None,
    most_texts: int = 20_000, most_features: int = 4096, least_texts: int = 5,
) -> ToxicityModel:
    """Fit on the texts of ``documents`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) lists.

    ``labels`` has one row per ``doc_id``: 1 confirms toxicity, anything else counts as unlabelled.
    Fitting uses about ``most_texts`` confirmed and twice as many unlabelled texts, chosen by
    hash.  ``prior`` is the share of toxic texts hidden in the unlabelled; by default rows without
    a label are taken to hold as many as rows with one.  Features need ``least_texts`` confirmed
    texts, and to be twice as common there and beyond what chance explains.
    """
    if prior is None:
        toxic, clean, open_ = labels.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic").isNull())).first()
        prior = toxic / max(toxic + clean, 1) * open_ / max(open_ + clean, 1)
    prior = min(max(prior, 0.001), 0.5)
    known = labels.select("doc_id", F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("confirmed"))
    sample = texts_of(documents, bounded_sample(known.where("confirmed"), most_texts).union(
        bounded_sample(known.where("not confirmed"), 2 * most_texts)
    ))
    totals = {r["confirmed"]: r["count"] for r in sample.groupBy("confirmed").count().collect()}
    ratio = ((F.col("toxic") + 0.1) / (totals.get(True, 0) + 1)) / ((F.col("other") + 1) / (totals.get(False, 0) + 1))
    expected = (F.col("other") + 1) * (totals.get(True, 0) / (totals.get(False, 0) + 1))
    telling = (ratio >= 2) & (F.col("toxic") - expected >= 4 * F.sqrt(expected + 1))
    chosen = (
        feature_counts(sample).where((F.col("toxic") >= least_texts) & telling)
        .orderBy(F.desc(F.log(ratio) * F.col("toxic")), "feature").limit(most_features).collect()
    )
    index = {row["feature"]: i for i, row in enumerate(chosen)}

    @F.arrow_udf("array<int>")
    def present(texts: pa.Array) -> pa.Array:
        return pa.array([[index[f] for f in text_features(t) & index.keys()] for t in texts.to_pylist()], pa.list_(pa.int32()))

    encoded = sample.select("confirmed", present("text").alias("features")).toArrow()  # bounded by the sample
    confirmed = encoded["confirmed"].to_numpy().astype(bool)
    features = encoded["features"].combine_chunks()
    rows = np.repeat(np.arange(len(confirmed)), features.value_lengths().to_numpy(zero_copy_only=False))
    columns = features.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    weights, bias = fit_non_negative(rows, columns, confirmed, len(index), prior)
    return ToxicityModel({name: float(weights[i]) for name, i in index.items()}, bias)
