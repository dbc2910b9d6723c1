"""Text quality as a sum of lookup tables over text statistics.

Boosting goes round the features in turn; each visit fits a shallow tree of one
feature to the remaining error and adds it to that feature's table.  Tables over
pairs of features then take up what single ones leave.  A score is a
sum of table entries, so it can be read off feature by feature.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.labelled import bounded_sample, texts_of
from playmart.llm.statistics import describe

FEATURES = (
    "words", "word_length", "symbols", "repeated_lines", "repeated_words",
    "words_per_line", "variety", "capitals", "digits", "stops",
)


def feature_table(texts: list[bytes | None]) -> np.ndarray:
    """One row of ``FEATURES`` per text; rates are per word."""
    c = np.array([describe(t) for t in texts], float).reshape(-1, 10)
    words, lines = np.maximum(c[:, 0], 1), np.maximum(c[:, 5], 1)
    return np.stack([
        c[:, 0], c[:, 1] / words, c[:, 2] / words, c[:, 3] / lines, c[:, 4] / words,
        c[:, 0] / lines, c[:, 6] / words, c[:, 7] / words, c[:, 8] / words, c[:, 9] / words,
    ], axis=1)


@dataclass
class AdditiveModel:
    """Bin borders per feature, tables per feature and per pair, and the base value."""

    borders: list[np.ndarray]
    tables: np.ndarray
    pair_borders: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    base: float

    def predict(self, table: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of ``feature_table``."""
        total = np.full(len(table), self.base)
        for f, borders in enumerate(self.borders):
            total += self.tables[f][np.searchsorted(borders, table[:, f], side="right")]
        coarse = [np.searchsorted(b, table[:, f], side="right") for f, b in enumerate(self.pair_borders)]
        for (f, g), both in self.pairs.items():
            total += both[coarse[f], coarse[g]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def score(self, text: Column) -> Column:
        """Quality score of a text column; a null text scores like an empty one."""

        @F.arrow_udf("double")
        def of(texts: pa.Array) -> pa.Array:
            return pa.array(self.predict(feature_table(texts.to_pylist())))

        return of(text.cast("binary"))


def _value(gradient, weight, penalty: float):
    return gradient / (weight + penalty)


def _gain(gradient, weight, penalty: float):
    return gradient**2 / (weight + penalty)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, penalty: float) -> np.ndarray:
    """Value per bin of the tree that splits the bins greedily into ``leaves`` ranges."""
    cuts = [0, len(gradient)]
    g, w = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, z in zip(cuts, cuts[1:]):
            if z - a < 2:
                continue
            m = np.arange(a + 1, z)
            gain = (_gain(g[m] - g[a], w[m] - w[a], penalty) + _gain(g[z] - g[m], w[z] - w[m], penalty)
                    - _gain(g[z] - g[a], w[z] - w[a], penalty))
            best = max(best, (float(gain.max()), int(m[gain.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    return np.concatenate([np.full(z - a, _value(g[z] - g[a], w[z] - w[a], penalty)) for a, z in zip(cuts, cuts[1:])])


def best_quadrants(gradient: np.ndarray, weight: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Gain and table of the best pair of cuts, one in each feature."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = lambda s: (s[:-1, :-1], s[:-1, -1:] - s[:-1, :-1], s[-1:, :-1] - s[:-1, :-1], s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + s[:-1, :-1])
    gains = sum(_gain(a, b, penalty) for a, b in zip(parts(g), parts(w)))
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    low, right, left, high = (_value(a[i, j], b[i, j], penalty) for a, b in zip(
        (np.broadcast_to(p, gains.shape) for p in parts(g)), (np.broadcast_to(p, gains.shape) for p in parts(w))))
    table = np.empty_like(gradient)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :] = low, right
    table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = left, high
    return float(gains.max() - _gain(g[-1, -1], w[-1, -1], penalty)), table


def fit_additive(
    table: np.ndarray, good: np.ndarray, rounds: int = 200, rate: float = 0.1, bins: int = 64, leaves: int = 3,
    most_pairs: int = 5, pair_bins: int = 8, pair_rounds: int = 50, penalty: float = 5.0,
) -> AdditiveModel:
    """Fit the tables to rows of ``feature_table`` and their labels."""
    edges = lambda k: [np.unique(np.quantile(v, np.linspace(0, 1, k + 1)[1:-1])) if len(v) else np.empty(0) for v in table.T]
    share = min(max(good.mean() if len(good) else 0.5, 0.001), 0.999)
    model = AdditiveModel(edges(bins), np.zeros((table.shape[1], bins + 1)), edges(pair_bins), {}, float(np.log(share / (1 - share))))
    if not len(good):
        return model
    place = [np.searchsorted(b, v, side="right") for b, v in zip(model.borders, table.T)]
    total = np.full(len(good), model.base)

    def error() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(rounds):
        for f, at in enumerate(place):
            off, weight = error()
            sums = [np.bincount(at, v, bins + 1) for v in (off, weight)]
            step = rate * shallow_tree(*sums, leaves, penalty)
            model.tables[f] += step
            total += step[at]
    size = pair_bins + 1
    coarse = [np.searchsorted(b, v, side="right") for b, v in zip(model.pair_borders, table.T)]

    def quadrants(f: int, g: int) -> tuple[float, np.ndarray]:
        off, weight = error()
        cell = coarse[f] * size + coarse[g]
        return best_quadrants(*(np.bincount(cell, v, size * size).reshape(size, size) for v in (off, weight)), penalty)

    ranked = sorted(combinations(range(table.shape[1]), 2), key=lambda p: -quadrants(*p)[0])
    model.pairs = {pair: np.zeros((size, size)) for pair in ranked[:most_pairs]}
    for _ in range(pair_rounds):
        for (f, g), both in model.pairs.items():
            step = rate * quadrants(f, g)[1]
            both += step
            total += step[coarse[f], coarse[g]]
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, most_texts: int = 50_000) -> AdditiveModel:
    """Fit on the texts of ``documents`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``quality``) marks 1 or 0.

    ``labels`` has one row per ``doc_id``; about ``most_texts`` of them are used, chosen by hash.
    """

    @F.arrow_udf("array<double>")
    def features(column: pa.Array) -> pa.Array:
        return pa.array(list(feature_table(column.to_pylist())), pa.list_(pa.float64()))

    sample = texts_of(documents, bounded_sample(labels.where("quality in (0, 1)").select("doc_id", "quality"), most_texts))
    rows = sample.select(features(F.col("text").cast("binary")).alias("x"), F.col("quality").cast("double")).toArrow()
    table = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
    return fit_additive(table, rows["quality"].to_numpy())
