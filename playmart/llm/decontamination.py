"""Benchmark items that leaked into documents, found by latent semantic retrieval.

Passages of documents and benchmark items become TF-IDF vectors over the items' terms.  A
randomised singular value decomposition, whose products are summed over all
passages of the corpus in one pass, gives a latent space; in a second pass,
windows near an item there are compared with it word by word.  A long common
subsequence is a leak; a shorter one, as a paraphrase leaves, is one if the
item's answer is there too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower case for A-Z, and a blank for every other ASCII character that isn't a letter or digit.
PLAIN = bytes(ord(c.lower()) if (c := chr(i)).isalnum() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))
#: Words of a passage, and how far the next window of a document starts.
PASSAGE, STRIDE = 40, 20
#: Terms per row of the summed products.
TERMS = 64
#: Codes of words that are no terms, and of the gap between texts.
OTHER, GAP = -1, -2


def plain_words(text: str | bytes | None) -> list[bytes]:
    """Words without case and punctuation."""
    text = text.encode() if isinstance(text, str) else text or b""
    return text.translate(PLAIN).split()


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every, row = (1 << len(a)) - 1, (1 << len(a)) - 1
    for word in b:
        if hit := row & places.get(word, 0):
            row = (row + hit) | (row - hit)
    return (~row & every).bit_count()


@dataclass
class BenchmarkIndex:
    """Items of a benchmark, their passages and the terms that tell them apart."""

    items: list[tuple[int, list[bytes], list[bytes]]]  # id, words, words of the answer
    passages: list[tuple[int, list[bytes]]]  # place in items, words
    codes: dict[bytes, int]  # terms from 0
    size: int  # number of terms
    weight: np.ndarray | None = None  # per term
    latent: np.ndarray | None = None  # per term, weighted
    targets: np.ndarray | None = None  # per passage, unit length
    squares: np.ndarray | None = None  # per passage, squared weights of its words

    @classmethod
    def of(cls, rows: list[tuple[int, str | None, str | None]], answer_words: int = 8) -> BenchmarkIndex:
        """Index (id, text, answer) rows; without an answer, an item's last words stand for it.  Empty items are left out."""
        items = [(i, words, plain_words(answer) or words[-answer_words:]) for i, text, answer in rows if (words := plain_words(text))]
        passages = [
            (at, words[a : a + 2 * PASSAGE]) for at, (_, words, _) in enumerate(items) for a in range(0, len(words), 2 * PASSAGE)
        ]
        held = Counter(word for _, words in passages for word in set(words))
        # words of many passages are function words, except for the rarer half of any passage, by which alone
        # an item that stands in the benchmark many times can be found
        terms = {word for word, n in held.items() if n <= max(3, len(passages) // 20)}
        for own in {frozenset(words) for _, words in passages}:
            middle = sorted(held[word] for word in own)[len(own) // 2]
            terms.update(word for word in own if held[word] <= middle)
        terms = sorted(terms)
        return cls(items, passages, {word: i for i, word in enumerate(terms)}, len(terms))

    def encode(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the texts laid end to end, with gaps that keep windows inside one text, and where each starts."""
        gap = [GAP] * 2 * PASSAGE
        sizes = np.array([len(t) + len(gap) for t in texts], np.int64)
        codes = chain.from_iterable(chain(map(self.codes.get, t, repeat(OTHER)), gap) for t in texts)
        return np.fromiter(codes, np.int32, sizes.sum()), np.cumsum(sizes) - sizes


def passage_products(terms: np.ndarray, passage: np.ndarray, probe: np.ndarray, sums: np.ndarray) -> None:
    """Add N'N times ``probe`` to ``sums`` for the passage-term counts N given by occurrences."""
    if not len(terms):
        return
    first = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    rows = np.add.reduceat(probe[terms], first)
    order = np.argsort(terms, kind="stable")
    row_of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(terms))))[order]
    start = np.flatnonzero(np.r_[True, np.diff(terms[order]) != 0])
    sums[terms[order][start]] += np.add.reduceat(rows[row_of], start)


def fit_latent_space(docs: DataFrame, index: BenchmarkIndex, dimensions: int = 64) -> BenchmarkIndex:
    """Give ``index`` the latent space of all passages of ``docs`` and of the benchmark.

    The last column of the summed products counts each term's occurrences.
    """
    size, width = index.size, dimensions + 8
    probe = np.random.default_rng(7).standard_normal((size, width)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((index, probe))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, probe = shared.value
        sums = np.zeros((len(probe) + -len(probe) % TERMS, probe.shape[1] + 1), np.float32)
        for batch in batches:
            for at in range(0, len(batch), 500):
                codes, _ = index.encode([plain_words(t) for t in batch["text"].slice(at, 500).to_pylist()])
                place = np.flatnonzero(codes >= 0)
                terms = codes[place]
                passage_products(terms, place // PASSAGE, probe, sums[:, :-1])
                sums[:, -1] += np.bincount(terms, minlength=len(sums))
        yield from blocks({i: b for i, b in enumerate(sums.reshape(-1, TERMS * sums.shape[1])) if b.any()})

    def blocks(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([b.tobytes() for b in sums.values()], pa.binary())], ["block", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch["block"].to_pylist(), batch["sums"].to_pylist()):
                total[block] = total.get(block, 0) + np.frombuffer(part, np.float32)
        yield from blocks(total)

    text = docs.select(F.col("text").cast("binary").alias("text"))
    summed = text.mapInArrow(sketch, "block int, sums binary").repartition("block").mapInArrow(add, "block int, sums binary")
    product = np.zeros((size + -size % TERMS, width + 1))
    for row in summed.collect():  # bounded by the benchmark's terms
        product[row["block"] * TERMS : (row["block"] + 1) * TERMS] += np.frombuffer(row["sums"], np.float32).reshape(TERMS, -1)
    seen, product = product[:size, -1], product[:size, :-1]
    own = [(code, at) for at, (_, words) in enumerate(index.passages) for w in words if (code := index.codes.get(w, OTHER)) >= 0]
    terms, passage = np.array(own, np.int64).reshape(-1, 2).T
    items = np.zeros_like(product)
    passage_products(terms, passage, probe, items)
    product += items * max(1.0, seen.sum() / max(len(terms), 1))  # the benchmark weighs as much as the corpus
    weight = np.log((seen.sum() + size + 1) / (seen + 1))
    # with C = (N W)'(N W) probed by W^-1 P, the products W N'N P give C's leading eigenvectors in one pass
    y = product * weight[:, None]
    core = probe.T.astype(float) @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > 1e-6 * max(values.max(initial=0), 1e-12)
    basis = np.linalg.svd(y @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)[0][:, :dimensions]
    index.weight = weight
    index.squares = np.bincount(passage, weight[terms] ** 2, len(index.passages))
    index.latent = (basis * weight[:, None]).astype(np.float32)
    targets = np.zeros((len(index.passages), basis.shape[1]), np.float32)
    np.add.at(targets, passage, index.latent[terms])
    index.targets = targets / np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-9)
    return index


def near_windows(
    index: BenchmarkIndex, texts: list[list[bytes]], least_share: float, least_cosine: float
) -> Iterator[tuple[int, int, int]]:
    """(text, first word, passage) of every window near a benchmark passage.

    The squared weights of a window's terms need ``least_share`` of the passage's, whatever other words
    are around them, and the window ``least_cosine`` to the passage in the latent space.
    """
    codes, starts = index.encode(texts)
    if not len(codes) or not index.size:
        return
    known = np.append(0, np.cumsum(np.append(index.weight**2, [0, 0])[codes]))  # codes below 0 count from the end
    first = np.arange(0, len(codes), STRIDE)
    held = known[np.minimum(first + PASSAGE, len(codes))] - known[first]
    some = held >= max(least_share * index.squares.min(), 1e-9)
    first, held = first[some], held[some]
    for at in range(0, len(first), 4096):
        window = first[at : at + 4096]
        inside = np.append(codes, [GAP] * PASSAGE)[window[:, None] + np.arange(PASSAGE)]
        row, column = np.nonzero(inside >= 0)
        vector = np.add.reduceat(index.latent[inside[row, column]], np.searchsorted(row, np.arange(len(window))))
        vector /= np.maximum(np.linalg.norm(vector, axis=1, keepdims=True), 1e-9)
        near, passage = np.nonzero(vector @ index.targets.T >= least_cosine)
        enough = held[at + near] >= least_share * index.squares[passage]
        near, passage = near[enough], passage[enough]
        text = np.searchsorted(starts, window[near] + STRIDE, side="right") - 1
        yield from zip(text.tolist(), (window[near] - starts[text]).tolist(), passage.tolist())


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least_share: float = 0.25, least_cosine: float = 0.5,
    copied: float = 0.8, paraphrased: float = 0.6, answered: float = 0.75, items_per_pass: int = 20_000,
) -> DataFrame:
    """(``doc_id, text_hash, item_id, common, answer``) for each row of ``docs`` and benchmark item it holds.

    ``docs`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and ``text`` and may have ``answer``.
    ``common`` is the share of the item's words in the longest common subsequence and ``answer``
    that of the answer's.  A leak has ``copied`` of the words, or ``paraphrased`` of them and
    ``answered`` of the answer.  Null and empty texts neither leak nor match.  A large
    benchmark is searched in passes of about ``items_per_pass`` items, which bounds what is sent to tasks.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer"))
    passes = max(1, -(-items.count() // items_per_pass))
    wanted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("text_hash"))
    found = None
    for number in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        index = fit_latent_space(docs, BenchmarkIndex.of([tuple(r) for r in block]))
        leaks = _leaks_of(wanted, index, least_share, least_cosine, copied, paraphrased, answered)
        found = leaks if found is None else found.union(leaks)
    return found


def _leaks_of(docs: DataFrame, index: BenchmarkIndex, *limits: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    least_share, least_cosine, copied, paraphrased, answered = limits

    def check(index_items: list, words: list[bytes], near: dict[int, set[int]]) -> Iterator[tuple]:
        for item, places in near.items():
            item_id, wanted, answer = index_items[item]
            best = (0.0, 0.0)
            for start in sorted(places):
                # whatever copy the window touches lies in this region
                region = words[max(0, start - len(wanted)) : max(0, start + PASSAGE + len(wanted))]
                share = common_subsequence(wanted, region) / len(wanted)
                if share < min(copied, paraphrased):
                    continue
                told = common_subsequence(answer, region) / len(answer)
                if share >= copied or told >= answered:
                    best = max(best, (share, told))
                if best == (1.0, 1.0):
                    break
            if best[0]:
                yield item_id, *best

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            rows = []
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                texts = [plain_words(t) for t in some["text"].to_pylist()]
                near: dict[int, dict[int, set[int]]] = {}
                for text, word, passage in near_windows(index, texts, least_share, least_cosine):
                    near.setdefault(text, {}).setdefault(index.passages[passage][0], set()).add(word)
                for text, items in near.items():
                    rows += [(some["doc_id"][text].as_py(), some["text_hash"][text].as_py(), *leak) for leak in check(index.items, texts[text], items)]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "text_hash", "item_id", "common", "answer"])

    return docs.mapInArrow(search, "doc_id long, text_hash long, item_id long, common double, answer double")


def without_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found."""
    bad = leaks.select(F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash")).distinct()
    return docs.join(
        bad, docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["bad_hash"]), "left_anti"
    )
