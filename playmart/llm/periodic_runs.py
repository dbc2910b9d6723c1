"""Periodic runs of words: stretches that repeat themselves, such as looping output or pasted lists.

A run is a stretch of words with smallest period q, at least two periods long,
that no neighbouring word extends.  Every run holds a Lyndon root: the longest
Lyndon word from some position, in the order of the words or in its reverse.  So each
position gives two candidates, and how far a candidate repeats to both sides is the
longest common extension of two positions: the depth of a lowest common
ancestor in the suffix tree of the words, and in that of their reversal.

Trees are built only where a run can lie.  In a run of 12 words or more, each word
lies in a sequence of six words that the run holds twice, so stretches that such
sequences don't cover are skipped; no run is lost by that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of symbols 1, 2, ..., prepared for common extensions.

    ``rank`` orders the suffixes.  The Euler tour's visits between neighbouring
    leaves are kept as string depths, with minima over all powers of two, so a
    lowest common ancestor takes two look-ups.
    """

    def __init__(self, symbols: list[int]):
        text, n = [*symbols, 0], len(symbols) + 1  # 0 ends the text and sorts first
        width = max(text) + 1
        start, end, edges = self._build(text, n, width)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        child = np.fromiter(edges.values(), np.int64, len(edges))[np.argsort(keys)]
        first = np.searchsorted(np.sort(keys) // width, np.arange(len(start) + 1)).tolist()
        self.rank, between = self._tour(start, end, child.tolist(), first, n)
        self._levels = [between]
        while 2 ** len(self._levels) <= n - 1:
            last, half = self._levels[-1], 2 ** (len(self._levels) - 1)
            self._levels.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _build(text: list[int], n: int, width: int) -> tuple[list[int], list[int], dict[int, int]]:
        """Where each node's edge starts and ends in the text, and ``parent * width + symbol`` to child."""
        start, end, link, edges = [0], [0], [0], {}
        node = at = length = open_ = 0  # where the next suffix is to be added, and how many wait
        for i, symbol in enumerate(text):
            fresh = 0  # the inner node made last, which still lacks its link
            open_ += 1
            while open_:
                if not length:
                    at = i
                key = node * width + text[at]
                below = edges.get(key)
                if below is None:
                    edges[key] = len(start)
                    start.append(i)
                    end.append(n)
                    link.append(0)
                    if fresh:
                        link[fresh] = node
                    fresh = node
                else:
                    size = end[below] - start[below]
                    if length >= size:
                        at, length, node = at + size, length - size, below
                        continue
                    if text[start[below] + length] == symbol:
                        length += 1
                        if fresh:
                            link[fresh] = node
                        break
                    inner = len(start)
                    start += start[below], i
                    end += start[below] + length, n
                    link += 0, 0
                    start[below] += length
                    edges[key] = inner
                    edges[inner * width + symbol] = inner + 1
                    edges[inner * width + text[start[below]]] = below
                    if fresh:
                        link[fresh] = inner
                    fresh = inner
                open_ -= 1
                if node:
                    node = link[node]
                elif length:
                    length, at = length - 1, i - open_ + 1
        return start, end, edges

    @staticmethod
    def _tour(start: list[int], end: list[int], child: list[int], first: list[int], n: int) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each suffix, and the depth of the inner node visited between each two leaves."""
        order, between, waiting = [], [], []
        children, depth, turn = iter(child[first[0] : first[1]]), 0, 0
        while True:
            for node in children:
                a, z = first[node], first[node + 1]
                if a == z:
                    order.append(start[node] - depth)
                    between.append(turn)
                    turn = depth
                else:
                    waiting.append((children, depth))
                    children, depth = iter(child[a:z]), depth + end[node] - start[node]
                    break
            else:
                if not waiting:
                    break
                children, depth = waiting.pop()
                turn = depth
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n)
        return rank, np.array(between[1:], np.int32)

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``i`` and at ``j`` (never equal) share from their start."""
        a, b = np.minimum(self.rank[i], self.rank[j]), np.maximum(self.rank[i], self.rank[j])
        level = np.frexp((b - a).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            some = level == k
            out[some] = np.minimum(self._levels[k][a[some]], self._levels[k][b[some] - 2**k])
        return out


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word from each position, given the ranks of the suffixes."""
    ranks, n = rank.tolist(), len(rank)
    ends, later = [n] * n, []
    for i in range(n - 1, -1, -1):
        mine = ranks[i]
        while later and ranks[later[-1]] > mine:
            later.pop()
        if later:
            ends[i] = later[-1]
        later.append(i)
    return np.array(ends) - np.arange(n)


def runs_of(symbols: list[int], least: int) -> np.ndarray:
    """Rows (start, length, period) of all runs of ``least`` symbols or more, by start, then period."""
    n = len(symbols)
    forward, backward = SuffixTree(symbols), SuffixTree(symbols[::-1])
    found = []
    for rank in (forward.rank, -forward.rank):  # the order of the symbols and its reverse
        period = lyndon_lengths(rank)[:n]
        i = np.flatnonzero(np.arange(n) + period < n)
        period = period[i]
        right = forward.common(i, i + period)
        left = backward.common(n - i, n - i - period)  # what precedes both positions
        long = left + right >= np.maximum(period, least - period)
        found.append(np.stack([i - left, period, left + right + period], 1)[long])
    return np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]


def repeating(codes: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Stretches [start, end) in which sequences of ``size`` codes that occur twice in the stretch lie everywhere."""
    found, waiting = [], [(0, len(codes))]
    while waiting:
        a, z = waiting.pop()
        n = z - a - size + 1
        if n < 2:
            continue
        keys = np.zeros(n, np.uint64)
        for k in range(size):  # equal sequences have equal keys; a chance match only adds a stretch
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + codes[a + k : a + k + n]
        ordered = np.sort(keys)
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(repeated):
            continue
        if len(repeated) > 8:
            starts = np.flatnonzero(np.isin(keys, repeated))
        else:
            starts = np.flatnonzero((keys[:, None] == repeated).any(1))
        gaps = np.flatnonzero(np.diff(starts) > size)
        parts = list(zip((a + starts[np.r_[0, gaps + 1]]).tolist(), (a + starts[np.r_[gaps, len(starts) - 1]] + size).tolist()))
        if parts == [(a, z)]:
            found += parts
        else:
            waiting += parts
    return sorted(found)


def word_runs(words: list[bytes], least: int = 12) -> np.ndarray:
    """Rows (start, length, period) of all runs of ``least`` words or more, by start, then period."""
    found = [np.empty((0, 3), np.int64)]
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for a, z in repeating(codes, max(1, min(6, least // 2))):
        if z - a >= least:
            numbers: dict[bytes, int] = {}
            runs = runs_of([numbers.setdefault(w, len(numbers) + 1) for w in words[a:z]], least)
            found.append(runs + [a, 0, 0])
    return np.concatenate(found)


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, of each run only its first period."""
    if not len(runs):
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(depth)[:-1] == 0)
    return b" ".join([words[i] for i in kept.tolist()])


def periodic_runs(text: Column, least: int = 12) -> Column:
    """Struct of a text's ``runs`` (start, length and period in words) and the text ``collapsed``.

    Words are what ASCII white space separates.  Runs of ``least`` words or more are listed by
    start, then period.  In the collapsed text one space joins the words, and each
    run keeps its first period alone.  A null, empty or blank text has no runs and an empty text.
    """

    @F.arrow_udf(FOUND)
    def of(texts: pa.Array) -> pa.Array:
        sizes, runs, collapsed = [0], [], []
        for one in texts:
            words = (one.as_py() or b"").split()
            found = word_runs(words, least)
            sizes.append(sizes[-1] + len(found))
            runs.append(found)
            collapsed.append(collapse(words, found))
        rows = np.concatenate(runs) if runs else np.empty((0, 3), np.int64)
        fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(rows[:, k])) for k in range(3)], fields=list(RUN))
        lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), fields)
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return of(text.cast("binary"))
