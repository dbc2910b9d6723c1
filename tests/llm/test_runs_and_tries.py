"""Periodic runs, conversation tries and near-duplicate vectors against plain computations on made-up rows."""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm.conversation_trie import conversation_trie, end_digests
from playmart.llm.embedding_duplicates import near_duplicate_embeddings
from playmart.llm.periodic_runs import collapse, periodic_runs, word_runs


# ---- periodic runs --------------------------------------------------------

def plain_runs(words, least):
    found = []
    for q in range(1, len(words) // 2 + 1):
        s = 0
        while s + q < len(words):
            e = s
            while e + q < len(words) and words[e] == words[e + q]:
                e += 1
            run = words[s : e + q]
            smaller = any(all(run[k] == run[k + p] for k in range(len(run) - p)) for p in range(1, q))
            if e > s and len(run) >= max(2 * q, least) and not smaller:
                found.append((s, len(run), q))
            s = e + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", (2, 5, 12))
def test_runs_match_a_plain_search(least):
    draw = random.Random(least)
    for _ in range(400):
        letters = draw.randint(1, 4)
        words = [b"abcd"[k : k + 1] for k in (draw.randrange(letters) for _ in range(draw.randint(0, 45)))]
        assert list(map(tuple, word_runs(words, least).tolist())) == plain_runs(words, least)


def test_collapsed_text_keeps_the_first_period():
    words = b"x a b c a b c a b c a b c a y".split()
    runs = word_runs(words)
    assert runs.tolist() == [[1, 13, 3]]
    assert collapse(words, runs) == b"x a b c y"


def test_runs_of_odd_texts(spark, odd_docs, no_docs):
    looping = spark.createDataFrame([(500, "na " * 30_000), (501, "o o  \t o\no o o o o o o o o o")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(looping)
    rows = docs.select("text", F.inline(F.array(periodic_runs(F.col("text"))))).collect()
    assert len(rows) == docs.count()
    for r in rows:
        words = (r.text or "").encode().split()
        if len(words) < 100:
            assert [tuple(x) for x in r.runs] == plain_runs(words, 12)
        if not r.runs:
            assert r.collapsed == b" ".join(words).decode()
    assert [r.collapsed for r in rows if (r.text or "").startswith("na ")] == ["na"]
    assert no_docs.select(periodic_runs(F.col("text"))).count() == 0


# ---- conversation trie ----------------------------------------------------

def plain_trie(turns, others):
    """Nodes as rows of ``conversation_trie`` without the digest, and the ids that end at each."""
    talks = collections.defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in talks.items()} | {c: () for c in others if c not in talks}
    members = collections.defaultdict(list)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[talk[:d]].append(c)
    rows = []
    for start, ids in members.items():
        subtree = [u for u in members if u[: len(start)] == start]
        leaves = [u for u in subtree if not any(w[:-1] == u for w in members if w)]
        saved = sum((len(members[u]) - 1) * len(u[-1][1].split()) for u in subtree if u)
        ends = ",".join(map(str, sorted(c for c in ids if talks[c] == start)))
        rows.append((
            min(ids), len(start), min(members[start[:-1]]) if start else None, len(ids),
            sum(1 for w in members if w and w[:-1] == start), len(leaves), saved, ends and hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize("turns_per_block", (1, 3, 4))
def test_trie_matches_all_starts(spark, turns_per_block):
    """Made-up chats over few texts, so that many start alike; some are copies, one is long, some have no turn."""
    draw = random.Random(4)
    turns = [(c, t, ("user", None, "bot")[t % 3], draw.choice(("a b", "c", "", None))) for c in range(60) for t in range(draw.randint(1, 9))]
    turns += [(100 + k, t, "user", "same words here") for k in range(30) for t in range(6)]
    turns += [(7, None, "system", "first"), (8, 2, "bot", "again"), (None, 1, "user", "lost")] + [(200, t, "user", "on") for t in range(300)]
    table = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, node string")
    trie = conversation_trie(table, spark.createDataFrame([(300,), (301,), (5,)], "conv_id long"), turns_per_block)
    rows = trie.nodes.join(end_digests(trie.ends), "node", "left").drop("node").collect()
    assert sorted((tuple(r)[:-1] + (r.ends_sha256 or "",) for r in rows), key=str) == plain_trie(turns, (300, 301, 5))


def test_trie_of_nothing(spark):
    trie = conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert trie.nodes.count() == trie.ends.count() == 0


# ---- near-duplicate vectors -------------------------------------------------

def plain_links(rows, least):
    """Links and the smallest id reachable, from all pairs."""
    unit = []
    for _, v, _ in rows:
        x = None if v is None or any(a is None for a in v) else np.array(v, float)
        unit.append(x / np.linalg.norm(x) if x is not None and np.isfinite(x).all() and x.any() else None)
    near = lambda i, j: (
        i != j and rows[i][2] is not None and rows[i][2] == rows[j][2] and unit[i] is not None and unit[j] is not None
        and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least
    )
    links = [[j for j in range(len(rows)) if near(i, j)] for i in range(len(rows))]
    names, changed = [r[0] for r in rows], True
    while changed:
        lower = [min([names[i], *(names[j] for j in links[i])]) for i in range(len(rows))]
        changed, names = lower != names, lower
    return sorted((r[0], len(n), name, name == r[0]) for r, n, name in zip(rows, links, names))


def made_up_vectors(count, size, seed):
    """Clusters of near copies around a few directions, exact copies, single vectors and broken ones."""
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((6, size))
    rows = []
    for i in range(count):
        base = centres[i % 6] if i % 3 else draw.standard_normal(size)
        rows.append((i, [float(a) for a in np.float32(base + draw.standard_normal(size) * 0.13 * np.abs(base).mean())], i % 2))
    rows += [(1000 + i, rows[0][1], 0) for i in range(20)] + [(2000, [2 * a for a in rows[1][1]], 1), (2001, rows[1][1], None)]
    rows += [(2002, None, 0), (2003, [0.0] * size, 0), (2004, [float("nan")] * size, 0), (2005, [None] * size, 0), (2006, [], 0), (2007, [1.0], 0), (2008, [3.0], 0)]
    return rows


@pytest.mark.parametrize("size,kind", ((64, "float"), (7, "double")))
def test_links_match_all_pairs(spark, monkeypatch, size, kind):
    import playmart.llm.embedding_duplicates as operator

    monkeypatch.setattr(operator, "PER_FILTER", 3)
    rows = made_up_vectors(300, size, size)
    table = spark.createDataFrame([(*r, 1) for r in rows], f"vec_id long, embedding array<{kind}>, label int, size int")
    want = plain_links(rows, 0.98)
    assert sum(w[1] for w in want) > 1000
    for block in (2048, 16):  # whole groups, and groups cut into blocks
        monkeypatch.setattr(operator, "BLOCK", block)
        assert sorted(map(tuple, near_duplicate_embeddings(table).collect())) == want
    assert near_duplicate_embeddings(table.limit(0)).count() == 0
