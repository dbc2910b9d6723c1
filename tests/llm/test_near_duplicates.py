"""Fingerprints against a plain computation, and groups against all pairs."""

import re

import numpy as np
import xxhash

from playmart.operators.components import connected_components
from playmart.llm.near_duplicates import keep_one_of_each, near_duplicate_components, near_fingerprints
from tests.llm.conftest import prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, budget):
    names = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            low = min(names[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= budget)
            changed, names[i] = changed or low < names[i], min(low, names[i])
    return names


def near_copies(spark):
    """One long text with a word changed here and there, and texts of their own."""
    base = prose(5, 400).split()
    rows = []
    for i in range(40):
        words = list(base)
        for k in range(i % 4):
            words[(i * 37 + k * 101) % 400] = f"new{i}{k}"
        rows.append((i, " ".join(words)))
    return spark.createDataFrame(rows + [(100 + i, prose(50 + i, 80)) for i in range(20)], "doc_id long, text string")


def test_groups_match_all_pairs(spark, odd_docs):
    for docs in (near_copies(spark), odd_docs):
        rows = near_duplicate_components(docs, blocks=5).collect()
        texts = docs.select("doc_id", "text").collect()
        assert len(rows) == len(texts)
        prints = [plain_fingerprint(t.text) for t in texts]
        assert sorted(r.fingerprint % (1 << 64) for r in rows) == sorted(prints)
        names = smallest_reachable(prints, 4)
        group = {}
        for t, name in zip(texts, names):
            group.setdefault(name, []).append(t.doc_id)
        want = sorted((p, min((i for i in group[n] if i is not None), default=-1)) for p, n in zip(prints, names))
        assert sorted((r.fingerprint % (1 << 64), -1 if r.component_id is None else r.component_id) for r in rows) == want


def test_number_of_blocks_changes_nothing(spark):
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 2**62, 10)
    values = {int(centres[draw.integers(10)]) ^ sum(1 << int(b) for b in draw.integers(0, 63, 4)) for _ in range(400)}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = [sorted(map(tuple, connected_components(near_fingerprints(table, 4, n)).collect())) for n in (5, 6, 8)]
    assert found[0] and found[0] == found[1] == found[2]


def test_one_document_of_each_group_stays(spark, odd_docs, no_docs):
    groups = near_duplicate_components(odd_docs)
    kept = keep_one_of_each(odd_docs, groups)
    assert kept.columns == odd_docs.columns
    assert kept.count() == groups.select("component").distinct().count()
    assert near_duplicate_components(kept).groupBy("component").count().where("count > 1").isEmpty()
    assert keep_one_of_each(no_docs, near_duplicate_components(no_docs)).count() == 0


def test_chain_has_one_root(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(200, 201), (201, 200), (300, 300)], "a long, b long")
    assert dict(map(tuple, connected_components(links).collect())) == {**{i: 0 for i in range(61)}, 200: 200, 201: 200}
