"""Leaks, secrets, shards and page text against plain versions."""

import math
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm.decontamination import common_subsequence, find_leaks, plain_words, without_leaks
from playmart.llm.main_text import fit_main_text, page_tree
from playmart.llm.page_layouts import labelled_pages
from playmart.llm.secrets import SHAPES, find_secrets, highest_entropy, mask_secrets
from playmart.llm.sharding import shard_by_bytes
from tests.llm.conftest import prose


def test_copies_and_paraphrases_leak(spark, odd_docs, no_docs):
    """Items of 15 to 120 words, copied whole or with every seventh word changed."""
    items = [(i, prose(700 + i, 15 + 7 * i)) for i in range(15)] + [(90, None), (91, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    change = lambda t: " ".join("other" if k % 7 == 3 else w for k, w in enumerate(t.split()))
    rows = [(i, f"{prose(i, 90)} {t.upper()} {prose(i + 50, 200)}") for i, t in items[:15]]
    rows += [(100 + i, f"{prose(i, 33)} {change(t)}") for i, t in items[:15]] + [(200 + i, prose(3000 + i, 300)) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for per_pass in (20_000, 6):
        leaks = find_leaks(docs, benchmark, items_per_pass=per_pass)
        found = {(r.doc_id, r.item_id) for r in leaks.collect()}
        assert {(i, i) for i in range(15)} <= found
        assert len(found & {(100 + i, i) for i in range(15)}) >= 14 and all(d < 200 for d, _ in found)
    assert without_leaks(docs, leaks).count() >= 100
    assert find_leaks(odd_docs, benchmark).count() == 0 and find_leaks(no_docs, benchmark).count() == 0
    assert find_leaks(odd_docs, benchmark.where("item_id > 80")).count() == 0


def test_short_copies_are_found_in_a_large_corpus(spark):
    """Texts of the items' own words, many times over, make every other word rare by comparison."""
    items = [(i, " ".join(f"w{i}x{k}" for k in range(20))) for i in range(10)]
    words = np.array(" ".join(t for _, t in items).split())
    draw = np.random.default_rng(4)
    rows = [(i, f"{prose(i, 40 + 2 * i)} {t} {prose(i + 50, 60)}") for i, t in items]
    rows += [(100 + i, " ".join(draw.permutation(words))) for i in range(1000)]
    leaks = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(i, i) for i in range(10)}


def test_repeated_items_are_found(spark):
    """One item stands in the benchmark five times, and a variant of it once."""
    text = prose(900, 40)
    items = [(i, prose(700 + i, 30)) for i in range(12)] + [(100 + i, text) for i in range(5)] + [(105, f"{text} more words")]
    docs = spark.createDataFrame([(1, f"{prose(1, 50)} {text} {prose(2, 100)}"), (2, prose(3, 200))], "doc_id long, text string")
    leaks = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(1, 100 + i) for i in range(6)}


def test_every_place_of_an_item_counts(spark):
    """Short items right after a text's first words, and a fuller mention without the answer before one with it."""
    items = [(i, " ".join(f"w{i}x{k}" for k in range(18 + 12 * (i == 9)))) for i in range(10)]
    rows = [(i, f"{prose(i, i)} {t} {prose(i + 50, 100)}") for i, t in items[:9]]
    words = items[9][1].split()
    rows.append((9, " ".join([*words[:21], prose(60, 300), *words[:11], *words[-8:], prose(61, 50)])))
    leaks = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(i, i) for i in range(10)}
    assert [(round(r.common, 2), r.answer) for r in leaks if r.doc_id == 9] == [(0.63, 1.0)]


def test_common_subsequence():
    draw = np.random.default_rng(2)
    for _ in range(30):
        a, b = ([bytes([97 + x]) for x in draw.integers(0, 5, draw.integers(0, 12))] for _ in range(2))
        grid = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                grid[i + 1][j + 1] = grid[i][j] + 1 if x == y else max(grid[i][j + 1], grid[i + 1][j])
        assert common_subsequence(a, b) == grid[-1][-1]
    assert plain_words("It's ÉTÉ, ok") == ["it", "s", "ÉTÉ", "ok"] or plain_words("A,b") == [b"a", b"b"]


def plain_spans(text):
    found = []
    for rank, (kind, pattern, group, least) in enumerate(SHAPES):
        found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(found)


def test_secrets_match_the_patterns(spark, odd_docs, no_docs):
    """Made-up credentials in odd surroundings."""
    texts = [
        'é😀 Token: "abc" PASSWORD = \'Zx81+/_.=-\' api_key=short apikey=longenough1', "AKIA" + "B7" * 8 + " AKIAX", "f0" * 16 + "g" + "a1" * 15,
        "secret=12345678secret=12345678", "run zQ8f+3kLm9Xw2PbV7tRj5sNd end", "thisisaverylongwordwithoutanyblanks", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = find_secrets(docs).orderBy("doc_id").collect()
    for row in rows:
        assert [tuple(s) for s in row.secrets if s.kind != "entropy"] == plain_spans(row.text)
    assert [(s.start, s.end) for s in rows[4].secrets] == [(4, 28)] and not rows[5].secrets
    masked = [r.text for r in mask_secrets(find_secrets(docs)).orderBy("doc_id").collect()]
    assert masked[4] == "run [SECRET] end" and masked[5:] == texts[5:] and masked[0].startswith('é😀 Token: "abc" [SECRET]')
    assert mask_secrets(find_secrets(odd_docs)).exceptAll(odd_docs).isEmpty()
    assert find_secrets(no_docs).count() == 0


def test_secrets_beside_other_parts_of_a_run(spark):
    """Made-up keys joined to an access key or to a path with a harmless word."""
    key, access = "zQ8f+3kLm9Xw2PbV7tRj5sNdGh4Yc6Ua1EoKi0Tq", "AKIA" + "B7" * 8
    texts = [f"use {access}/{key} now", f"in samples/upload/{key} now", f"in {key}/example now", "in my-example9Xw2PbV7tRj5sNdGh4Yc now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    masked = [r.text for r in mask_secrets(find_secrets(docs)).orderBy("doc_id").collect()]
    assert masked == ["use [SECRET][SECRET] now", "in samples[SECRET] now", "in [SECRET]example now", texts[3]]


def test_entropy_of_the_best_window(spark):
    runs = ["abcdefghij" * 3, "a" * 25, "zQ8f+3kLm9Xw2PbV7tRj5sNd", "aaaaaaaaaaaaaaaaaaaabcdefgh"]
    entropy = lambda w: sum(-w.count(c) / 20 * math.log2(w.count(c) / 20) for c in set(w))
    got = spark.createDataFrame([(r,) for r in runs], "r string").select(highest_entropy(F.col("r"), 20).alias("h")).collect()
    for run, row in zip(runs, got):
        assert abs(row.h - max(entropy(run[i : i + 20]) for i in range(len(run) - 19))) < 1e-9


def test_shards_hold_equal_bytes(spark, odd_docs, no_docs):
    """A third of all rows are copies of one text."""
    rows = [(i, "the same text again" if i % 3 == 0 else prose(i, 20 + i % 40)) for i in range(3000)]
    placed = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert len(placed) == 3000 and (placed["size"] == placed["text"].str.encode("utf-8").str.len() + 1).all()
    sums = placed.groupby("shard")["size"].sum()
    assert len(sums) == 16 and sums.max() - sums.min() <= 2 * placed["size"].max()
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard")["slot"])
    odd = shard_by_bytes(odd_docs.drop("size"))
    assert odd.count() == odd_docs.count() and odd.groupBy("shard", "slot").count().where("count > 1").isEmpty()
    assert shard_by_bytes(no_docs.drop("size")).count() == 0


ARTICLE = "<h1>The river rose</h1><p>Water came over the banks at night, and people left.</p><p>Nobody was hurt. The school stays closed, the mayor said.</p>"
MENU = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>'


@pytest.mark.parametrize("page", (
    f'{MENU}<div id="inhalt">{ARTICLE}</div><footer>&copy; 2024 Gazette</footer>',
    f"{MENU}<div>{ARTICLE}</div>",
    f"<body>{MENU}{ARTICLE}</body>",
    f'<header><a href=/>Gazette</a></header><div class="row"><div class="col-8">{ARTICLE}</div><div class="col-4"><ul><li><a href=x>More</a></li></ul></div></div>',
    f'<table><tr><td><a href="/">Home</a> <a href="/n">News</a></td><td>{ARTICLE}</td></tr></table>',
    f"{MENU}<section>{ARTICLE}</section><div class=comments><p>Nice one, thanks for this.</p></div>",
))
def test_articles_in_regions_without_a_telling_name(page):
    """Pages written for this test, in layouts of their own."""
    text = fit_main_text(labelled_pages()).text(page)
    assert text == re.sub("<[^>]+>", "", ARTICLE.replace("</h1>", "\n").replace("</p><p>", "\n"))


def test_time_grows_with_the_page():
    """Made-up pages of tags that nothing closes."""
    model = fit_main_text(labelled_pages()[:20])
    for tag in ("<font>x ", "<div>x ", "<a ", "<p>x<b>"):
        started = time.process_time()
        model.text(tag * 30_000)
        assert time.process_time() - started < 20


def test_main_text_of_unseen_pages(spark):
    """Pages made up from regions; the tested page orders them otherwise."""
    box = lambda name, inside, label: f'<div class="{name}" data-content="{label}">{inside}</div>'
    part = lambda i, n: "".join(f"<p>{prose(i + k, 5 + 9 * k)}</p>" for k in range(n))
    pages = [
        box("menu", '<ul><li><a href="/">Home</a></li><li><a href="/a">News</a></li></ul>', "no") + box("story text", f"<h1>{prose(i, 4)}</h1>{part(i, 4)}", "yes") + box("comments", part(i + 9, 3), "no")
        for i in range(40)
    ]
    model = fit_main_text(pages)
    page = ('<title>T</title><div class="comments"><p>Nice one, thanks.</p></div><div class=menu><a href=x>Home</a></div><script>var t="</p>";</script>'
            '<div class="story"><h1>Fish &amp; chips</h1><p><b>First\n  line.<br><p>Second &#233; line, longer than the first.</div>')
    assert model.text(page) == "Fish & chips\nFirst line.\nSecond é line, longer than the first."
    head = "<html><head><title>T</title><meta charset=utf-8><noscript><img src=x></noscript>"
    for start in (f"{head}<body>", head, f"{head}</head><body>"):
        assert model.text(start + page.partition("</title>")[2]) == model.text(page)
    assert [n.text for n in page_tree(f"{head}\nplain text") if n.text] == ["plain text"]
    odd = [None, "", "<", "<p", "</div></div>", "<div>" * 3000, "&amp", "<!-- x", "<![CDATA[ x", "<script>x"]
    table = spark.createDataFrame([(h,) for h in odd], "html string").select(model.extract(F.col("html")).alias("t")).collect()
    assert table[0].t == "" and table[1].t == "" and all(r.t is not None for r in table)
