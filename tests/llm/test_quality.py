"""Quality rules, the additive quality model and toxicity on made-up texts."""

import numpy as np
from pyspark.sql import functions as F

from playmart.llm.quality_model import feature_table, fit_additive, fit_quality
from playmart.llm.quality_rules import apply_quality_rules, keep_good_texts
from playmart.llm.statistics import NAMES, describe
from playmart.llm.toxicity import fit_toxicity
from tests.llm.conftest import prose


def plain_counts(text):
    """Counts by their definition, position by position."""
    import re

    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in "".join(words)), repeated, len(inside)


def test_counts_match_definitions(odd_docs):
    texts = [r.text for r in odd_docs.select("text").collect() if len(r.text or "") < 5000]
    for text in texts + ["a b c d e f a b c d e", "x y z w v " * 4, "# a\n# a\n \n \n|"]:
        assert describe(None if text is None else text.encode())[:5] == plain_counts(text)
    assert len(describe(None)) == len(NAMES)


def test_outliers_go_and_ordinary_texts_stay(spark):
    """A hot source with a tenth of symbol-laden texts, and a source too small to judge alone."""
    rows = [(i, prose(i, 40 + i % 90), "en", "hot" if i % 5 else f"s{i}") for i in range(600)]
    rows += [(1000 + i, prose(i, 80).replace(" ", "### ") + "$", "en", "hot") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    verdicts = apply_quality_rules(docs)
    kept = {r.doc_id for r in keep_good_texts(docs, verdicts).collect()}
    assert not [i for i in kept if i >= 1000]
    assert len(kept) >= 595


def test_a_third_of_a_source_is_junk(spark):
    """Made-up texts full of symbols, as many as half of the ordinary ones around them."""
    rows = [(i, prose(i, 40 + i % 90), "en", "one") for i in range(600)]
    rows += [(1000 + i, prose(i, 80).replace(" ", "### ") + "$", "en", "one") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in apply_quality_rules(docs).where("kept").collect()}
    assert len([i for i in kept if i < 1000]) >= 595 and not [i for i in kept if i >= 1000]


def test_rules_take_odd_rows(odd_docs, no_docs):
    verdicts = apply_quality_rules(odd_docs)
    assert verdicts.count() == odd_docs.count()
    assert verdicts.where("kept and (base_failed or kept is null)").isEmpty()
    assert keep_good_texts(odd_docs, verdicts).columns == odd_docs.columns
    assert apply_quality_rules(no_docs).count() == 0


def test_toxicity_from_confirmed_and_unlabelled(spark, odd_docs, no_docs):
    """Made-up insults mark toxic texts; half of the toxic ones carry no label."""
    text = lambda i: prose(i, 60) + (" you grubwort" if i % 5 == 0 else "")
    rows = [(i, text(i), (1 if i % 2 else None) if i % 5 == 0 else (0 if i % 3 else None)) for i in range(800)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(texts, texts, prior=0.11)
    new = spark.createDataFrame([(i, text(i)) for i in range(5000, 5300)], "i long, text string")
    scores = {r.i: r.s for r in new.select("i", model.score(F.col("text")).alias("s")).collect()}
    assert np.mean([(s >= 0.5) == (i % 5 == 0) for i, s in scores.items()]) > 0.97
    odd = odd_docs.select(model.score(F.col("text")).alias("s"))
    assert odd.where("s between 0 and 1").count() == odd_docs.count()
    unlabelled = fit_toxicity(no_docs, no_docs.select("doc_id", F.lit(None).cast("int").alias("toxic")))
    assert odd_docs.select(unlabelled.score(F.col("text")).alias("s")).where("s < 0.5").count() == odd_docs.count()


def test_additive_model_learns_a_pair_and_scores_odd_texts(spark, odd_docs, no_docs):
    draw = np.random.default_rng(1)
    table = draw.random((4000, 10))
    either = ((table[:, 0] > 0.5) ^ (table[:, 1] > 0.5)).astype(float)  # neither feature tells alone
    model = fit_additive(table[:3000], either[:3000], rounds=20, pair_rounds=60)
    assert ((model.predict(table[3000:]) > 0.5) == either[3000:]).mean() > 0.9
    rows = [(i, prose(i, 50) if i % 3 else prose(i, 50).upper(), int(i % 3 > 0)) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    fitted = fit_quality(texts, texts)
    assert (fitted.predict(feature_table([prose(900, 50).encode()])) > 0.9).all()
    assert (fitted.predict(feature_table([prose(901, 50).upper().encode()])) < 0.1).all()
    assert odd_docs.select(fitted.score(F.col("text")).alias("s")).where("s between 0 and 1").count() == odd_docs.count()
    assert 0 < fit_quality(no_docs, no_docs.select("doc_id", F.lit(1).alias("quality"))).predict(feature_table([None]))[0] < 1
