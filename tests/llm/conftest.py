"""Rows made up for these tests: odd texts, copies, and columns whose names clash with those used inside."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key int, size string, counts string"


def prose(seed: int, words: int) -> str:
    """Invented words in sentences; the same seed gives the same text."""
    draw = random.Random(seed)
    made = ["".join(draw.choice(("ra", "to", "li", "ne", "su", "mo", "ke", "vi")) for _ in range(draw.randint(1, 4))) for _ in range(words)]
    return " ".join(w.capitalize() if i % 11 == 0 else w + "." * (i % 11 == 10) for i, w in enumerate(made))


ODD_TEXTS = (
    None, "", "   \n\t ", "word", "  two  words ", "É è 😀 ñ", "line one here\nline one here\n\nline one here", "a\x00b  c d  e",
    "tab\tand\r\nreturn \x0b x", "don't <|endoftext|> stop's  ", "x" * 3000, "same same same same same same same same",
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, a very long one, copies, a repeated row, a shared id and null ids."""
    texts = [*ODD_TEXTS, prose(1, 20_000), *(prose(k, 60) for k in range(2, 20)), prose(2, 60), prose(2, 60)]
    rows = [(i, t, ("en", None)[i % 2], f"s{i % 3}", 1, i, "x", None) for i, t in enumerate(texts)]
    rows += [rows[15], (15, "another text under an id in use", "en", "s0", 1, 1, "x", None), (None, "no id here", None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
