"""Counts that describe a text: words, symbols, repeated lines and passages."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that prose rarely holds.
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
STOPS = b".,;:!?"
#: Words of the window in which repeated passages are sought.
WINDOW = 5

NAMES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_stops",
)


def repeated_words(line: bytes, words: list[bytes]) -> int:
    """Words inside windows that occur more than once, the first occurrence included."""
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-WINDOW].tolist()]
    windows = [line[a:z] for a, z in zip(starts, (ends[WINDOW - 1 :] - 1).tolist())]
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    again = np.array([times[w] > 1 for w in windows])
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(again), 1)
    np.add.at(covered, np.flatnonzero(again) + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def describe(text: bytes | None) -> tuple[int, ...]:
    """The counts of ``NAMES`` for a UTF-8 text; all 0 for null, empty and blank texts.

    Words are what ASCII white space separates.  A repeated line is one with a
    word that equals an earlier line of the text.
    """
    text = text or b""
    words = text.split()
    if not words:
        return (0,) * len(NAMES)
    line = b" ".join(words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    of = lambda which: len(line) - len(line.translate(None, which))
    return (
        len(words),
        len(line.decode("utf-8", "replace")) - len(words) + 1,
        of(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(line, words) if len(words) > WINDOW else 0,
        len(lines),
        len(set(words)),
        of(UPPER),
        of(DIGITS),
        of(STOPS),
    )


def text_statistics(text: Column) -> Column:
    """Struct column of the counts in ``NAMES``."""

    @F.arrow_udf(", ".join(f"{name} long" for name in NAMES))
    def counts(texts: pa.Array) -> pa.Array:
        table = np.array([describe(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(NAMES))
        return pa.StructArray.from_arrays([pa.array(column) for column in table.T], list(NAMES))

    return counts(text.cast("binary"))
