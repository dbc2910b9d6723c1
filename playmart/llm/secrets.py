"""Secrets in texts, found and masked with DataFrame functions alone.

Known shapes (assigned passwords and tokens, access keys, long hexadecimal
strings) are found by pattern.  Other secrets show by being random: in runs of
one character class a window slides along, its Shannon entropy kept up to date from the
count of the character that enters and of the one that leaves.  Known shapes and placeholders
are cut out of a run first; what is left is reported if it has
a window above its class's limit, unless an allowed pattern covers it.
Positions count characters from 0; an end is exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts, and its least length.
SHAPES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"(AKIA[A-Z0-9]{12,})", 1, 16),
    ("hex", r"([0-9a-f]{32,})", 1, 32),
)


@dataclass(frozen=True)
class CharacterClass:
    """Characters of a run, the width of its window and the bits per character from which it is random."""

    characters: str
    window: int
    least_bits: float


#: Twenty random hexadecimal digits have about 3.4 bits each, random letters and digits 4.1; words have fewer.
CLASSES = (CharacterClass("0-9A-Fa-f", 20, 3.1), CharacterClass("A-Za-z0-9+/_=-", 20, 3.8))
#: Runs that match one of these in full are no secrets: words and paths, numbers, UUIDs.
ALLOWED = (
    r"[A-Za-z_/=-]+",
    r"[0-9+/_=-]+",
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
)
#: A piece between separators that names itself a placeholder; the rest of its run may still be a secret.
PLACEHOLDER = r"(?<![0-9A-Za-z+])[0-9A-Za-z+]*(?i:example|sample|dummy|placeholder|xxxx|1234567)[0-9A-Za-z+]*"
SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"
#: Items of a growing list that are copied when one is added.
CHUNK = 128
MASK = "[SECRET]"


def grown(kind: str) -> Column:
    """An empty list of type ``kind`` to which a fold adds items: full chunks and one that still grows.

    Adding to a plain array copies all of it, which takes quadratic time in texts with very many spans.
    """
    return F.struct(F.array().cast(f"array<{kind}>").alias("full"), F.array().cast(kind).alias("open"))


def added(items: Column, new: Column) -> Column:
    done = F.size(items["open"]) >= CHUNK
    return F.struct(
        F.when(done, F.concat(items["full"], F.array(items["open"]))).otherwise(items["full"]).alias("full"),
        F.when(done, new).otherwise(F.concat(items["open"], new)).alias("open"),
    )


def all_of(items: Column) -> Column:
    return F.flatten(F.concat(items["full"], F.array(items["open"])))


def spans(text: Column, pattern: str, group: int, least: int, rank: int, kind: str) -> Column:
    """Spans of the leftmost non-overlapping matches whose ``group`` has ``least`` characters or more."""
    rows = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
    )
    length = lambda value: F.coalesce(F.char_length(value), F.lit(0))

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + length(row["before"])
        end = start + length(row["whole"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        kept = F.when(length(row["part"]) >= least, F.array(span)).otherwise(F.array().cast(SPAN))
        return F.struct(end.alias("at"), added(state["found"], kept).alias("found"))

    first = F.struct(F.lit(0).alias("at"), grown(SPAN).alias("found"))
    return F.aggregate(rows, first, step, lambda state: all_of(state["found"]))


def when_found(text: Column, pattern: str, found: Column) -> Column:
    """``found`` for texts that hold the pattern; others skip the costlier search for positions."""
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def highest_entropy(run: Column, width: int) -> Column:
    """Highest Shannon entropy, in bits per character, of any window of ``width`` characters."""
    # what one more of a character adds to the sum of c * log2(c), by how many the window holds
    term = lambda c: c * log2(c) if c else 0.0
    added = F.array(*(F.lit(term(c + 1) - term(c)) for c in range(width)))
    letters = F.split(run, "")

    def step(state: Column, i: Column) -> Column:
        # all but the entering character i and, once the window is full, the leaving one i - width
        shared = F.slice(state["letters"], F.greatest(i - width + 1, F.lit(1)), F.least(i - 1, F.lit(width - 1)))
        change = lambda letter: F.get(added, F.size(F.filter(shared, lambda x: x == letter)))
        leaving = F.when(i > width, change(F.get(state["letters"], i - width - 1))).otherwise(F.lit(0.0))
        total = state["total"] + change(F.get(state["letters"], i - 1)) - leaving
        best = F.when(i >= width, F.greatest(state["best"], F.log2(F.lit(float(width))) - total / width)).otherwise(state["best"])
        return F.struct(state["letters"].alias("letters"), total.alias("total"), best.alias("best"))

    start = F.struct(letters.alias("letters"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.char_length(run)), start, step, lambda state: state["best"])


def parts_outside(runs: Column, taken: Column) -> Column:
    """What the spans ``taken`` leave of the disjoint spans ``runs``; both are walked through once, together."""
    event = lambda is_run: lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(is_run).alias("run"), s["rank"].alias("rank"), s["kind"].alias("kind"))
    events = F.array_sort(F.concat(F.transform(runs, event(True)), F.transform(taken, event(False))))

    def rest(state: Column, end: Column) -> Column:
        """The open run's part up to ``end``, if there is one."""
        part = F.struct(state["at"].alias("start"), state["rank"].alias("rank"), state["kind"].alias("kind"), end.alias("end"))
        return added(state["parts"], F.when(state["at"] < end, F.array(part)).otherwise(F.array().cast(SPAN)))

    def step(state: Column, e: Column) -> Column:
        taken_to = F.when(e["run"], state["taken_to"]).otherwise(F.greatest(state["taken_to"], e["end"]))
        return F.struct(
            F.greatest(F.when(e["run"], e["start"]).otherwise(state["at"]), taken_to).alias("at"),
            F.when(e["run"], e["end"]).otherwise(state["end"]).alias("end"),
            taken_to.alias("taken_to"),
            F.when(e["run"], e["rank"]).otherwise(state["rank"]).alias("rank"),
            F.when(e["run"], e["kind"]).otherwise(state["kind"]).alias("kind"),
            rest(state, F.when(e["run"], state["end"]).otherwise(F.least(e["start"], state["end"]))).alias("parts"),
        )

    zero = lambda name: F.lit(0).alias(name)
    first = F.struct(zero("at"), zero("end"), zero("taken_to"), zero("rank"), F.lit("").alias("kind"), grown(SPAN).alias("parts"))
    return F.aggregate(events, first, step, lambda state: all_of(rest(state, state["end"])))


def random_runs(text: Column, kind: CharacterClass, rank: int, allowed: tuple[str, ...], taken: Column) -> Column:
    """Spans of runs of one character class, or of their parts outside the spans ``taken`` and
    placeholders, that hold a random window and match no allowed pattern."""
    run_pattern = f"([{kind.characters}]{{{kind.window},}})"

    def random(span: Column) -> Column:
        run = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        fine = F.lit(False)
        for pattern in allowed:
            fine = fine | run.rlike(f"^(?:{pattern})$")
        return ~fine & (highest_entropy(run, kind.window) >= kind.least_bits)

    harmless = when_found(text, PLACEHOLDER, spans(text, f"({PLACEHOLDER})", 1, 1, rank, "entropy"))
    parts = parts_outside(spans(text, run_pattern, 1, kind.window, rank, "entropy"), F.concat(taken, harmless))
    long = F.filter(parts, lambda part: part["end"] - part["start"] >= kind.window)
    return when_found(text, run_pattern, F.filter(long, random))


def find_secrets(docs: DataFrame, classes: tuple[CharacterClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with a column ``secrets``: spans by start, then kind, of what its ``text`` holds.

    A null or empty text has none.  Of a random run, only what lies outside known shapes
    and runs of an earlier class is added.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.concat(*(
        when_found(text, pattern, spans(text, pattern, group, least, rank, kind))
        for rank, (kind, pattern, group, least) in enumerate(SHAPES)
    ))
    found = docs.withColumn("secrets", known)
    for kind in classes:
        found = found.withColumn("secrets", F.concat("secrets", random_runs(text, kind, len(SHAPES), allowed, F.col("secrets"))))
    return found.withColumn("secrets", F.array_sort("secrets"))


def mask_secrets(found: DataFrame) -> DataFrame:
    """Rows of ``find_secrets`` with every span of their text replaced; the rest of the text stays as it is."""

    def step(state: Column, span: Column) -> Column:
        before = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        new = F.when(span["start"] < state["at"], F.array().cast("array<string>")).otherwise(F.array(before, F.lit(MASK)))
        return F.struct(added(state["pieces"], new).alias("pieces"), F.greatest(state["at"], span["end"]).alias("at"))

    start = F.struct(grown("array<string>").alias("pieces"), F.lit(0).alias("at"))
    after = lambda s: F.substring("text", s["at"] + 1, F.char_length("text"))
    whole = F.aggregate("secrets", start, step, lambda s: F.array_join(F.concat(all_of(s["pieces"]), F.array(after(s))), ""))
    return found.withColumn("text", F.when(F.size("secrets") > 0, whole).otherwise(F.col("text"))).drop("secrets")


def span_list(spans_: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans_, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
