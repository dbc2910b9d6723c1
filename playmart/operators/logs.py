"""Client log ingestion: validate lines, route records by type, flatten plays.

A line is accepted when it splits into exactly six fields.  Accepted lines
whose type contains the play marker carry a JSON play payload; a payload that
is not a JSON object is rejected.  Every line is either accepted or rejected
with a reason, so no line is silently lost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.logline import (
    FIELD_COUNT,
    PLAY_TYPE,
    is_json_object,
    join_fields,
    parse_play_payload,
    split_log_line,
)
from playmart.schemas import PLAY_FIELDS

REASON_FIELD_COUNT = "field_count"
REASON_BAD_PAYLOAD = "bad_payload"


def _once(expr: Column, name: str) -> Column:
    """Evaluate ``expr`` once per row as the output of a one-element generator.

    Catalyst inlines a projected expression into every filter pushed through
    the projection, so a costly split or JSON parse referenced by several
    filters would run several times per line.  A generator's output is never
    inlined: filters on it stay above it and see the computed value, while
    filters on other columns (the day, the record type) still reach the scan.
    """
    return F.explode(F.array(expr)).alias(name)


def split_lines(lines: DataFrame) -> DataFrame:
    """``data_dt, value, fields, n_fields`` for every line."""
    return lines.select(
        "data_dt", "value", _once(split_log_line(F.col("value")), "fields")
    ).withColumn("n_fields", F.size("fields").cast("int"))


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Lines with exactly six fields, unchanged."""
    return split_lines(lines).where(F.col("n_fields") == FIELD_COUNT).select("data_dt", "value")


def type_and_payload(lines: DataFrame) -> DataFrame:
    """Accepted lines reduced to ``data_dt, log_type, payload`` (fields 2 and 3)."""
    return (
        split_lines(lines)
        .where(F.col("n_fields") == FIELD_COUNT)
        .select("data_dt", F.get("fields", 2).alias("log_type"), F.get("fields", 3).alias("payload"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its type, payload, parsed play struct and reject reason.

    Columns: ``data_dt, value, n_fields, log_type, payload, play, reason``;
    ``play`` is set only for play-like types, ``reason`` only for rejects.
    Each line is split once and each play-like payload parsed once.
    """
    accepted = F.col("n_fields") == FIELD_COUNT
    typed = split_lines(lines).select(
        "data_dt",
        "value",
        "n_fields",
        F.when(accepted, F.get("fields", 2)).alias("log_type"),
        F.when(accepted, F.get("fields", 3)).alias("payload"),
    )
    play_like = F.col("log_type").contains(PLAY_TYPE)
    parsed = typed.select(
        "*", _once(F.when(play_like, parse_play_payload(F.col("payload"))), "play")
    )
    reason = (
        F.when(F.col("n_fields") != FIELD_COUNT, F.lit(REASON_FIELD_COUNT))
        .when(play_like & ~is_json_object(F.col("play")), F.lit(REASON_BAD_PAYLOAD))
    )
    return parsed.withColumn("reason", reason)


def _play_columns() -> list[Column]:
    return [F.col("play")[c].alias(c) for c in PLAY_FIELDS]


def play_events(classified: DataFrame) -> DataFrame:
    """Play-like records (the play type and its acknowledgement) as ten text fields."""
    return classified.where(
        F.col("log_type").contains(PLAY_TYPE) & F.col("reason").isNull()
    ).select("data_dt", "log_type", *_play_columns())


def plays(classified: DataFrame) -> DataFrame:
    """Rows of the plays table: lines of exactly the play type with a JSON-object payload."""
    return classified.where(
        (F.col("log_type") == PLAY_TYPE) & F.col("reason").isNull()
    ).select(*_play_columns(), "data_dt")


def rejects(classified: DataFrame) -> DataFrame:
    """Rejected lines with the reason and their field count (the quarantine)."""
    return classified.where(F.col("reason").isNotNull()).select(
        "data_dt", "value", "reason", "n_fields"
    )


def log_records(classified: DataFrame) -> DataFrame:
    """Accepted records by type; play-like payloads flattened to tab-separated fields."""
    record = F.when(
        F.col("log_type").contains(PLAY_TYPE),
        join_fields(*[F.col("play")[c] for c in PLAY_FIELDS]),
    ).otherwise(F.col("payload"))
    return classified.where(
        (F.col("n_fields") == FIELD_COUNT) & F.col("reason").isNull()
    ).select("data_dt", "log_type", record.alias("record"))


def count_log_types(lines: DataFrame, day: str) -> DataFrame:
    """One row: the number of distinct record types among day ``day``'s accepted lines."""
    accepted = type_and_payload(lines.where(F.col("data_dt") == day))
    return accepted.agg(F.count_distinct("log_type").alias("n_types")).select(
        F.lit(day).alias("data_dt"), F.col("n_types").cast("bigint")
    )


def log_type_daily_counts(lines: DataFrame) -> DataFrame:
    """Lines and distinct line texts per day and type; other field counts under a null type.

    Pre-aggregates to one row per distinct line text first, so a type that
    dominates a day is reduced map-side before the final, small shuffle.
    """
    split = split_lines(lines)
    keyed = split.select(
        "data_dt",
        F.when(F.col("n_fields") == FIELD_COUNT, F.get("fields", 2)).alias("log_type"),
        "value",
    )
    per_text = keyed.groupBy("data_dt", "log_type", "value").agg(F.count("*").alias("n"))
    return per_text.groupBy("data_dt", "log_type").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.count("*").cast("bigint").alias("n_distinct_lines"),
    )


def repeated_log_lines(lines: DataFrame) -> DataFrame:
    """Line texts that occur in more than one row, with their days."""
    per_day = lines.groupBy("value", "data_dt").agg(F.count("*").alias("n"))
    return (
        per_day.groupBy("value")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count("*").cast("bigint").alias("n_days"),
            F.min("data_dt").alias("first_dt"),
            F.max("data_dt").alias("last_dt"),
        )
        .where(F.col("n_rows") > 1)
    )


def staged_play_lines(play_rows: DataFrame) -> DataFrame:
    """Plays as tab-joined text lines (null written as ``null``), the staging format."""
    return play_rows.select(
        "data_dt", join_fields(*[F.col(c) for c in PLAY_FIELDS]).alias("line")
    )


def plays_from_staged_lines(staged: DataFrame, day: str) -> DataFrame:
    """Typed play rows from staged text: split on every tab, first ten pieces kept."""
    parts = F.split(F.col("value"), "\t", -1)
    return staged.select(
        *[F.get(parts, i).alias(c) for i, c in enumerate(PLAY_FIELDS)],
        F.lit(day).alias("data_dt"),
    )
