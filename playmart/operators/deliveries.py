"""Song catalog deliveries: typing their text, listing what doesn't fit, and comparing two of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.schemas import SONG_INT_CODES

#: Columns of a delivery that hold whole numbers.
NUMBER_COLUMNS = ("source", "dur", "sing_type", *SONG_INT_CODES, "state")
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"


def whole_number(text: Column) -> Column:
    """The 32-bit number that ``text`` spells with an optional sign and digits; null for any other text."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int"))


def typed_catalog(delivery: DataFrame) -> DataFrame:
    """The delivery with its number columns as numbers; every row stays, and bad values become null."""
    return delivery.select(*(whole_number(F.col(c)).alias(c) if c in NUMBER_COLUMNS else F.col(c) for c in delivery.columns))


def catalog_errors(delivery: DataFrame) -> DataFrame:
    """``nbr, column_name, value, reason`` of every text in a number column that gives no number."""
    entries = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in NUMBER_COLUMNS))
    bad = F.filter(entries, lambda e: e["value"].isNotNull() & whole_number(e["value"]).isNull())
    reason = F.when(F.col("value").rlike(WHOLE_NUMBER), "out_of_range").otherwise("not_a_number")
    return delivery.select("nbr", F.inline(bad)).select("*", reason.alias("reason"))


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Songs that differ between two typed catalogs: ``nbr, change, changed_columns``.

    A song's values in a column are compared as a set, null included, so
    repeated rows and their order change nothing.
    """
    names = sorted(c for c in old.columns if c != "nbr")
    side = lambda df, name: df.select("nbr", *names).distinct().withColumn("side", F.lit(name))
    values = lambda c, name: F.sort_array(F.collect_set(F.when(F.col("side") == name, F.struct(c))))
    songs = side(old, "old").unionByName(side(new, "new")).groupBy("nbr").agg(
        F.bool_or(F.col("side") == "old").alias("was"), F.bool_or(F.col("side") == "new").alias("stays"),
        F.array_compact(F.array(*(F.when(values(c, "old") != values(c, "new"), F.lit(c)) for c in names))).alias("differing"),
    )
    both = F.col("was") & F.col("stays")
    change = F.when(both, "changed").when(F.col("stays"), "added").otherwise("removed")
    listed = F.when(both, F.col("differing")).otherwise(F.array().cast("array<string>"))
    return songs.where(~both | (F.size("differing") > 0)).select("nbr", change.alias("change"), listed.alias("changed_columns"))
