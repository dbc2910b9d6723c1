"""Labelled rows for fitting and for honest evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: a fifth of all ids, chosen by their checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def bounded_sample(labels: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of ``labels`` (all, if there are fewer), chosen by a hash of ``doc_id``."""
    n = labels.count()
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(n, 1))) < most)


def texts_of(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """``sample`` of labels with the ``text`` of each document.

    ``sample`` has one row per ``doc_id`` and is bounded, so it is sent to the
    texts: none of them is shuffled.
    """
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
