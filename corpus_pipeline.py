"""Raw documents to training sequences, one stored stage after another.

    quality rules -> near duplicates -> benchmark leaks -> secrets -> packing

Each stage gets what its predecessor kept, as stored Parquet, and returns the columns of
``documents``; the last returns packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import decontamination, near_duplicates, packing, quality_rules, secrets
from playmart.llm.jobs import table, tokenizer_path
from playmart.sources.storage import stored


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that break the quality rules."""
    return quality_rules.keep_good_texts(docs, quality_rules.apply_quality_rules(docs))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_components(docs, words_per_shingle=4, max_bits=4)
    return near_duplicates.keep_one_of_each(docs, groups)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, table(spark, folder, "benchmark"))
    return decontamination.without_leaks(docs, stored(leaks))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    masked = secrets.mask_secrets(secrets.find_secrets(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_by_binary_length(docs, tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_texts),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secret scans", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``, each stored and read again."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
