"""Corpus jobs over the tables of a folder: ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import decontamination, near_duplicates, packing, quality_rules, secrets, sharding, token_blocks
from playmart.llm.embedding_duplicates import near_duplicate_embeddings
from playmart.llm.labelled import held_out
from playmart.llm.main_text import fit_main_text
from playmart.llm.page_layouts import labelled_pages
from playmart.llm.quality_model import fit_quality
from playmart.sources.storage import shared_folder
from playmart.llm.toxicity import fit_toxicity

TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of ``pages``, by a model fitted on common layouts."""
    model = fit_main_text(labelled_pages())
    text = table(spark, folder, "pages").select("page_id", "url", model.extract(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.char_length("text").cast("long"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as bit-packed token blocks and describe each as the files give it back."""
    target = shared_folder(spark)
    token_blocks.write_token_blocks(table(spark, folder, "documents"), target, tokenizer_path())
    read = token_blocks.read_token_documents(spark, target)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Plain limits and the robust outlier test for every document."""
    verdicts = quality_rules.apply_quality_rules(table(spark, folder, "documents"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select("doc_id", *(f"counts.{n}" for n in names), "base_failed", "kept", "distance")


def _labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """``label`` of each document in the fitting folds, null where it has none."""
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.max(label).alias(label))
    documents = table(spark, folder, "documents").select("doc_id").distinct()
    return documents.where(~held_out(F.col("doc_id"))).join(labels, "doc_id", "left")


def _scored(spark: SparkSession, folder: str, score: Column, least: float) -> DataFrame:
    scored = table(spark, folder, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from confirmed toxic and unlabelled texts."""
    model = fit_toxicity(table(spark, folder, "documents"), _labels(spark, folder, "toxic"))
    return _scored(spark, folder, model.score(F.col("text")), 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by the additive model."""
    model = fit_quality(table(spark, folder, "documents"), _labels(spark, folder, "quality"))
    return _scored(spark, folder, model.score(F.col("text")), 0.3)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of up to 1024 tokens, one row per piece."""
    pieces = packing.pack_by_binary_length(table(spark, folder, "documents"), tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item it holds."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_hash")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    groups = near_duplicates.near_duplicate_components(table(spark, folder, "documents"), words_per_shingle=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of near duplicates of every vector of ``embeddings``, within its label."""
    return near_duplicate_embeddings(table(spark, folder, "embeddings"))


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document in 16 shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(table(spark, folder, "documents").select("doc_id", "text"), shards=16)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of known shapes, their digest, and all spans."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind, *_ in secrets.SHAPES),
        F.sha2(secrets.span_list(known), 256).alias("base_sha256"), secrets.span_list(F.col("secrets")).alias("spans"),
    )
