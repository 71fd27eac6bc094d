"""Corpus jobs over the tables of a data folder.

Each function takes the session and the folder that holds ``documents``,
``labels`` and ``benchmark`` as Parquet, and returns one row per document unless
it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (decontamination, line_dedup, mixing, packing, quality_classifier, quality_rules,
                           simhash, substring_dedup, toxicity)
from salesmart.llm.tables import fold


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of the training."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = quality_classifier.with_quality(docs, quality_classifier.train(docs, labels, ~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    return quality_rules.apply_rules(docs, quality_rules.train(docs, labels))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    planned = mixing.plan_mix(_table(spark, sf_dir, "documents"))
    return planned.select("doc_id", "size", "source_size", "target",
                          (F.col("size") * F.col("uses")).alias("taken"), "source")


def boilerplate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return line_dedup.remove_widespread_lines(_table(spark, sf_dir, "documents")) \
                     .select("doc_id", "n_lines", "n_removed", "text")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A row for each benchmark item found in a document."""
    found = decontamination.find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "item_id", "distance", "first_char")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document and its offending sentences; a third of the labels is held out."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, labels, ~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "offending")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, sf_dir, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document outside passages of 13 words that an earlier one has."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, sf_dir, "documents"), min_words=13)
    removed = F.aggregate("factors", F.lit(0).cast("long"), lambda total, f: total + f["n_words"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"),
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences, a row for each piece."""
    return packing.pack(_table(spark, sf_dir, "documents"))
