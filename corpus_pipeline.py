"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents left by the stage before and the
folder of the input tables, and returns the documents it keeps.  ``run`` writes
every stage's result to the shared scratch folder, so a failed stage can be
repeated from there and no stage is computed twice.

A null text counts as an empty one: the classifier judges it by having no words, all
texts without words are near duplicates of each other, and the mix leaves out the
one that stays.  Repeated rows are near duplicates too, so one of them stays.  Columns
beyond those the stages need pass through unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, line_dedup, mixing, quality_classifier, simhash
from salesmart.llm.tables import stored

KEEP_FROM = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from all labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    texts = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = quality_classifier.train(texts, labels, F.lit(True))
    return quality_classifier.keep_good(docs, model, KEEP_FROM)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sources share; ``n_chars`` follows the text."""
    cleaned = line_dedup.remove_widespread_lines(docs, counts=("__lines", "__removed_lines"))
    length = F.when(F.col("__removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle=3, max_bits=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.remove_leaking(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed to their target weights, a row per use of a document."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
