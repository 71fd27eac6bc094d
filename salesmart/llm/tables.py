"""Small helpers shared by the corpus operators: intermediate tables and samples."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import scratch_path

# Most characters that all texts of a training sample have together.
TRAINING_CHARS = 32_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    Later steps then read it from there, whatever executor is lost, and its
    plan is not computed again.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(rows: DataFrame, order: list[Column], value: str, name: str, purpose: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that come before in ``order``.

    Rows are dealt into ranges of the order and stored; totals are then taken over
    the ranges and inside each, so no task sees more than one range.  Only rows that
    are equal in ``order`` may swap places.
    """
    ranges = stored(rows.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), purpose)
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    before = (ranges.groupBy("__range").agg(F.sum(value).alias("__sum"))
                    .select("__range", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before")))
    inside = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
                  .join(before, "__range").withColumn(name, F.col(name) + F.col("__before"))
                  .drop("__range", "__before"))


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document id; null for a null id."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column,
                    limit: int, chars: int = TRAINING_CHARS, seed: int = 7) -> pa.Table:
    """At most ``limit`` labelled texts, spread evenly over the ids.

    ``learn`` says which label rows may be learned from.  Labels without an id
    or a value are skipped; a document labelled twice takes the larger label.
    Texts may have any length; if those chosen have more than ``chars``
    characters together, the longest are left out until the rest fits.
    Returns ``text`` and ``label`` in a repeatable order.
    """
    place = F.xxhash64("doc_id", F.lit(seed))
    chosen = (labels.where(learn & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
                    .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
                    .orderBy(place, "doc_id").limit(limit))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # the chosen ids number at most ``limit``, here and below
    so_far = F.sum("size").over(Window.orderBy("size", place, "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    fitting = (texts.select("doc_id", F.length("text").alias("size")).join(F.broadcast(chosen), "doc_id")
                    .groupBy("doc_id", "label").agg(F.sum("size").alias("size"))
                    .withColumn("so_far", so_far).where(F.col("so_far") <= chars).select("doc_id", "label"))
    return (texts.join(F.broadcast(fitting), "doc_id")
                 .orderBy(place, "doc_id", F.xxhash64("text"))
                 .limit(limit).select("text", "label").toArrow())
