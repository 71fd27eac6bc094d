"""Frequent items in one pass, with a bounded summary per partition.

A Misra-Gries summary with ``k`` counters undercounts every item by at most
``n / (k + 1)`` for a stream of ``n`` rows, and summaries of disjoint parts
add up: summing the partition summaries item by item undercounts by at most
``N / (k + 1)`` overall.  Each task therefore ships at most ``k`` rows, no
matter how many rows or distinct values its partition holds, and a single
scan of the data suffices.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import scratch_path


def misra_gries_summarizer(k: int, column: str):
    """A ``mapInPandas`` function that reduces a partition to at most k counts.

    Defined as a closure so that it ships to the Python workers by value.
    """
    def shrink(counts: pd.Series) -> pd.Series:
        # Misra-Gries reduction: subtract the (k+1)-th largest count and keep
        # what stays positive.
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        counts = counts - cut
        return counts[counts > 0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            vc = batch[column].value_counts(dropna=False)
            counts = counts.add(vc, fill_value=0).astype("int64")
            if len(counts) > 4 * k:
                counts = shrink(counts)
        counts = shrink(counts)
        yield pd.DataFrame({"item": counts.index.astype(object), "count": counts.values,
                            "total": False})
        # The partition's row count travels with its summary, so the grand
        # total needs no second scan.
        yield pd.DataFrame({"item": [None], "count": [rows], "total": [True]})

    return run


def heavy_hitters(df: DataFrame, item: Column, share: float, error: float) -> DataFrame:
    """Items that make up at least ``share`` of the rows, with estimated counts.

    Every item whose true count is at least ``share * N`` is returned, no
    item below ``(share - error) * N`` is, and each estimate is at most
    ``error * N`` below the true count.  The rows are read once, when this is
    called; their summary is kept in the shared scratch folder.
    """
    k = int(1.0 / error) + 1
    items = df.select(item.cast("string").alias("item"))
    summaries = items.mapInPandas(misra_gries_summarizer(k, "item"),
                                  "item string, count long, total boolean")
    path = scratch_path(df.sparkSession, "heavy-hitters")
    summaries.groupBy("item", "total").agg(F.sum("count").alias("est")).write.parquet(path)
    merged = df.sparkSession.read.schema("item string, total boolean, est long").parquet(path)
    n = merged.where("total").agg(F.sum("est")).scalar()
    return (merged.where(~F.col("total") & (F.col("est") >= F.lit(share - error) * n))
                  .select("item", F.col("est").cast("double").alias("est")))
