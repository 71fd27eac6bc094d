"""Top-k, overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: Sequence[Column], ties: Sequence[Column],
          k: int) -> DataFrame:
    """The first k rows by ``measure``, ties broken by ``ties``.

    ``orderBy(...).limit(k)`` is planned as TakeOrderedAndProject: each
    partition keeps its own k best rows and one task merges them, so nothing
    is fully sorted and at most k rows per partition move.
    """
    return df.orderBy(*measure, *ties).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], measure: Sequence[Column],
                    ties: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group, numbered 1..k with no shared ranks.

    The ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so a group with many rows sends at most k rows per
    map partition.
    """
    w = Window.partitionBy(*group).orderBy(*measure, *ties)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))
