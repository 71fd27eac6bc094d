"""What each delivery of files changed: restated months and changed orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import exact_sum
from salesmart.operators.history import latest_per_key
from salesmart.plans.layers import UNKNOWN_ORDER_ID, orders_current

ORDER_VALUES = ["Status", "Date", "Qty", "Amount"]


def monthly_revenue_as_reported(silver_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Lines and revenue per order month as known after every delivery.

    A version of a line counts from its delivery until the next one that holds
    the line.  So each version adds to its month at one stamp and is taken away at
    another, and running totals of these changes give every past state in one pass,
    however many deliveries there were.  Lines without an index stay for good.
    Files with the same arrival are one delivery; each delivery lists all months
    that have lines at the time.
    """
    columns = ["ingestion_timestamp", "Year", "Month", "Amount"]
    keyed = silver_rows.where(F.col("index").isNotNull()).repartition("index")
    versions = latest_per_key(keyed, ["index", "ingestion_timestamp"], [F.col("file_id").desc()])
    until = F.lead("ingestion_timestamp").over(Window.partitionBy("index").orderBy("ingestion_timestamp"))
    spans = versions.select(*columns, until.alias("until")).unionByName(
        silver_rows.where(F.col("index").isNull()).select(*columns, F.lit(None).cast("timestamp").alias("until")))
    change = lambda at, sign: F.struct(at.alias("as_of"), F.lit(sign).alias("lines"),
                                       (F.col("Amount") * sign).alias("amount"))
    changes = (spans.select("Year", "Month", F.explode(F.array(
                        change(F.col("ingestion_timestamp"), 1), change(F.col("until"), -1))).alias("c"))
                    .select("Year", "Month", "c.*").where(F.col("as_of").isNotNull())
                    .groupBy("Year", "Month", "as_of")
                    .agg(F.sum("lines").alias("lines"), exact_sum(F.col("amount")).alias("amount")))
    # one stamp per delivered file
    deliveries = listing.agg(F.collect_set("arrived_at")).scalar()
    quiet = (silver_rows.select("Year", "Month").distinct()
                        .select("Year", "Month", F.explode(deliveries).alias("as_of"), F.lit(0).alias("lines"),
                                F.lit(0).cast("decimal(38,6)").alias("amount")))
    by_delivery = (changes.unionByName(quiet).groupBy("Year", "Month", "as_of")
                          .agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount")))
    so_far = Window.partitionBy("Year", "Month").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return (by_delivery.select("as_of", "Year", "Month", F.sum("lines").over(so_far).alias("lines"),
                               F.sum("amount").over(so_far).cast("double").alias("revenue"))
                       .where(F.col("lines") > 0))


def orders_changed_since(silver_rows: DataFrame, since: Column) -> DataFrame:
    """Orders that the deliveries from ``since`` on added or changed.

    ``change`` is ``new`` or ``changed``; the ``old_`` columns hold the values
    before.  An order delivered again with the same values has no row, nor have
    lines without an order id.
    """
    known = silver_rows.where(F.col("Order_ID") != UNKNOWN_ORDER_ID)
    late = F.col("ingestion_timestamp") >= since
    after = orders_current(known.where(late), "Order_ID", *ORDER_VALUES)
    touched = known.where(late).select("Order_ID").distinct()
    before = orders_current(known.where(~late).join(touched, "Order_ID", "left_semi"), "Order_ID", *ORDER_VALUES).select(
        "Order_ID", *[F.col(c).alias(f"old_{c}") for c in ORDER_VALUES], F.lit(True).alias("existed"))
    same = F.lit(True)
    for c in ORDER_VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return (after.join(before, "Order_ID", "left").where(F.col("existed").isNull() | ~same)
                 .select("Order_ID", F.when(F.col("existed"), "changed").otherwise("new").alias("change"),
                         *ORDER_VALUES, *[f"old_{c}" for c in ORDER_VALUES]))
