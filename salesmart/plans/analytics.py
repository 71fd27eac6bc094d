"""Analytics over delivered lines: mixes, rankings, data-quality reports.

Every function takes DataFrames and returns a DataFrame.  Aggregations rely
on Spark's partial (map-side) aggregation, so a hot key such as the dominant
SKU or the placeholder order id is reduced on each map task before the
shuffle.  Windows only run over already-aggregated, small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import (
    REJECTED_STATUSES,
    exact_sum,
    money_sum,
    parse_report_date,
    status_category,
    try_number,
    utc_date,
)
from salesmart.operators.quality import SALES_RULES, failed_rule_names, rule_metrics, rule_passes
from salesmart.operators.topk import top_k_per_group
from salesmart.plans.layers import UNKNOWN_ORDER_ID, UNKNOWN_SKU
from salesmart.plans.star import DIMENSIONS, FACT_KEY_COLUMN, fact_keys
from salesmart.session import scratch_path


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


# ---------------------------------------------------------------- rankings

def top_skus_per_state(lines: DataFrame, k: int = 3) -> DataFrame:
    units = (lines.where(_c("ship-state").isNotNull())
                  .groupBy(_c("ship-state").alias("state"), "SKU")
                  .agg(F.sum("Qty").alias("units")))
    ranked = top_k_per_group(units, ["state"], [F.col("units").desc()],
                             [F.col("SKU").asc()], k)
    return ranked.select("state", F.col("rank").cast("int").alias("rank"), "SKU", "units")


def sku_daily_units(lines: DataFrame) -> DataFrame:
    return lines.groupBy("SKU", "Date").agg(
        F.sum("Qty").alias("units"), F.count(F.lit(1)).alias("lines"),
        money_sum(F.col("Amount")).alias("amount"))


def distinct_orders_per_day(lines: DataFrame) -> DataFrame:
    known = F.when(F.col("Order_ID") != UNKNOWN_ORDER_ID, F.col("Order_ID"))
    return lines.groupBy("Date").agg(F.count_distinct(known).alias("orders"),
                                     F.count(F.lit(1)).alias("lines"))


def approx_distinct_orders_per_day(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per day; mergeable, so it aggregates map-side."""
    known = F.when(F.col("Order_ID") != UNKNOWN_ORDER_ID, F.col("Order_ID"))
    return lines.groupBy("Date").agg(
        F.approx_count_distinct(known, rsd).cast("double").alias("est_orders"),
        F.count(F.lit(1)).alias("lines"))


def approx_distinct_skus_per_state(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (lines.where(_c("ship-state").isNotNull())
                 .groupBy(_c("ship-state").alias("state"))
                 .agg(F.approx_count_distinct("SKU", rsd).cast("double").alias("est_skus"),
                      F.count(F.lit(1)).alias("lines")))


def rejection_rate_by_category(lines: DataFrame) -> DataFrame:
    rejected = F.col("Status").isin(*REJECTED_STATUSES)
    return (lines.groupBy("Category")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.count_if(F.coalesce(rejected, F.lit(False))).alias("rejected_lines"))
                 .withColumn("rejection_rate", F.col("rejected_lines") / F.col("lines")))


def promotion_code_usage(lines: DataFrame) -> DataFrame:
    """Lines and amount per promotion code, from comma-separated lists."""
    codes = F.array_distinct(F.filter(
        F.transform(F.split(_c("promotion-ids"), ","), lambda x: F.trim(x)),
        lambda x: x != ""))
    exploded = lines.select(F.explode(codes).alias("promotion_code"), "Amount")
    return exploded.groupBy("promotion_code").agg(
        F.count(F.lit(1)).alias("lines"), money_sum(F.col("Amount")).alias("amount"))


def state_spelling_variants(raw_lines: DataFrame) -> DataFrame:
    """Spellings of a state that differ only in case or surrounding spaces."""
    s = raw_lines.where(F.col("ship_state").isNotNull()).select(
        F.lower(F.trim(F.col("ship_state"))).alias("normalized_state"),
        F.col("ship_state"))
    return (s.groupBy("normalized_state")
             .agg(F.array_sort(F.collect_set("ship_state")).alias("variants"),
                  F.count(F.lit(1)).alias("lines"))
             .where(F.size("variants") >= 2))


def size_mix_by_category(lines: DataFrame) -> DataFrame:
    units = lines.groupBy("Category", "Size").agg(F.sum("Qty").alias("units"))
    total = F.sum("units").over(Window.partitionBy("Category"))
    return units.withColumn("share", F.when(total != 0, F.col("units") / total))


def status_category_mix_by_month(lines: DataFrame) -> DataFrame:
    return lines.groupBy("Year", "Month", status_category(F.col("Status")).alias("StatusCategory")) \
                .agg(F.count(F.lit(1)).alias("lines"), money_sum(F.col("Amount")).alias("amount"))


def order_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("Order_ID").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Qty").alias("units"),
        money_sum(F.col("Amount")).alias("amount"), F.min("Date").alias("order_date"))


def pending_order_aging(orders: DataFrame, listing: DataFrame) -> DataFrame:
    """Current orders still pending, aged in days to the last delivery."""
    last_day = listing.agg(F.max("arrived_at")).scalar()
    pending = orders.where((status_category(F.col("Status")) == "Pending")
                           & (F.col("Order_ID") != UNKNOWN_ORDER_ID))
    return pending.select("Order_ID", "Status", "Date",
                          F.datediff(utc_date(last_day), F.col("Date")).alias("age_days"))


# ---------------------------------------------------------------- quantiles

def amount_percentiles_by_category(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of line amounts (Greenwald-Khanna sketch).

    The sketch is mergeable and bounded in size (about ``accuracy`` entries)
    no matter how many rows a category holds; rank error is at most
    ``n / accuracy``.
    """
    q = F.percentile_approx("Amount", [0.5, 0.9, 0.99], accuracy)
    return (lines.where(F.col("Category").isNotNull())
                 .groupBy("Category")
                 .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
                 .select("Category", "n", F.col("__q")[0].alias("p50"),
                         F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")))


def exact_median_amount_by_category(lines: DataFrame) -> DataFrame:
    """The amount at rank ceil(n/2) per category, exactly, with bounded groups.

    Lines are counted per distinct amount, and the amounts are dealt into ranges,
    which are kept in the shared scratch folder.  The sizes of the ranges tell which
    one holds a category's median; only that range is ranked, so no task sees
    more than one range however large a category is.
    """
    path = scratch_path(lines.sparkSession, "median-ranges")
    (lines.where(F.col("Category").isNotNull())
          .groupBy("Category", "Amount").agg(F.count(F.lit(1)).alias("c"))
          .repartitionByRange("Category", "Amount").withColumn("range", F.spark_partition_id())
          .write.parquet(path))
    counts = lines.sparkSession.read.parquet(path)
    category = Window.partitionBy("Category")  # a row per range
    holding = (counts.groupBy("Category", "range").agg(F.sum("c").alias("inside"))
                     .withColumn("n", F.sum("inside").over(category))
                     .withColumn("upto", F.sum("inside").over(category.orderBy("range")))
                     .withColumn("target", F.ceil(F.col("n") / 2) - F.col("upto") + F.col("inside"))
                     .where("target between 1 and inside").select("Category", "range", "n", "target"))
    ranked = (counts.join(holding, ["Category", "range"])
                    .withColumn("rank", F.sum("c").over(category.orderBy("Amount"))))
    return (ranked.where("target between rank - c + 1 and rank")
                  .select("Category", F.col("n").cast("bigint").alias("n"), F.col("Amount").alias("median_amount")))


# ---------------------------------------------------------------- baskets

def basket_pairs(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """SKU pairs that occur together in at least ``min_orders`` orders.

    Apriori pruning first: a pair can only reach the support if both SKUs
    do, so orders are cut down to frequent SKUs before the self-join that
    forms pairs.  The self-join is partitioned by order id; an order with a
    very large basket is a skewed join key, which adaptive execution splits
    across tasks.  Pair counts then aggregate map-side.
    """
    items = (lines.where((F.col("Order_ID") != UNKNOWN_ORDER_ID) & (F.col("SKU") != UNKNOWN_SKU))
                  .select("Order_ID", "SKU").distinct())
    frequent = (items.groupBy("SKU").agg(F.count(F.lit(1)).alias("__n"))
                     .where(F.col("__n") >= min_orders).select("SKU"))
    kept = items.join(frequent, "SKU", "left_semi")
    a = kept.select("Order_ID", F.col("SKU").alias("sku_a"))
    b = kept.select("Order_ID", F.col("SKU").alias("sku_b"))
    pairs = a.join(b, "Order_ID").where(F.col("sku_a") < F.col("sku_b"))
    return (pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders"))
                 .where(F.col("orders") >= min_orders))


# ---------------------------------------------------------------- quality

def quality_flag_rows(bronze_rows: DataFrame) -> DataFrame:
    flags = rule_passes(SALES_RULES)
    return bronze_rows.select("index", "file_id", "Order_ID",
                              *[c.alias(n) for n, c in flags.items()])


def quarantine_rows(bronze_rows: DataFrame) -> DataFrame:
    """Bronze rows tagged with the names of the rules they break."""
    return bronze_rows.withColumn("failed_rules", failed_rule_names(SALES_RULES))


def quality_metrics_per_file(bronze_rows: DataFrame, listing: DataFrame) -> DataFrame:
    per_file = rule_metrics(bronze_rows, SALES_RULES, group_by=["file_id"])
    return per_file.join(listing.select("file_id", "file_name", "arrived_at"), "file_id") \
                   .select("file_id", "file_name", "arrived_at", "rule", "passed", "failed")


def file_quality_alerts(per_file: DataFrame, threshold: float = 0.05) -> DataFrame:
    lines = F.col("passed") + F.col("failed")
    share = F.col("failed") / lines
    return (per_file.where((lines > 0) & (share > threshold))
                    .select("file_id", "file_name", "arrived_at", "rule",
                            share.alias("failed_share")))


def unparsable_values(raw_lines: DataFrame) -> DataFrame:
    """Raw texts the bronze parse turns into NULL, per column, with counts."""
    checks = {
        "order_date": parse_report_date(F.col("order_date")),
        "qty": try_number(F.col("qty"), "int"),
        "amount": try_number(F.col("amount"), "double"),
        "index": try_number(F.col("index"), "bigint"),
    }
    bad = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & parsed.isNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c, parsed in checks.items()]))
    return (raw_lines.select(F.explode(bad).alias("__b"))
                     .groupBy("__b.column_name", "__b.raw_value")
                     .agg(F.count(F.lit(1)).alias("occurrences")))


def unmatched_fact_keys(silver_rows: DataFrame) -> DataFrame:
    """Silver lines per unresolved dimension key, and lines with any."""
    keys = fact_keys(silver_rows)
    reasons = {d.key: F.col(FACT_KEY_COLUMN[d.name]).isNull() for d in DIMENSIONS}
    any_null = F.lit(False)
    for r in reasons.values():
        any_null = any_null | r
    reasons["any"] = any_null
    wide = keys.agg(*[F.count_if(c).alias(n) for n, c in reasons.items()])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("reason"), F.col(n).alias("lines")) for n in reasons]))
    return wide.select(stacked.alias("__r")).select("__r.reason", "__r.lines")


def product_key_collisions(silver_rows: DataFrame) -> DataFrame:
    pairs = (silver_rows.where(F.col("SKU").isNotNull() & F.col("Style").isNotNull())
                        .select("SKU", "Style").distinct()
                        .withColumn("product_key", F.concat("SKU", "Style")))
    return (pairs.groupBy("product_key").agg(F.count(F.lit(1)).alias("pairs"))
                 .where(F.col("pairs") > 1))


# ---------------------------------------------------------------- files

def _row_digest(df: DataFrame) -> Column:
    """SHA-256 of all values of a row, each with its length, so that only equal rows share it."""
    value = lambda c: F.col(f"`{c}`").cast("string")
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(value(c)).cast("string"), F.lit(":"), value(c)), F.lit("-")) for c in df.columns]), 256))


def duplicate_line_report(raw_lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Per file: lines, identical repeats, and lines already seen earlier.

    A line is "redelivered" when its trimmed index text occurs in a file that
    arrived strictly earlier.  The earliest arrival of every index is one
    aggregation; each line then compares its own file's arrival with it.
    Identical lines are told by a digest of all columns, so tasks needn't hold
    whole lines.
    """
    files = listing.select("file_id", "file_name", "arrived_at")
    counts = raw_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    distinct_rows = raw_lines.select("file_id", _row_digest(raw_lines).alias("__row")).distinct().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("__distinct"))
    idx = (raw_lines.select("file_id", F.trim(F.col("index")).alias("__idx"))
                    .where(F.col("__idx").isNotNull())
                    .join(files.select("file_id", "arrived_at"), "file_id"))
    first_seen = idx.groupBy("__idx").agg(F.min("arrived_at").alias("__first"))
    redelivered = (idx.join(first_seen, "__idx")
                      .groupBy("file_id")
                      .agg(F.count_if(F.col("__first") < F.col("arrived_at"))
                           .alias("redelivered_lines")))
    out = (files.join(counts, "file_id", "left")
                .join(distinct_rows, "file_id", "left")
                .join(redelivered, "file_id", "left"))
    return out.select(
        "file_id", "file_name", "arrived_at",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        (F.coalesce("lines", F.lit(0)) - F.coalesce("__distinct", F.lit(0))).alias("duplicate_lines"),
        F.coalesce("redelivered_lines", F.lit(0)).alias("redelivered_lines"))


def late_lines_by_file(bronze_rows: DataFrame, days: int = 7) -> DataFrame:
    lateness = F.datediff(utc_date(F.col("ingestion_timestamp")), F.col("Date"))
    return bronze_rows.groupBy("file_id").agg(
        F.first("ingestion_timestamp").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("Date").isNotNull() & (lateness > days)).alias("late_lines"),
        F.max(lateness).cast("int").alias("max_lateness_days"))


def landing_file_inventory(bronze_rows: DataFrame, listing: DataFrame) -> DataFrame:
    per_file = bronze_rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("index").alias("distinct_indexes"),
        F.min("Date").alias("min_date"), F.max("Date").alias("max_date"))
    out = listing.select("file_id", "file_name", "arrived_at").join(per_file, "file_id", "left")
    return out.select("file_id", "file_name", "arrived_at",
                      F.coalesce("lines", F.lit(0)).alias("lines"),
                      F.coalesce("distinct_indexes", F.lit(0)).alias("distinct_indexes"),
                      "min_date", "max_date")


def summary_fact_reconciliation(summary: DataFrame, fact: DataFrame) -> DataFrame:
    s = summary.groupBy("Date").agg(
        F.sum("TotalQty").alias("summary_qty"), money_sum(F.col("TotalAmount")).alias("summary_amount"),
        F.sum("OrderCount").alias("summary_lines"))
    f = fact.groupBy("TimeKey").agg(
        F.sum("Qty").alias("fact_qty"), money_sum(F.col("Amount")).alias("fact_amount"),
        F.count(F.lit(1)).alias("fact_lines"))
    j = s.withColumn("TimeKey", F.date_format("Date", "yyyyMMdd")).join(f, "TimeKey", "left")
    return j.select(
        "Date", "summary_qty", "summary_amount", "summary_lines",
        F.coalesce("fact_qty", F.lit(0)).cast("bigint").alias("fact_qty"),
        F.coalesce("fact_amount", F.lit(0.0)).alias("fact_amount"),
        F.coalesce("fact_lines", F.lit(0)).cast("bigint").alias("fact_lines"),
        (F.col("summary_lines") - F.coalesce("fact_lines", F.lit(0))).cast("bigint")
        .alias("dropped_lines"))


def category_revenue_moving_avg(summary: DataFrame, days: int = 7) -> DataFrame:
    """Trailing average of daily revenue per category over a date range.

    The window frame is a range of day numbers, so days with no row are
    skipped rather than counted as zero.  It runs over the summary, which has
    one row per category and day.
    """
    w = (Window.partitionBy("Category").orderBy(F.unix_date("Date"))
               .rangeBetween(-(days - 1), 0))
    return (summary.where(F.col("Category").isNotNull())
                   .select("Category", "Date", "TotalAmount",
                           F.avg("TotalAmount").over(w).alias("ma7_amount")))


def exact_summary(silver_rows: DataFrame) -> DataFrame:
    """Totals per (Category, Date), with money as decimals so that they can be added up later."""
    return silver_rows.groupBy("Category", "Date").agg(
        F.sum("Qty").cast("bigint").alias("TotalQty"),
        exact_sum(F.col("Amount")).alias("TotalAmount"),
        F.count("Order_ID").alias("OrderCount"))


def add_summaries(summaries: DataFrame) -> DataFrame:
    """Add up the exact summaries of several deliveries."""
    return summaries.groupBy("Category", "Date").agg(
        *[F.sum(c).alias(c) for c in ("TotalQty", "TotalAmount", "OrderCount")])


def sales_summary(silver_rows: DataFrame) -> DataFrame:
    """Running totals per (Category, Date) over every silver row."""
    return exact_summary(silver_rows).withColumn("TotalAmount", F.col("TotalAmount").cast("double"))


def amounts_per_key(fact: DataFrame) -> DataFrame:
    """Every fact line as a total of one line for each dimension, to be added up by ``add_totals``.

    ``dimension`` is the dimension's name without ``dim_``; money is a decimal.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(dim.removeprefix("dim_")).alias("dimension"), F.col(key).alias("key_value"))
                               for dim, key in FACT_KEY_COLUMN.items()]))
    return fact.select("TimeKey", "Qty", "Amount", keys.alias("k")).select(
        "k.dimension", "TimeKey", "k.key_value", F.lit(1).cast("bigint").alias("lines"),
        F.col("Qty").cast("bigint").alias("TotalQty"), F.col("Amount").try_cast("decimal(38,6)").alias("TotalAmount"))


def totals_per_date_and_key(fact: DataFrame) -> DataFrame:
    """Lines, units and money of the fact per date and key, for each dimension by itself."""
    return add_totals(amounts_per_key(fact))


def add_totals(totals: DataFrame) -> DataFrame:
    """Add up totals per date and key."""
    return totals.groupBy("dimension", "TimeKey", "key_value").agg(
        *[F.sum(c).alias(c) for c in ("lines", "TotalQty", "TotalAmount")])
