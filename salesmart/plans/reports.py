"""Business reports over the star schema.

Every report joins the fact to a dimension's *open* versions, so past sales
follow the current attributes.  The fact is summed per key before the join,
partly on the map side, so the join sees one row per key however often a product
is sold.  Open versions are unique per key, so the join never multiplies rows;
Spark chooses the join strategy from measured sizes.  Top-k reports use
``orderBy().limit()``, which Spark plans as a per-partition top-k followed by a
single merge instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import exact_sum, money_sum, utc_date
from salesmart.operators.history import START, current_versions, versions_as_of
from salesmart.operators.topk import top_k
from salesmart.plans.star import DIMENSIONS, FACT_KEY_COLUMN

# Columns of the wide sales table.
WIDE_COLUMNS = ["SalesKey", "Date", "Year", "Quarter", "Month", "Week", "SKU", "Style", "Category", "Size",
                "ShipState", "ShipPostalCode", "ShipCountry", "salesChannel", "fulfilmentType", "servicelevel",
                "orderStatus", "StatusCategory", "Qty", "Amount"]


def _per_key(fact: DataFrame, *keys: str) -> DataFrame:
    """Units, amount and lines of the fact, or of totals of it, per dimension key."""
    lines = F.sum("lines") if "lines" in fact.columns else F.count(F.lit(1))
    return fact.groupBy(*keys).agg(F.sum("Qty").alias("Qty"), exact_sum(F.col("Amount")).alias("Amount"),
                                   lines.alias("lines"))


def fact_from_totals(totals: DataFrame, dimension: str) -> DataFrame:
    """Totals per date and key in the place of the fact, for reports on one dimension or on dates.

    ``dimension`` names the dimension table, such as ``dim_product``.
    """
    return totals.where(F.col("dimension") == dimension.removeprefix("dim_")).select(
        F.col("key_value").alias(FACT_KEY_COLUMN[dimension]), "TimeKey", "lines",
        F.col("TotalQty").alias("Qty"), F.col("TotalAmount").alias("Amount"))


def _with_current(fact: DataFrame, history: DataFrame, fact_key: str,
                  dim_key: str, attrs: list[str]) -> DataFrame:
    dim = current_versions(history).select(F.col(dim_key).alias(fact_key), *attrs)
    return _per_key(fact, fact_key).join(dim, fact_key, "inner")


def top_categories(fact: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k current categories with the most units sold."""
    rows = _with_current(fact, products, "ProductKey", "product_key", ["Category"])
    totals = (rows.where(F.col("Category").isNotNull())
                  .groupBy("Category").agg(F.sum("Qty").alias("Total_Qty")))
    return top_k(totals, [F.col("Total_Qty").desc()], [F.col("Category").asc()], k)


def revenue_by_state(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue per current ship-to state (NULL states left out)."""
    rows = _with_current(fact, locations, "LocationKey", "location_key", ["ShipState"])
    return (rows.where(F.col("ShipState").isNotNull())
                .groupBy(F.col("ShipState").alias("State"))
                .agg(money_sum(F.col("Amount")).alias("Revenue")))


def top_states_by_revenue(fact: DataFrame, locations: DataFrame, k: int = 10) -> DataFrame:
    return top_k(revenue_by_state(fact, locations), [F.col("Revenue").desc()],
                 [F.col("State").asc()], k)


def state_revenue_share(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Each state's share of the revenue of all states.

    The grand total is a scalar subquery: Spark computes it once, with partial
    aggregation, and uses the value in every row; no join and no window over
    a single partition is needed.
    """
    per_state = revenue_by_state(fact, locations)
    total = per_state.agg(money_sum(F.col("Revenue"))).scalar()
    return per_state.withColumn(
        "share", F.when(total != 0, F.col("Revenue") / total))


def monthly_revenue(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Revenue per calendar month of the order date, in time order.

    If ``dim_time`` is filtered, a fact that is partitioned by month is read for the months
    that are left only.
    """
    dates = dim_time.select("TimeKey", "Year", "Month")
    if "SaleMonth" in fact.columns:
        dates = dates.withColumn("SaleMonth", F.col("Year") * 100 + F.col("Month"))
    keys = [c for c in dates.columns if c in ("TimeKey", "SaleMonth")]
    rows = _per_key(fact, *keys).join(dates, keys, "inner")
    return (rows.groupBy("Year", "Month")
                .agg(money_sum(F.col("Amount")).alias("Monthly_Revenue"))
                .orderBy("Year", "Month"))


def monthly_revenue_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month growth against the immediately preceding month.

    The table has one row per month, so it is small; the previous month is
    found by a self-join on the month number rather than ``lag``, so that a
    missing month gives NULL instead of comparing with an older one.
    """
    m = monthly.withColumn("__n", F.col("Year") * 12 + F.col("Month"))
    prev = m.select((F.col("__n") + 1).alias("__n"),
                    F.col("Monthly_Revenue").alias("prev_revenue"))
    out = m.join(prev, "__n", "left")
    growth = F.when(F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
                    F.lit(100.0) * (F.col("Monthly_Revenue") - F.col("prev_revenue"))
                    / F.abs(F.col("prev_revenue")))
    return (out.withColumn("growth_pct", growth)
               .select("Year", "Month", "Monthly_Revenue", "prev_revenue", "growth_pct")
               .orderBy("Year", "Month"))


def weekly_revenue(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Revenue and lines per (calendar year, ISO week) of the date dimension."""
    rows = _per_key(fact, "TimeKey").join(dim_time.select("TimeKey", "Year", "Week"), "TimeKey", "inner")
    return rows.groupBy("Year", "Week").agg(money_sum(F.col("Amount")).alias("Revenue"),
                                            F.sum("lines").alias("lines"))


def orders_by_status(fact: DataFrame, statuses: DataFrame, k: int = 10) -> DataFrame:
    """The k current statuses with the most fact lines."""
    rows = _with_current(fact, statuses, "OrderStatusKey", "status_key", ["orderStatus"])
    totals = rows.groupBy("orderStatus").agg(F.sum("lines").alias("TotalOrders"))
    return top_k(totals, [F.col("TotalOrders").desc()], [F.col("orderStatus").asc()], k)


def revenue_by_sales_channel(fact: DataFrame, channels: DataFrame) -> DataFrame:
    rows = _with_current(fact, channels, "SalesChannelKey", "channelKey",
                         ["salesChannel", "fulfilmentType", "servicelevel"])
    return rows.groupBy("salesChannel", "fulfilmentType", "servicelevel").agg(
        money_sum(F.col("Amount")).alias("Revenue"), F.sum("lines").alias("lines"))


def revenue_rollup_month_category(fact: DataFrame, dim_time: DataFrame,
                                  products: DataFrame) -> DataFrame:
    """Revenue and units by year, month and current category, with subtotals.

    ``level`` counts the rolled-up columns; ``grouping_id`` tells a subtotal's
    NULL apart from a real NULL category.
    """
    rows = (_per_key(fact, "TimeKey", "ProductKey")
                .join(dim_time.select("TimeKey", "Year", "Month"), "TimeKey", "inner")
                .join(current_versions(products).select(
                    F.col("product_key").alias("ProductKey"), "Category"),
                    "ProductKey", "inner"))
    gid = F.grouping_id("Year", "Month", "Category")
    level = (F.bit_count(gid)).cast("int")
    return (rows.rollup("Year", "Month", "Category")
                .agg(money_sum(F.col("Amount")).alias("Revenue"), F.sum("Qty").alias("units"),
                     level.alias("level"))
                .select("Year", "Month", "Category", "level", "Revenue", "units"))


def category_units_as_of_sale(silver_keys: DataFrame, products: DataFrame) -> DataFrame:
    """Units per category valid when each sale arrived (not the current one).

    An interval join on the product key: each sale matches the version whose
    ``[__START_AT, __END_AT)`` holds its arrival stamp.  Sales are summed per
    product and delivery first, so a product has one row per delivery to match.
    """
    sold = silver_keys.groupBy("ProductKey", "ingestion_timestamp").agg(F.sum("Qty").alias("Qty"))
    v = products.select(F.col("product_key").alias("ProductKey"), "Category",
                        F.col(START).alias("__s"), F.col("__END_AT").alias("__e"))
    j = sold.join(v, "ProductKey", "inner").where(
        (F.col("ingestion_timestamp") >= F.col("__s"))
        & (F.col("__e").isNull() | (F.col("ingestion_timestamp") < F.col("__e"))))
    return (j.where(F.col("Category").isNotNull())
             .groupBy("Category").agg(F.sum("Qty").alias("Total_Qty")))


def sales_wide(fact: DataFrame, histories: dict[str, DataFrame], dim_time: DataFrame) -> DataFrame:
    """Every fact row with the attributes of its date and of its keys' open versions.

    Each key has one open version, so no row is lost or doubled.
    """
    rows = fact.join(dim_time.select("TimeKey", "Date", "Year", "Quarter", "Month", "Week"), "TimeKey")
    for dim in DIMENSIONS:
        key = FACT_KEY_COLUMN[dim.name]
        attributes = [F.col(c) for c in dim.output if c in WIDE_COLUMNS]
        rows = rows.join(current_versions(histories[dim.name]).select(F.col(dim.key).alias(key), *attributes), key)
    return rows.select(*WIDE_COLUMNS)


def products_as_of(products: DataFrame, at: Column) -> DataFrame:
    """Product versions valid at the instant ``at``."""
    return versions_as_of(products, at).select(
        "product_key", "SKU", "Style", "Category", "Size", START, "__END_AT")


def sku_category_changes(products: DataFrame) -> DataFrame:
    """Each version after the first of a key, with the attributes it replaced."""
    w = Window.partitionBy("product_key").orderBy(START)
    return (products.where(F.col("product_key").isNotNull())
            .withColumns({
                "from_category": F.lag("Category").over(w),
                "from_size": F.lag("Size").over(w),
                "__n": F.row_number().over(w)})
            .where(F.col("__n") > 1)
            .select("product_key", F.col(START).alias("changed_at"), "from_category",
                    F.col("Category").alias("to_category"), "from_size",
                    F.col("Size").alias("to_size")))


def new_products_per_month(products: DataFrame) -> DataFrame:
    """Product keys by UTC calendar month of their first version."""
    first = (products.where(F.col("product_key").isNotNull())
             .groupBy("product_key").agg(F.min(START).alias("first_seen")))
    day = utc_date(F.col("first_seen"))
    return (first.groupBy(F.year(day).alias("Year"), F.month(day).alias("Month"))
                 .agg(F.count(F.lit(1)).alias("new_products")))
