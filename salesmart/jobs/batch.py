"""Batch jobs over a folder holding the landing and users tables.

Each public function takes ``(spark, data_dir)``, reads
``{data_dir}/landing_files.parquet``, ``{data_dir}/report_lines.parquet`` or
``{data_dir}/app_users.parquet`` and returns a lazy DataFrame.  The batch
answer of every warehouse table is defined here; the incremental warehouse
(``salesmart.warehouse``) must reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import sanitize_names, utc_date
from salesmart.operators.graph import connected_components
from salesmart.operators.history import START, current_versions, latest_per_key, scd2_versions
from salesmart.operators.quality import rule_metrics
from salesmart.operators.sampling import bernoulli_sample
from salesmart.operators.sketches import heavy_hitters
from salesmart.plans import analytics, deliveries, line_history, models, reports, star, users
from salesmart.plans.layers import (
    ORDERS_CURRENT_COLUMNS,
    UNKNOWN_ORDER_ID,
    bronze,
    lines_current,
    orders_current,
    silver,
)
from salesmart.session import shared_dir
from salesmart.sources.landing import delivered_lines, read_lines, read_listing
from salesmart.sources.tables import read_current, replace_table


# ---------------------------------------------------------------- layers

def bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines of every delivered file, stamped with the file's arrival."""
    return bronze(delivered_lines(read_lines(spark, data_dir), read_listing(spark, data_dir)))


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver(bronze_rows(spark, data_dir))


def current_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return lines_current(silver_rows(spark, data_dir), *columns)


def _histories(silver_df: DataFrame) -> dict[str, DataFrame]:
    return {d.name: star.dimension_history(d, silver_df) for d in star.DIMENSIONS}


class StarTables:
    """The star schema built in batch from one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.silver = silver_rows(spark, data_dir)
        self.histories = _histories(self.silver)
        self.dates = star.dates_of(self.silver)
        self.dim_time = star.dim_time(self.dates)
        self.fact = star.fact_sales(self.silver)

    def history(self, dim: star.Dimension) -> DataFrame:
        return self.histories[dim.name].select(*dim.output)


# ---------------------------------------------------------------- warehouse tables

def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_rows(spark, data_dir)


def orders_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_current(silver_rows(spark, data_dir), *ORDERS_CURRENT_COLUMNS)


def sales_summary_running(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sales_summary(silver_rows(spark, data_dir))


def dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarTables(spark, data_dir).history(star.PRODUCT)


def dim_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarTables(spark, data_dir).history(star.LOCATION)


def dim_sales_channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarTables(spark, data_dir).history(star.SALES_CHANNEL)


def dim_order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarTables(spark, data_dir).history(star.ORDER_STATUS)


def dim_time_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_time(star.dates_of(silver_rows(spark, data_dir)))


def fact_sales_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarTables(spark, data_dir).fact


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    h = StarTables(spark, data_dir).history(star.PRODUCT)
    return current_versions(h).select("product_key", "SKU", "Style", "Category", "Size",
                                      "ProductCode", "Line", START)


def products_as_of(spark: SparkSession, data_dir: str, at: str | None = None) -> DataFrame:
    """Product versions valid at ``at`` (default: the middle delivery's arrival)."""
    listing = read_listing(spark, data_dir)
    h = StarTables(spark, data_dir).history(star.PRODUCT)
    instant = F.lit(at).cast("timestamp") if at else _middle_arrival(listing)
    return reports.products_as_of(h, instant)


def _middle_arrival(listing: DataFrame) -> Column:
    """The arrival stamp of the middle delivery, as a literal.

    The listing holds one row per delivered file, so reading its stamps on
    the driver reads metadata, not data.
    """
    ranked = listing.select("arrived_at").distinct()
    n = ranked.count()
    return F.lit(ranked.orderBy("arrived_at").offset((n - 1) // 2).first()[0])


def orders_as_of(spark: SparkSession, data_dir: str, at: str | None = None) -> DataFrame:
    """Current orders as they stood at ``at``, from deliveries arrived by then."""
    listing = read_listing(spark, data_dir)
    instant = F.lit(at).cast("timestamp") if at else _middle_arrival(listing)
    s = silver_rows(spark, data_dir).where(F.col("ingestion_timestamp") <= instant)
    return orders_current(s, *ORDERS_CURRENT_COLUMNS)


def sku_category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sku_category_changes(StarTables(spark, data_dir).history(star.PRODUCT))


def new_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_products_per_month(StarTables(spark, data_dir).history(star.PRODUCT))


def product_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_key_collisions(silver_rows(spark, data_dir))


def unmatched_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.unmatched_fact_keys(silver_rows(spark, data_dir))


def summary_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = StarTables(spark, data_dir)
    return analytics.summary_fact_reconciliation(analytics.sales_summary(t.silver), t.fact)


def category_units_as_of_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    t = StarTables(spark, data_dir)
    sales = t.silver.select(
        star.PRODUCT.fact_key().alias("ProductKey"),
        star.LOCATION.fact_key().alias("__location"),
        star.SALES_CHANNEL.fact_key().alias("__channel"),
        star.ORDER_STATUS.fact_key().alias("__status"), "Qty", "ingestion_timestamp")
    sales = sales.where(F.col("ProductKey").isNotNull() & F.col("__location").isNotNull()
                        & F.col("__channel").isNotNull() & F.col("__status").isNotNull())
    return reports.category_units_as_of_sale(
        sales.select("ProductKey", "Qty", "ingestion_timestamp"), t.history(star.PRODUCT))


# ---------------------------------------------------------------- reports

def report_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = StarTables(spark, data_dir)
    return reports.top_categories(t.fact, t.history(star.PRODUCT))


def report_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = StarTables(spark, data_dir)
    return reports.top_states_by_revenue(t.fact, t.history(star.LOCATION))


def report_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = StarTables(spark, data_dir)
    return reports.monthly_revenue(t.fact, t.dim_time)


def report_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = StarTables(spark, data_dir)
    return reports.orders_by_status(t.fact, t.history(star.ORDER_STATUS))


def state_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = StarTables(spark, data_dir)
    return reports.state_revenue_share(t.fact, t.history(star.LOCATION))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    t = StarTables(spark, data_dir)
    return reports.monthly_revenue_growth(reports.monthly_revenue(t.fact, t.dim_time))


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = StarTables(spark, data_dir)
    return reports.weekly_revenue(t.fact, t.dim_time)


def revenue_by_sales_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = StarTables(spark, data_dir)
    return reports.revenue_by_sales_channel(t.fact, t.history(star.SALES_CHANNEL))


def revenue_rollup_month_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = StarTables(spark, data_dir)
    return reports.revenue_rollup_month_category(t.fact, t.dim_time, t.history(star.PRODUCT))


def sales_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact with all dimension attributes as the new current copy."""
    t = StarTables(spark, data_dir)
    return _replaced(reports.sales_wide(t.fact, t.histories, t.dim_time), "sales_wide")


def monthly_revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order month's revenue as it was known after every delivery."""
    return deliveries.monthly_revenue_as_reported(silver_rows(spark, data_dir), read_listing(spark, data_dir))


def orders_changed_by_last_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the orders that the last delivery with lines added or changed."""
    rows = silver_rows(spark, data_dir)
    last = rows.agg(F.max("ingestion_timestamp")).first()[0]
    return _replaced(deliveries.orders_changed_since(rows, F.lit(last).cast("timestamp")), "orders_changed")


# ---------------------------------------------------------------- line analytics

def top_skus_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_skus_per_state(current_lines(spark, data_dir, "ship-state", "SKU", "Qty"))


def sku_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sku_daily_units(current_lines(spark, data_dir, "SKU", "Date", "Qty", "Amount"))


def distinct_orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.distinct_orders_per_day(current_lines(spark, data_dir, "Order_ID", "Date"))


def approx_distinct_orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_orders_per_day(current_lines(spark, data_dir, "Order_ID", "Date"))


def approx_distinct_skus_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_skus_per_state(current_lines(spark, data_dir, "ship-state", "SKU"))


def rejection_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rejection_rate_by_category(current_lines(spark, data_dir, "Category", "Status"))


def promotion_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.promotion_code_usage(current_lines(spark, data_dir, "promotion-ids", "Amount"))


def state_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.state_spelling_variants(read_lines(spark, data_dir))


def size_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.size_mix_by_category(current_lines(spark, data_dir, "Category", "Size", "Qty"))


def status_category_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.status_category_mix_by_month(current_lines(spark, data_dir, "Year", "Month", "Status", "Amount"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.order_totals(current_lines(spark, data_dir, "Order_ID", "Qty", "Amount", "Date"))


def pending_order_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = orders_current(silver_rows(spark, data_dir), "Order_ID", "Status", "Date")
    return analytics.pending_order_aging(orders, read_listing(spark, data_dir))


def amount_percentiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.amount_percentiles_by_category(current_lines(spark, data_dir, "Category", "Amount"))


def exact_median_amount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.exact_median_amount_by_category(current_lines(spark, data_dir, "Category", "Amount"))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.basket_pairs(current_lines(spark, data_dir, "Order_ID", "SKU"))


def category_revenue_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_revenue_moving_avg(
        analytics.sales_summary(silver_rows(spark, data_dir)))


# ---------------------------------------------------------------- quality and files

def bronze_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_metrics(bronze_rows(spark, data_dir))


def quality_flag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.quality_flag_rows(bronze_rows(spark, data_dir))


def quality_metrics_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.quality_metrics_per_file(bronze_rows(spark, data_dir),
                                              read_listing(spark, data_dir))


def file_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.file_quality_alerts(quality_metrics_per_file(spark, data_dir))


def unparsable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.unparsable_values(read_lines(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_line_report(read_lines(spark, data_dir),
                                           read_listing(spark, data_dir))


def late_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_lines_by_file(bronze_rows(spark, data_dir))


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.landing_file_inventory(bronze_rows(spark, data_dir),
                                            read_listing(spark, data_dir))


def line_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dimension_history(line_history.LINE_STATUS, silver_rows(spark, data_dir))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_history.status_transition_counts(silver_rows(spark, data_dir))


def stratified_line_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    cols = ["index", "order_id", "sku", "amount", "ship_state", "file_id"]
    return bernoulli_sample(read_lines(spark, data_dir).select(*cols), fraction, seed)


# ---------------------------------------------------------------- users

def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/app_users.parquet")


def users_email_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.users_email_validity(_users(spark, data_dir))


def users_email_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the users and well-formed addresses per user type as the new current copy."""
    return _replaced(users.users_email_summary(_users(spark, data_dir)), "users_email_summary")


def users_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.users_current(_users(spark, data_dir))


def users_email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.users_email_domain_counts(_users(spark, data_dir))



# ---------------------------------------------------------------- schema, stores, models

def header_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of the lines table with the name bronze would give it.

    Only the schema is read.  Two names that sanitize alike fail the job.
    """
    names = read_lines(spark, data_dir).columns
    clean = sanitize_names(names)
    rows = [(i + 1, raw, new) for i, (raw, new) in enumerate(zip(names, clean))]
    return spark.createDataFrame(rows, "position int, raw_name string, clean_name string")


def _store_dir(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/salesmart/tables/{name}"


def _replaced(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the current copy of a table and read it back."""
    target = _store_dir(df.sparkSession, name)
    replace_table(df, target)
    return read_current(df.sparkSession, target)


def users_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the four-column users projection as the new current copy."""
    return _replaced(users.users_projection(_users(spark, data_dir)), "users_projection")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean bronze rows and quarantined ones; return the quarantine."""
    tagged = analytics.quarantine_rows(bronze_rows(spark, data_dir))
    clean_dir, bad_dir = _store_dir(spark, "bronze_clean"), _store_dir(spark, "bronze_quarantine")
    replace_table(tagged.where(F.size("failed_rules") == 0).drop("failed_rules"), clean_dir)
    replace_table(tagged.where(F.size("failed_rules") > 0), bad_dir)
    return read_current(spark, bad_dir).select("index", "file_id", "ingestion_timestamp",
                                               "failed_rules")


def heavy_hitter_skus(spark: SparkSession, data_dir: str, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    hits = heavy_hitters(current_lines(spark, data_dir, "SKU"), F.col("SKU"), share, error)
    return hits.select(F.col("item").alias("SKU"), F.col("est").alias("est_lines"))


def style_bundle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Styles grouped into bundles linked by shared orders.

    Each order links its styles to the order's smallest style (a star, not
    every pair), which gives the same components with one edge per style and
    order.
    """
    lines = current_lines(spark, data_dir, "Order_ID", "Style").where(F.col("Style").isNotNull())
    vertices = lines.select(F.col("Style").alias("v")).distinct()
    known = (lines.where(F.col("Order_ID") != UNKNOWN_ORDER_ID)
                  .select("Order_ID", "Style").distinct())
    hubs = known.groupBy("Order_ID").agg(F.min("Style").alias("dst"))
    edges = (known.join(hubs, "Order_ID").where(F.col("Style") != F.col("dst"))
                  .select(F.col("Style").alias("src"), "dst"))
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("v").alias("Style"), "component", "size")


def _last_arrival(spark: SparkSession, data_dir: str) -> Column:
    return read_listing(spark, data_dir).agg(F.max("arrived_at")).scalar()


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on lines of earlier deliveries; score the lines of the last one."""
    return models.cancellation_risk(current_lines(spark, data_dir, *models.RISK_COLUMNS), _last_arrival(spark, data_dir))


def demand_forecast_by_sku(spark: SparkSession, data_dir: str, horizon_days: int = 14) -> DataFrame:
    """Two weeks of daily units per SKU after the last delivery's date."""
    as_of = utc_date(_last_arrival(spark, data_dir))
    return models.demand_forecast(current_lines(spark, data_dir, "SKU", "Date", "Qty"), as_of, horizon_days)


def sku_weekly_demand_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the demand forecast misses each SKU's units in the last two weeks."""
    rows = silver_rows(spark, data_dir)
    last = rows.agg(F.max("ingestion_timestamp")).first()[0]
    return models.demand_backtest(rows, utc_date(F.lit(last).cast("timestamp")))


# ---------------------------------------------------------------- layers and generic change capture

def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned silver lines: placeholders filled, ids trimmed, date parts added."""
    return silver_rows(spark, data_dir)


def fact_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver line with its six keys and two measures, before resolution."""
    return star.fact_keys(silver_rows(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/events.parquet")


def change_feed_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1 on a generic change feed: the latest event of every user.

    The same operator as the current-orders table, on the events table:
    key ``user_id`` (NULL is a key), latest ``ts``, ties to the greater
    ``event_id``.
    """
    events = _events(spark, data_dir).select("user_id", "ts", "event_id", "event_type", "value")
    return latest_per_key(events, ["user_id"], [F.col("ts").desc(), F.col("event_id").desc()])


def change_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 on a generic change feed: each user's event-type history.

    The same operator as the dimensions, on the events table: key
    ``user_id``, sequence ``ts``, one event per user and stamp (the greatest
    ``event_id``), a version per change of ``event_type``.
    """
    events = _events(spark, data_dir).select("user_id", "ts", "event_id", "event_type")
    return scd2_versions(events, ["user_id"], "ts", ["event_type"], ["event_id", "event_type"],
                         keep=["user_id", "event_type"])
