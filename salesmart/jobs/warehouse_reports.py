"""The four business reports, read from a refreshed warehouse.

``warehouse.refresh`` keeps totals of the fact per date and dimension key, so a
report adds up these and joins a dimension's open versions; it reads neither the
fact nor raw lines.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from salesmart import warehouse
from salesmart.plans import reports


def _totals(spark: SparkSession, warehouse_dir: str, dimension: str) -> DataFrame:
    return reports.fact_from_totals(warehouse.read_table(spark, warehouse_dir, "sales_totals", exact=True), dimension)


def top_categories(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return reports.top_categories(_totals(spark, warehouse_dir, "dim_product"),
                                  warehouse.read_table(spark, warehouse_dir, "dim_product"))


def revenue_by_state(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return reports.top_states_by_revenue(_totals(spark, warehouse_dir, "dim_location"),
                                         warehouse.read_table(spark, warehouse_dir, "dim_location"))


def monthly_revenue(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    # any dimension has all dates; this one has the fewest keys
    return reports.monthly_revenue(_totals(spark, warehouse_dir, "dim_order_status"),
                                   warehouse.read_table(spark, warehouse_dir, "dim_time"))


def orders_by_status(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return reports.orders_by_status(_totals(spark, warehouse_dir, "dim_order_status"),
                                    warehouse.read_table(spark, warehouse_dir, "dim_order_status"))


REPORTS = {
    "top_categories": top_categories,
    "revenue_by_state": revenue_by_state,
    "monthly_revenue": monthly_revenue,
    "orders_by_status": orders_by_status,
}


def timed_reports(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The rows of all four reports, and the seconds that each took to return them.

    ``position`` counts from 1 in the order of the report.  Reports are short (a
    few top rows, or a row per month), so their rows pass through the driver.
    """
    found = []
    for name, report in REPORTS.items():
        start = time.perf_counter()
        rows = report(spark, warehouse_dir).collect()
        seconds = time.perf_counter() - start
        for position, row in enumerate(rows, 1):
            *label, value = row
            text = f"{label[0]:04d}-{label[1]:02d}" if name == "monthly_revenue" else label[0]
            found.append((f"report_{name}", position, text, float(value), seconds))
    return spark.createDataFrame(found, "report string, position int, label string, value double, seconds double")
