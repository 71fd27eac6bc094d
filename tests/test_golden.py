"""The whole warehouse on nine hand-made lines, checked value by value."""

from __future__ import annotations

import datetime

import pytest
from golden import T0, T1, delivered
from pyspark.sql import functions as F

from salesmart.operators.quality import rule_metrics
from salesmart.plans import analytics, reports, star
from salesmart.plans.layers import bronze, orders_current, silver


@pytest.fixture(scope="module")
def tables(spark):
    b = bronze(delivered(spark))
    s = silver(b)
    histories = {d.name: star.dimension_history(d, s) for d in star.DIMENSIONS}
    dates = star.dates_of(s)
    return {"bronze": b, "silver": s, "histories": histories,
            "dim_time": star.dim_time(dates), "fact": star.fact_sales(s, histories, dates)}


def test_bronze_and_silver_keep_every_row(tables):
    assert tables["bronze"].count() == 9
    assert tables["silver"].count() == 9


def test_rule_failures(tables):
    got = {r["rule"]: r["failed"] for r in rule_metrics(tables["bronze"]).collect()}
    assert got == {"rule1": 1, "rule2": 1, "rule3": 1, "rule4": 2, "rule5": 2}


def test_orders_current_keeps_latest_line(tables):
    got = {r["Order_ID"]: r["index"] for r in orders_current(tables["silver"]).collect()}
    assert got == {"A1": 6, "A2": 2, "A3": 3, "A4": 5, "A5": 7, "UNKNOWN_ORDER_ID": 8}


def test_sales_summary(tables):
    rows = analytics.sales_summary(tables["silver"]).collect()
    assert len(rows) == 8
    top = [r for r in rows if r["Category"] == "Top" and r["Date"] == datetime.date(2022, 4, 30)]
    assert [(r["TotalQty"], r["TotalAmount"], r["OrderCount"]) for r in top] == [(2, 200.0, 2)]
    assert sum(r["TotalQty"] for r in rows) == 13
    assert sum(r["TotalAmount"] for r in rows) == pytest.approx(885.5)
    assert sum(r["OrderCount"] for r in rows) == 9


def test_product_history(tables):
    rows = tables["histories"]["dim_product"].collect()
    got = sorted((r["product_key"] or "", r["Category"] or "", r["__START_AT"], r["__END_AT"])
                 for r in rows)
    assert got == sorted([
        ("TOP1001-MS1", "Top", T0, T1), ("TOP1001-MS1", "Blouse", T1, None),
        ("SET2002-LS2", "Set", T0, None), ("UNKNOWN_SKUS3", "Dress", T0, None),
        ("", "", T1, None)])
    unknown = [r for r in rows if r["product_key"] == "UNKNOWN_SKUS3"][0]
    assert (unknown["ProductCode"], unknown["Line"]) == ("UNKN", "OWN")


def test_other_dimensions(tables):
    h = tables["histories"]
    assert sorted(r["location_key"] or "" for r in h["dim_location"].collect()) == \
        ["", "North_XX_1001", "South_XX_2002"]
    assert sorted(r["channelKey"] for r in h["dim_sales_channel"].collect()) == [
        "Web_MISSING_FULFILMENT_Standard", "Web_Merchant_Standard", "Web_Platform_Expedited"]
    status = {r["orderStatus"]: r["StatusCategory"] for r in h["dim_order_status"].collect()}
    assert status["Shipped - In Transit"] == "Pending"
    assert sorted(status.values()) == ["Completed", "Completed", "Pending", "Pending",
                                       "Rejected", "Rejected"]


def test_dim_time(tables):
    rows = {r["TimeKey"]: r for r in tables["dim_time"].collect()}
    assert len(rows) == 5 and "19000101" in rows
    assert (rows["20220101"]["Year"], rows["20220101"]["Week"]) == (2022, 52)


def test_fact(tables):
    rows = tables["fact"].collect()
    assert len(rows) == 7
    assert sum(r["Qty"] for r in rows) == 9
    assert sum(r["Amount"] for r in rows) == pytest.approx(570.5)


def test_reports(tables):
    fact, h = tables["fact"], tables["histories"]
    top = [(r["Category"], r["Total_Qty"]) for r in
           reports.top_categories(fact, h["dim_product"]).collect()]
    assert top == [("Set", 6), ("Blouse", 3), ("Dress", 0)]
    states = [(r["State"], r["Revenue"]) for r in
              reports.top_states_by_revenue(fact, h["dim_location"]).collect()]
    assert states == [("South", 330.5), ("North", 240.0)]
    monthly = [(r["Year"], r["Month"], r["Monthly_Revenue"]) for r in
               reports.monthly_revenue(fact, tables["dim_time"]).collect()]
    assert monthly == [(1900, 1, 40.0), (2022, 1, -20.0), (2022, 4, 550.5), (2022, 5, 0.0)]
    by_status = {r["orderStatus"]: r["TotalOrders"] for r in
                 reports.orders_by_status(fact, h["dim_order_status"]).collect()}
    assert by_status.pop("Shipped") == 2
    assert sorted(by_status.values()) == [1, 1, 1, 1, 1]


def test_category_as_of_sale_uses_the_version_then_valid(tables):
    keys = tables["silver"].select(star.PRODUCT.fact_key().alias("ProductKey"), "Qty",
                                   "ingestion_timestamp").where(F.col("ProductKey").isNotNull())
    got = {r["Category"]: r["Total_Qty"] for r in
           reports.category_units_as_of_sale(keys, tables["histories"]["dim_product"]).collect()}
    assert got["Top"] == 5 and got["Blouse"] == 1
