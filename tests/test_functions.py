"""Scalar expressions on NULL, blank, malformed and boundary values."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from salesmart.functions import (
    concat_key,
    parse_report_date,
    sanitize_name,
    sanitize_names,
    status_category,
    time_key,
    valid_email,
)


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_sanitize_name():
    assert sanitize_name("Order ID") == "Order_ID"
    assert sanitize_name("Sales Channel ") == "Sales_Channel_"
    assert sanitize_name("ship-state") == "ship-state"
    assert sanitize_name("a,b;c{d}e(f)g=h\ti\nj") == "a_b_c_d_e_f_g_h_i_j"
    with pytest.raises(ValueError):
        sanitize_names(["a b", "a_b"])


@pytest.mark.parametrize("text,expected", [
    ("04-30-22", datetime.date(2022, 4, 30)),
    (' "04-30-22" ', datetime.date(2022, 4, 30)),
    ("12-31-99", datetime.date(2099, 12, 31)),
    ("4-30-22", None), ("04-30-2022", None), ("02-30-22", None),
    ("not-a-date", None), ("TBD", None), ("", None), (None, None),
])
def test_report_date(spark, text, expected):
    assert one(spark, parse_report_date(F.col("s")), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("3", 3), (" 2 ", 2), ("007", 7), ("-1", -1), ("1.0", None), ("n/a", None), ("", None),
])
def test_quantity_cast(spark, text, expected):
    assert one(spark, F.col("s").try_cast("int"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("12.50", 12.5), (" 12.00", 12.0), ("-1.00", -1.0), ("1,249.00", None), ("", None),
])
def test_amount_cast(spark, text, expected):
    assert one(spark, F.col("s").try_cast("double"), text) == expected


def test_concat_key_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("a", None), ("a", "b")], "x string, y string")
    got = [r[0] for r in df.select(concat_key([F.col("x"), F.col("y")], "_")).collect()]
    assert got == [None, "a_b"]


@pytest.mark.parametrize("status,expected", [
    ("Shipped", "Completed"), ("Delivered", "Completed"), ("Expedited", "Completed"),
    ("Cancelled", "Rejected"), ("Returned", "Rejected"), ("shipped", "Pending"),
    ("Shipped ", "Pending"), ("Shipped - Delivered to Buyer", "Pending"), (None, "Pending"),
])
def test_status_category(spark, status, expected):
    assert one(spark, status_category(F.col("s")), status) == expected


def test_time_key_and_iso_week(spark):
    d = datetime.date(2022, 1, 1)
    assert one(spark, time_key(F.col("s")), d, "s date") == "20220101"
    assert one(spark, F.weekofyear("s"), d, "s date") == 52


@pytest.mark.parametrize("email,ok", [
    ("user@example.com", True), ("USER.Name+x@Example.CO", True),
    ("user.example.com", False), ("user@example", False), ("user@@example.com", False),
    (" user@example.com ", False), ("user@example.com.", False), ("", False), (None, False),
    ("usér@example.com", False), ("user@example.com\n", False),
])
def test_valid_email(spark, email, ok):
    # The addresses are made up for the test.
    assert one(spark, valid_email(F.col("s")), email) is ok
