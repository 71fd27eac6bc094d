"""Jobs over the tables of a data folder, on the nine hand-made lines and three made-up users."""

from __future__ import annotations

import datetime

import pytest
from golden import HEADER, T0, T1, delivered

from salesmart.functions import sanitize_names
from salesmart.jobs import batch

USERS = [(1, "a@example.com", "Ann", "buyer"), (1, "a@example.com", "Ann", "buyer"), (None, None, "", None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    lines = delivered(spark)
    names = dict(zip(HEADER, sanitize_names(HEADER)))
    lines.drop("file_name", "arrived_at").withColumnsRenamed(names).write.parquet(f"{path}/report_lines.parquet")
    lines.select("file_id", "file_name", "arrived_at").distinct().write.parquet(f"{path}/landing_files.parquet")
    users = [(*user, datetime.datetime(2022, 1, 1)) for user in USERS]
    spark.createDataFrame(users, "user_id long, email string, name string, user_type string, created_at timestamp") \
         .write.parquet(f"{path}/app_users.parquet")
    return path


def test_products_as_of(spark, folder):
    def at(moment):
        return {r.product_key: r.Category for r in batch.products_as_of(spark, folder, moment).collect()}

    first = {"TOP1001-MS1": "Top", "SET2002-LS2": "Set", "UNKNOWN_SKUS3": "Dress"}
    assert at(None) == at(str(T0)) == first
    assert first | {"TOP1001-MS1": "Blouse"} == {k: v for k, v in at(str(T1)).items() if k in first}
    assert at("2022-04-01") == {}


def test_orders_as_of(spark, folder):
    def at(moment):
        return {r.Order_ID: (r["index"], r.Status) for r in batch.orders_as_of(spark, folder, moment).collect()}

    assert at(None) == {"A1": (0, "Pending"), "A2": (2, "Shipped"), "A3": (3, "Cancelled"), "A4": (5, "Shipped"),
                        "UNKNOWN_ORDER_ID": (4, "Shipped - In Transit")}
    assert at(str(T1))["A1"] == (6, "Delivered")
    assert at("2022-04-01") == {}


def test_quarantined_lines_name_their_rules(spark, folder):
    got = {r["index"]: (r.file_id, r.ingestion_timestamp, r.failed_rules)
           for r in batch.quarantine_bad_lines(spark, folder).collect()}
    assert got == {3: (1, T0, ["rule4", "rule5"]), 4: (1, T0, ["rule1", "rule2", "rule3", "rule4"]),
                   7: (2, T1, ["rule5"])}


def test_alerts_of_bad_files(spark, folder):
    got = {(r.file_id, r.rule): r.failed_share for r in batch.file_quality_alerts(spark, folder).collect()}
    assert got == pytest.approx({(1, "rule1"): 1 / 6, (1, "rule2"): 1 / 6, (1, "rule3"): 1 / 6, (1, "rule4"): 2 / 6,
                                 (1, "rule5"): 1 / 6, (2, "rule5"): 1 / 3})


def test_users_projection_keeps_repeats_and_nulls(spark, folder):
    for _ in range(2):  # the second copy replaces the first
        got = batch.users_projection(spark, folder)
        assert got.columns == ["user_id", "email", "name", "user_type"]
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, USERS))


def test_header_sanitize_lists_columns_in_order(spark, folder):
    rows = batch.header_sanitize(spark, folder).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [r.raw_name for r in rows][:3] == ["index", "Order_ID", "Date"]
    assert all(r.clean_name == r.raw_name for r in rows)
