"""A hand-sized landing folder: nine report lines in two deliveries.

Every value is made up for the tests.  The rows exercise redelivery with a
new status and category, a two-line order, padded ids, blanks, malformed
values, a late business date and NULL key parts.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

T0 = datetime.datetime(2022, 5, 1, 8, 0, 0)
T1 = datetime.datetime(2022, 5, 2, 8, 0, 0)

HEADER = ["index", "Order ID", "Date", "Status", "Fulfilment", "Sales Channel ",
          "ship-service-level", "Style", "SKU", "Category", "Size", "Qty", "Amount",
          "ship-state", "ship-postal-code", "ship-country"]

BATCH_0 = [
    ("0", "A1", "04-30-22", "Pending", "Merchant", "Web", "Standard", "S1", "TOP1001-M", "Top", "M", "1", "100.00", "North", "1001", "XX"),
    ("1", "A2", "04-30-22", "Shipped", "Platform", "Web", "Expedited", "S2", "SET2002-L", "Set", "L", "2", "250.50", "South", "2002", "XX"),
    ("2", "A2", "04-30-22", "Shipped", "Platform", "Web", "Expedited", "S1", "TOP1001-M", "Top", "M", "1", "100.00", "South", "2002", "XX"),
    ("3", " A3 ", "05-01-22", "Cancelled", None, "Web", "Standard", "S2", " SET2002-L ", "Set", "L", "0", None, "North", "1001", "XX"),
    ("4", None, "not-a-date", "Shipped - In Transit", "Merchant", "Web", "Standard", "S3", None, "Dress", "S", "n/a", "40.00", "North", "1001", "XX"),
    ("5", "A4", "05-01-22", "Shipped", "Merchant", "Web", "Standard", "S1", "TOP1001-M", "Top", "M", "3", "300.00", None, "1001", "XX"),
]
BATCH_1 = [
    ("6", "A1", "04-30-22", "Delivered", "Merchant", "Web", "Standard", "S1", "TOP1001-M", "Blouse", "M", "1", "100.00", "North", "1001", "XX"),
    ("7", "A5", "01-01-22", "Returned", "Platform", "Web", "Expedited", "S2", "SET2002-L", "Set", "L", "4", "-20.00", "South", "2002", "XX"),
    ("8", " ", "05-02-22", "Shipped", "Merchant", "Web", "Standard", None, "CAP3003-S", None, "S", "1", "15.00", "North", "1001", "XX"),
]


def delivered(spark: SparkSession) -> DataFrame:
    """The nine lines as delivered: raw headers, file id and arrival."""
    rows = [(*r, 1, "batch_0.csv", T0) for r in BATCH_0] + \
           [(*r, 2, "batch_1.csv", T1) for r in BATCH_1]
    schema = ", ".join(f"`{h}` string" for h in HEADER) + \
        ", file_id long, file_name string, arrived_at timestamp"
    return spark.createDataFrame(rows, schema)
