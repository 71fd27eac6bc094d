"""The landing folder: CSV sales reports delivered over time.

A landing folder can be seen two ways:

- as tables: a *listing* (one row per delivered file: ``file_id``,
  ``file_name``, ``arrived_at``) and the *lines* of every file, each carrying
  the ``file_id`` it came in, with header names in snake case;
- as files: CSV files whose modification time is the arrival time (see
  ``salesmart.streaming.files``).

Both are turned into the same "as delivered" shape, with the seller report's
own header names, before bronze sanitizes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header names of the seller's sales report, in report order, keyed by the
# snake-case names the landing tables use.  Note the trailing space in
# "Sales Channel ".
REPORT_HEADER = {
    "index": "index",
    "order_id": "Order ID",
    "order_date": "Date",
    "status": "Status",
    "fulfilment": "Fulfilment",
    "sales_channel": "Sales Channel ",
    "ship_service_level": "ship-service-level",
    "style": "Style",
    "sku": "SKU",
    "category": "Category",
    "size": "Size",
    "qty": "Qty",
    "currency": "currency",
    "amount": "Amount",
    "ship_city": "ship-city",
    "ship_state": "ship-state",
    "ship_postal_code": "ship-postal-code",
    "ship_country": "ship-country",
    "promotion_ids": "promotion-ids",
    "b2b": "B2B",
}


def report_schema(columns: list[str] | None = None) -> T.StructType:
    """All-string schema of a delivered CSV file, under its raw header names."""
    names = columns if columns is not None else list(REPORT_HEADER.values())
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/landing_files.parquet")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/report_lines.parquet")


def as_delivered(lines: DataFrame) -> DataFrame:
    """Rename landing-table columns to the report's raw header names.

    Columns the report does not know pass through under their own name.
    """
    return lines.select(
        *[F.col(c).alias(REPORT_HEADER.get(c, c)) for c in lines.columns])


def delivered_lines(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Every delivered line, raw headers, with its file's name and arrival.

    The listing has one row per file, so the join keeps each line once.  Spark
    (with AQE) broadcasts the listing when it is small and shuffles otherwise.
    """
    files = listing.select("file_id", "file_name", "arrived_at")
    return as_delivered(lines).join(files, "file_id", "inner")
