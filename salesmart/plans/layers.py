"""Bronze and silver: typed, then cleaned, report lines.

Both are pure ``DataFrame -> DataFrame`` functions with no shuffle, shared by
the batch jobs and by every streaming query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import (
    MISSING_DATE,
    fill_blank,
    parse_report_date,
    sanitize_names,
    try_number,
)
from salesmart.operators.history import latest_per_key

# Placeholders silver writes for missing or blank values.
UNKNOWN_ORDER_ID = "UNKNOWN_ORDER_ID"
UNKNOWN_SKU = "UNKNOWN_SKU"
MISSING_FULFILMENT = "MISSING_FULFILMENT"


def bronze(delivered: DataFrame, clock: Column | None = None,
           keep_file_name: bool = False) -> DataFrame:
    """Type the raw report lines of delivered files.

    ``delivered`` carries the report's raw header names (all strings) plus
    ``file_id`` and ``arrived_at``.  Header names are sanitized (two names
    that collide are refused), the date is parsed from ``MM-dd-yy`` and three
    numbers are cast; malformed values become NULL and are counted by the
    quality rules instead of failing the job.  ``ingestion_timestamp`` is the
    clock that orders all change capture: by default the file's arrival.
    With ``keep_file_name`` the delivered file's name is kept as the last
    column, for stored tables that report per file.
    """
    df = delivered.toDF(*sanitize_names(delivered.columns))
    stamp = clock if clock is not None else F.col("arrived_at")
    df = df.withColumns({
        "Date": parse_report_date(F.col("Date")),
        "Qty": try_number(F.col("Qty"), "int"),
        "Amount": try_number(F.col("Amount"), "double"),
        "index": try_number(F.col("index"), "bigint"),
        "ingestion_timestamp": stamp,
    })
    report_cols = [c for c in df.columns
                   if c not in ("file_id", "file_name", "arrived_at", "ingestion_timestamp")]
    tail = ["file_id", "ingestion_timestamp"] + (["file_name"] if keep_file_name else [])
    return df.select(*[F.col(f"`{c}`") for c in report_cols], *tail)


def silver(bronze_rows: DataFrame) -> DataFrame:
    """Fill, trim and date-split bronze rows; no row is dropped.

    Blank ids and SKUs become placeholders, a missing date becomes
    1900-01-01, missing quantity and amount become 0.  ``Order_ID``, ``SKU``
    and ``Fulfilment`` are trimmed of spaces (tabs survive); other text is
    kept exactly as delivered.
    """
    filled = bronze_rows.withColumns({
        "Order_ID": F.trim(fill_blank(F.col("Order_ID"), UNKNOWN_ORDER_ID)),
        "SKU": F.trim(fill_blank(F.col("SKU"), UNKNOWN_SKU)),
        "Fulfilment": F.trim(fill_blank(F.col("Fulfilment"), MISSING_FULFILMENT)),
        "Date": F.coalesce(F.col("Date"), F.lit(MISSING_DATE).cast("date")),
        "Qty": F.coalesce(F.col("Qty"), F.lit(0)),
        "Amount": F.coalesce(F.col("Amount"), F.lit(0.0)),
    })
    return with_date_parts(filled)


def with_date_parts(rows: DataFrame) -> DataFrame:
    """Rows with the year, month and day of their date as last columns."""
    return rows.drop("Year", "Month", "Day").withColumns({
        "Year": F.year("Date"),
        "Month": F.month("Date"),
        "Day": F.dayofmonth("Date"),
    })


# Columns that can't break a tie, by the column that settles them: the stamps are
# equal in all rows that tie, the parts of a date in all with the same date.
SETTLED = {"": ["file_id", "ingestion_timestamp"], "Date": ["Year", "Month", "Day"]}


def _latest_rows(silver_rows: DataFrame, key: str, order: list[Column], columns: tuple[str, ...]) -> DataFrame:
    """The latest row per key, with the given columns only (all if none is given)."""
    if not columns:
        return latest_per_key(silver_rows, [key], order)
    # settled columns go where they cost the comparison nothing
    settled = [c for later in SETTLED.values() for c in later]
    others = [c for c in ("", *silver_rows.columns) if c not in settled]
    names = [c for o in others for c in (o, *SETTLED.get(o, [])) if c]
    first = silver_rows.select(*[F.col(f"`{c}`") for c in names])
    return latest_per_key(first, [key], order, columns)


def lines_current(silver_rows: DataFrame, *columns: str) -> DataFrame:
    """The latest delivered version of every report line.

    A line is identified by its ``index``.  The latest version is the one
    with the latest ``ingestion_timestamp``, then the greater ``file_id``.
    Lines without an index cannot be matched across deliveries, so each such
    row stands for itself and is kept.  Naming the ``columns`` that are needed
    keeps the others out of the shuffle where they can't decide a tie.
    """
    # a line is delivered a few times at most, so sorting before the shuffle would thin out little
    keyed = silver_rows.where(F.col("index").isNotNull()).repartition("index")
    latest = _latest_rows(keyed, "index", [
        F.col("ingestion_timestamp").desc(), F.col("file_id").desc()], columns)
    alone = silver_rows.where(F.col("index").isNull())
    return latest.unionByName(alone.select(*[F.col(f"`{c}`") for c in latest.columns]))


def orders_current(silver_rows: DataFrame, *columns: str) -> DataFrame:
    """Current state per ``Order_ID`` (type 1): its latest silver row.

    Latest by ``ingestion_timestamp``, then greater ``index`` (NULL lowest),
    then greater ``file_id``.  Multi-line orders collapse to one row, and all
    rows without an id collapse into the placeholder id.  ``columns`` as for
    :func:`lines_current`.
    """
    return _latest_rows(silver_rows, "Order_ID", [
        F.col("ingestion_timestamp").desc(),
        F.col("index").desc_nulls_last(),
        F.col("file_id").desc()], columns)


ORDERS_CURRENT_COLUMNS = ["Order_ID", "index", "Status", "Date", "Qty", "Amount",
                          "file_id", "ingestion_timestamp"]
