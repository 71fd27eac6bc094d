"""Expected-result SQL (DuckDB dialect) for the batch jobs.

Each constant states, in plain SQL over the raw tables ``landing_files``,
``report_lines`` and ``app_users``, what one job in ``salesmart.jobs.batch``
returns.  The tests run both and compare.  The shared common table
expressions spell out bronze, silver, the latest line versions, the four
type 2 dimensions and the fact the same way the Spark code does:

- casts guard with patterns so that DuckDB's more lenient parsing (one-digit
  months, ``'1.0'`` as an integer) matches Spark's strict one;
- keys use ``||``, which gives NULL when any part is NULL;
- money is summed as ``DECIMAL(38,6)`` and returned as a double;
- timestamps are returned without a zone, as UTC wall-clock time.
"""

from __future__ import annotations

# Bronze column order, shared with the Spark layer.
BRONZE_COLUMNS = [
    "index", "Order_ID", "Date", "Status", "Fulfilment", "Sales_Channel_",
    "ship-service-level", "Style", "SKU", "Category", "Size", "Qty", "currency",
    "Amount", "ship-city", "ship-state", "ship-postal-code", "ship-country",
    "promotion-ids", "B2B", "file_id", "ingestion_timestamp",
]
SILVER_COLUMNS = BRONZE_COLUMNS + ["Year", "Month", "Day"]

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _q(name: str) -> str:
    return '"' + name + '"'


def _int_text(expr: str, sql_type: str) -> str:
    t = f"trim({expr}, {_WS})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS {sql_type}) END)"


def _double_text(expr: str) -> str:
    t = f"trim({expr}, {_WS})"
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({t}, '{pattern}') THEN try_cast({t} AS DOUBLE) END)"


def _report_date(expr: str) -> str:
    d = f"trim(replace({expr}, '\"', ''), ' ')"
    iso = f"'20' || substr({d}, 7, 2) || '-' || substr({d}, 1, 2) || '-' || substr({d}, 4, 2)"
    return (f"(CASE WHEN regexp_full_match({d}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({iso}, '%Y-%m-%d') AS DATE) END)")


def _fill(col: str, default: str) -> str:
    return (f"trim(CASE WHEN {_q(col)} IS NULL OR trim({_q(col)}) = '' "
            f"THEN '{default}' ELSE {_q(col)} END)")


def _desc_all(cols: list[str]) -> str:
    return ", ".join(f"{_q(c)} DESC NULLS LAST" for c in cols)


def _money(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(38,6))) AS DOUBLE)"


def _scd2(name: str, source: str, key: str, tie: list[str], tracked: list[str],
          out: list[str]) -> str:
    """Type 2 versions from an event CTE, as three more CTEs."""
    pick = (f"{name}_pick AS (SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {_q(key)}, ingestion_timestamp ORDER BY {_desc_all(tie)}) AS __rn "
            f"FROM {source}) WHERE __rn = 1)")
    same = " AND ".join(
        f"({_q(c)} IS NOT DISTINCT FROM lag({_q(c)}) OVER __w)" for c in tracked)
    opens = (f"{name}_open AS (SELECT * FROM (SELECT *, (row_number() OVER __w = 1) OR NOT "
             f"({same}) AS __opens FROM {name}_pick WINDOW __w AS (PARTITION BY {_q(key)} "
             f"ORDER BY ingestion_timestamp ASC NULLS FIRST)) WHERE __opens)")
    cols = ", ".join(_q(c) for c in out)
    final = (f"{name} AS (SELECT {cols}, ingestion_timestamp AS __START_AT, "
             f"lead(ingestion_timestamp) OVER (PARTITION BY {_q(key)} "
             f"ORDER BY ingestion_timestamp ASC NULLS FIRST) AS __END_AT FROM {name}_open)")
    return ",\n".join([pick, opens, final])


_BRONZE_SELECT = ",\n    ".join([
    f"{_int_text('r.\"index\"', 'BIGINT')} AS \"index\"",
    'r.order_id AS "Order_ID"',
    f"{_report_date('r.order_date')} AS \"Date\"",
    'r.status AS "Status"',
    'r.fulfilment AS "Fulfilment"',
    'r.sales_channel AS "Sales_Channel_"',
    'r.ship_service_level AS "ship-service-level"',
    'r.style AS "Style"',
    'r.sku AS "SKU"',
    'r.category AS "Category"',
    'r.size AS "Size"',
    f"{_int_text('r.qty', 'INTEGER')} AS \"Qty\"",
    'r.currency AS "currency"',
    f"{_double_text('r.amount')} AS \"Amount\"",
    'r.ship_city AS "ship-city"',
    'r.ship_state AS "ship-state"',
    'r.ship_postal_code AS "ship-postal-code"',
    'r.ship_country AS "ship-country"',
    'r.promotion_ids AS "promotion-ids"',
    'r.b2b AS "B2B"',
    'r.file_id AS "file_id"',
    "l.arrived_at AT TIME ZONE 'UTC' AS \"ingestion_timestamp\"",
])

_DATE_FILLED = "coalesce(\"Date\", DATE '1900-01-01')"

BASE_CTES = f"""WITH
bronze AS (
  SELECT
    {_BRONZE_SELECT}
  FROM report_lines r JOIN landing_files l ON r.file_id = l.file_id
),
silver AS (
  SELECT * REPLACE (
      {_fill("Order_ID", "UNKNOWN_ORDER_ID")} AS "Order_ID",
      {_fill("SKU", "UNKNOWN_SKU")} AS "SKU",
      {_fill("Fulfilment", "MISSING_FULFILMENT")} AS "Fulfilment",
      {_DATE_FILLED} AS "Date",
      coalesce("Qty", 0) AS "Qty",
      coalesce("Amount", 0.0) AS "Amount"),
    CAST(year({_DATE_FILLED}) AS INTEGER) AS "Year",
    CAST(month({_DATE_FILLED}) AS INTEGER) AS "Month",
    CAST(day({_DATE_FILLED}) AS INTEGER) AS "Day"
  FROM bronze
),
lines_current AS (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY "index" ORDER BY ingestion_timestamp DESC,
      file_id DESC, {_desc_all(SILVER_COLUMNS)}) AS __rn
    FROM silver WHERE "index" IS NOT NULL) WHERE __rn = 1
  UNION ALL BY NAME
  SELECT * FROM silver WHERE "index" IS NULL
),
orders_current AS (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY "Order_ID" ORDER BY ingestion_timestamp DESC,
      "index" DESC NULLS LAST, file_id DESC, {_desc_all(SILVER_COLUMNS)}) AS __rn
    FROM silver) WHERE __rn = 1
),
product_events AS (
  SELECT *, substr("SKU", 1, 4) AS "ProductCode", substr("SKU", 5, 3) AS "Line",
    "SKU" || "Style" AS product_key
  FROM (SELECT DISTINCT "SKU", "Style", "Category", "Size", ingestion_timestamp FROM silver)
),
{_scd2("dim_product", "product_events", "product_key", ["SKU", "Style", "Category", "Size"],
       ["SKU", "Style", "Category", "Size", "ProductCode", "Line"],
       ["SKU", "Style", "Category", "Size", "ProductCode", "Line", "product_key"])},
location_events AS (
  SELECT *, "ShipState" || '_' || "ShipCountry" || '_' || "ShipPostalCode" AS location_key
  FROM (SELECT DISTINCT "ship-state" AS "ShipState", "ship-postal-code" AS "ShipPostalCode",
          "ship-country" AS "ShipCountry", ingestion_timestamp FROM silver)
),
{_scd2("dim_location", "location_events", "location_key",
       ["ShipState", "ShipPostalCode", "ShipCountry"],
       ["ShipState", "ShipPostalCode", "ShipCountry"],
       ["ShipState", "ShipPostalCode", "ShipCountry", "location_key"])},
channel_events AS (
  SELECT *, "salesChannel" || '_' || "fulfilmentType" || '_' || "servicelevel" AS "channelKey"
  FROM (SELECT DISTINCT "Sales_Channel_" AS "salesChannel", "Fulfilment" AS "fulfilmentType",
          "ship-service-level" AS "servicelevel", ingestion_timestamp FROM silver)
),
{_scd2("dim_sales_channel", "channel_events", "channelKey",
       ["salesChannel", "fulfilmentType", "servicelevel"],
       ["salesChannel", "fulfilmentType", "servicelevel"],
       ["salesChannel", "fulfilmentType", "servicelevel", "channelKey"])},
status_events AS (
  SELECT "orderStatus",
    CASE WHEN "orderStatus" IN ('Shipped', 'Delivered', 'Expedited') THEN 'Completed'
         WHEN "orderStatus" IN ('Cancelled', 'Returned') THEN 'Rejected'
         ELSE 'Pending' END AS "StatusCategory",
    "orderStatus" AS status_key, ingestion_timestamp
  FROM (SELECT DISTINCT "Status" AS "orderStatus", ingestion_timestamp FROM silver)
),
{_scd2("dim_order_status", "status_events", "status_key", ["orderStatus"],
       ["orderStatus", "StatusCategory"], ["orderStatus", "StatusCategory", "status_key"])},
dim_time AS (
  SELECT "Date", CAST(day("Date") AS INTEGER) AS "Day", CAST(month("Date") AS INTEGER) AS "Month",
    CAST(quarter("Date") AS INTEGER) AS "Quarter", CAST(year("Date") AS INTEGER) AS "Year",
    CAST(weekofyear("Date") AS INTEGER) AS "Week", strftime("Date", '%Y%m%d') AS "TimeKey"
  FROM (SELECT DISTINCT "Date" FROM silver)
),
fact AS (
  SELECT * FROM (
    SELECT "Order_ID" AS "SalesKey", "SKU" || "Style" AS "ProductKey",
      strftime("Date", '%Y%m%d') AS "TimeKey",
      "ship-state" || '_' || "ship-country" || '_' || "ship-postal-code" AS "LocationKey",
      "Sales_Channel_" || '_' || "Fulfilment" || '_' || "ship-service-level" AS "SalesChannelKey",
      "Status" AS "OrderStatusKey", "Qty", "Amount", ingestion_timestamp
    FROM silver)
  WHERE "ProductKey" IS NOT NULL AND "LocationKey" IS NOT NULL
    AND "SalesChannelKey" IS NOT NULL AND "OrderStatusKey" IS NOT NULL
),
summary AS (
  SELECT "Category", "Date", CAST(sum("Qty") AS BIGINT) AS "TotalQty",
    {_money('"Amount"')} AS "TotalAmount", count("Order_ID") AS "OrderCount"
  FROM silver GROUP BY ALL
)
"""

_FACT_COLS = '"SalesKey", "ProductKey", "TimeKey", "LocationKey", "SalesChannelKey", "OrderStatusKey", "Qty", "Amount"'

BRONZE_INGEST_SQL = BASE_CTES + "SELECT * FROM bronze"

ORDERS_CURRENT_UPSERT_SQL = BASE_CTES + (
    'SELECT "Order_ID", "index", "Status", "Date", "Qty", "Amount", file_id, ingestion_timestamp '
    "FROM orders_current")

SALES_SUMMARY_RUNNING_SQL = BASE_CTES + "SELECT * FROM summary"

DIM_PRODUCT_HISTORY_SQL = BASE_CTES + "SELECT * FROM dim_product"
DIM_LOCATION_HISTORY_SQL = BASE_CTES + "SELECT * FROM dim_location"
DIM_SALES_CHANNEL_HISTORY_SQL = BASE_CTES + "SELECT * FROM dim_sales_channel"
DIM_ORDER_STATUS_HISTORY_SQL = BASE_CTES + "SELECT * FROM dim_order_status"
DIM_TIME_BUILD_SQL = BASE_CTES + "SELECT * FROM dim_time"
FACT_SALES_BUILD_SQL = BASE_CTES + f"SELECT {_FACT_COLS} FROM fact"

CURRENT_PRODUCTS_SQL = BASE_CTES + (
    'SELECT product_key, "SKU", "Style", "Category", "Size", "ProductCode", "Line", __START_AT '
    "FROM dim_product WHERE __END_AT IS NULL")

REPORT_TOP_CATEGORIES_SQL = BASE_CTES + """
SELECT p."Category", CAST(sum(f."Qty") AS BIGINT) AS "Total_Qty"
FROM fact f JOIN dim_product p ON f."ProductKey" = p.product_key
WHERE p.__END_AT IS NULL AND p."Category" IS NOT NULL
GROUP BY p."Category" ORDER BY "Total_Qty" DESC, p."Category" ASC LIMIT 5"""

_STATE_REVENUE = f"""
state_revenue AS (
  SELECT l."ShipState" AS "State", {_money('f."Amount"')} AS "Revenue"
  FROM fact f JOIN dim_location l ON f."LocationKey" = l.location_key
  WHERE l.__END_AT IS NULL AND l."ShipState" IS NOT NULL GROUP BY l."ShipState")"""

REPORT_REVENUE_BY_STATE_SQL = BASE_CTES + "," + _STATE_REVENUE + """
SELECT * FROM state_revenue ORDER BY "Revenue" DESC, "State" ASC LIMIT 10"""

STATE_REVENUE_SHARE_SQL = BASE_CTES + "," + _STATE_REVENUE + f"""
SELECT "State", "Revenue",
  CASE WHEN (SELECT {_money('"Revenue"')} FROM state_revenue) <> 0
       THEN "Revenue" / (SELECT {_money('"Revenue"')} FROM state_revenue) END AS share
FROM state_revenue"""

_MONTHLY = f"""
monthly AS (
  SELECT t."Year", t."Month", {_money('f."Amount"')} AS "Monthly_Revenue"
  FROM fact f JOIN dim_time t ON f."TimeKey" = t."TimeKey" GROUP BY t."Year", t."Month")"""

REPORT_MONTHLY_REVENUE_SQL = BASE_CTES + "," + _MONTHLY + """
SELECT * FROM monthly ORDER BY "Year", "Month\""""

MONTHLY_REVENUE_GROWTH_SQL = BASE_CTES + "," + _MONTHLY + """
SELECT m."Year", m."Month", m."Monthly_Revenue", p."Monthly_Revenue" AS prev_revenue,
  CASE WHEN p."Monthly_Revenue" <> 0
       THEN 100.0 * (m."Monthly_Revenue" - p."Monthly_Revenue") / abs(p."Monthly_Revenue") END
       AS growth_pct
FROM monthly m LEFT JOIN monthly p
  ON p."Year" * 12 + p."Month" + 1 = m."Year" * 12 + m."Month"
ORDER BY m."Year", m."Month\""""

WEEKLY_REVENUE_SQL = BASE_CTES + f"""
SELECT t."Year", t."Week", {_money('f."Amount"')} AS "Revenue", count(*) AS lines
FROM fact f JOIN dim_time t ON f."TimeKey" = t."TimeKey" GROUP BY t."Year", t."Week\""""

REPORT_ORDERS_BY_STATUS_SQL = BASE_CTES + """
SELECT o."orderStatus", count(f."SalesKey") AS "TotalOrders"
FROM fact f JOIN dim_order_status o ON f."OrderStatusKey" = o.status_key
WHERE o.__END_AT IS NULL
GROUP BY o."orderStatus" ORDER BY "TotalOrders" DESC, o."orderStatus" ASC LIMIT 10"""

REVENUE_BY_SALES_CHANNEL_SQL = BASE_CTES + f"""
SELECT c."salesChannel", c."fulfilmentType", c."servicelevel",
  {_money('f."Amount"')} AS "Revenue", count(*) AS lines
FROM fact f JOIN dim_sales_channel c ON f."SalesChannelKey" = c."channelKey"
WHERE c.__END_AT IS NULL GROUP BY ALL"""

REVENUE_ROLLUP_MONTH_CATEGORY_SQL = BASE_CTES + f"""
SELECT t."Year", t."Month", p."Category",
  CAST(bit_count(CAST(grouping(t."Year", t."Month", p."Category") AS INTEGER)) AS INTEGER) AS level,
  {_money('f."Amount"')} AS "Revenue", CAST(sum(f."Qty") AS BIGINT) AS units
FROM fact f JOIN dim_time t ON f."TimeKey" = t."TimeKey"
  JOIN dim_product p ON f."ProductKey" = p.product_key AND p.__END_AT IS NULL
GROUP BY ROLLUP (t."Year", t."Month", p."Category")"""

CATEGORY_UNITS_AS_OF_SALE_SQL = BASE_CTES + """
SELECT p."Category", CAST(sum(f."Qty") AS BIGINT) AS "Total_Qty"
FROM fact f JOIN dim_product p ON f."ProductKey" = p.product_key
  AND f.ingestion_timestamp >= p.__START_AT
  AND (p.__END_AT IS NULL OR f.ingestion_timestamp < p.__END_AT)
WHERE p."Category" IS NOT NULL GROUP BY p."Category\""""

SKU_CATEGORY_CHANGES_SQL = BASE_CTES + """
SELECT * FROM (
  SELECT product_key, __START_AT AS changed_at,
    lag("Category") OVER w AS from_category, "Category" AS to_category,
    lag("Size") OVER w AS from_size, "Size" AS to_size, row_number() OVER w AS __n
  FROM dim_product WHERE product_key IS NOT NULL
  WINDOW w AS (PARTITION BY product_key ORDER BY __START_AT))
WHERE __n > 1"""

NEW_PRODUCTS_PER_MONTH_SQL = BASE_CTES + """
SELECT CAST(year(first_seen) AS INTEGER) AS "Year",
  CAST(month(first_seen) AS INTEGER) AS "Month", count(*) AS new_products
FROM (SELECT product_key, min(__START_AT) AS first_seen FROM dim_product
      WHERE product_key IS NOT NULL GROUP BY product_key)
GROUP BY ALL"""

PRODUCT_KEY_COLLISIONS_SQL = BASE_CTES + """
SELECT "SKU" || "Style" AS product_key, count(*) AS pairs
FROM (SELECT DISTINCT "SKU", "Style" FROM silver WHERE "SKU" IS NOT NULL AND "Style" IS NOT NULL)
GROUP BY 1 HAVING count(*) > 1"""

UNMATCHED_FACT_KEYS_SQL = BASE_CTES + """
, k AS (
  SELECT "SKU" || "Style" AS p, "Status" AS s,
    "Sales_Channel_" || '_' || "Fulfilment" || '_' || "ship-service-level" AS c,
    "ship-state" || '_' || "ship-country" || '_' || "ship-postal-code" AS l
  FROM silver)
SELECT 'product_key' AS reason, count(*) FILTER (WHERE p IS NULL) AS lines FROM k
UNION ALL SELECT 'location_key', count(*) FILTER (WHERE l IS NULL) FROM k
UNION ALL SELECT 'channelKey', count(*) FILTER (WHERE c IS NULL) FROM k
UNION ALL SELECT 'status_key', count(*) FILTER (WHERE s IS NULL) FROM k
UNION ALL SELECT 'any', count(*) FILTER (WHERE p IS NULL OR s IS NULL OR c IS NULL OR l IS NULL) FROM k"""

SUMMARY_FACT_RECONCILIATION_SQL = BASE_CTES + f"""
, s AS (SELECT "Date", CAST(sum("TotalQty") AS BIGINT) AS summary_qty,
          {_money('"TotalAmount"')} AS summary_amount,
          CAST(sum("OrderCount") AS BIGINT) AS summary_lines FROM summary GROUP BY "Date"),
f AS (SELECT "TimeKey", CAST(sum("Qty") AS BIGINT) AS fact_qty, {_money('"Amount"')} AS fact_amount,
          count(*) AS fact_lines FROM fact GROUP BY "TimeKey")
SELECT s."Date", summary_qty, summary_amount, summary_lines,
  CAST(coalesce(fact_qty, 0) AS BIGINT) AS fact_qty, coalesce(fact_amount, 0.0) AS fact_amount,
  CAST(coalesce(fact_lines, 0) AS BIGINT) AS fact_lines,
  CAST(summary_lines - coalesce(fact_lines, 0) AS BIGINT) AS dropped_lines
FROM s LEFT JOIN f ON strftime(s."Date", '%Y%m%d') = f."TimeKey\""""

TOP_SKUS_PER_STATE_SQL = BASE_CTES + """
SELECT state, CAST(rank AS INTEGER) AS rank, "SKU", units FROM (
  SELECT "ship-state" AS state, "SKU", CAST(sum("Qty") AS BIGINT) AS units,
    row_number() OVER (PARTITION BY "ship-state" ORDER BY sum("Qty") DESC, "SKU" ASC) AS rank
  FROM lines_current WHERE "ship-state" IS NOT NULL GROUP BY "ship-state", "SKU")
WHERE rank <= 3"""

SKU_DAILY_UNITS_SQL = BASE_CTES + f"""
SELECT "SKU", "Date", CAST(sum("Qty") AS BIGINT) AS units, count(*) AS lines,
  {_money('"Amount"')} AS amount
FROM lines_current GROUP BY "SKU", "Date\""""

DISTINCT_ORDERS_PER_DAY_SQL = BASE_CTES + """
SELECT "Date", count(DISTINCT CASE WHEN "Order_ID" <> 'UNKNOWN_ORDER_ID' THEN "Order_ID" END)
  AS orders, count(*) AS lines
FROM lines_current GROUP BY "Date\""""

REJECTION_RATE_BY_CATEGORY_SQL = BASE_CTES + """
SELECT "Category", count(*) AS lines,
  count(*) FILTER (WHERE "Status" IN ('Cancelled', 'Returned')) AS rejected_lines,
  count(*) FILTER (WHERE "Status" IN ('Cancelled', 'Returned')) / count(*) AS rejection_rate
FROM lines_current GROUP BY "Category\""""

PROMOTION_CODE_USAGE_SQL = BASE_CTES + f"""
SELECT code AS promotion_code, count(*) AS lines, {_money('"Amount"')} AS amount
FROM (SELECT DISTINCT __line, code, "Amount" FROM (
        SELECT row_number() OVER () AS __line, "Amount",
          unnest(string_split("promotion-ids", ',')) AS raw_code
        FROM lines_current WHERE "promotion-ids" IS NOT NULL),
      LATERAL (SELECT trim(raw_code) AS code) WHERE code <> '')
GROUP BY code"""

SIZE_MIX_BY_CATEGORY_SQL = BASE_CTES + """
SELECT "Category", "Size", units,
  CASE WHEN sum(units) OVER (PARTITION BY "Category") <> 0
       THEN units / sum(units) OVER (PARTITION BY "Category") END AS share
FROM (SELECT "Category", "Size", CAST(sum("Qty") AS BIGINT) AS units
      FROM lines_current GROUP BY "Category", "Size")"""

STATUS_CATEGORY_MIX_BY_MONTH_SQL = BASE_CTES + f"""
SELECT "Year", "Month",
  CASE WHEN "Status" IN ('Shipped', 'Delivered', 'Expedited') THEN 'Completed'
       WHEN "Status" IN ('Cancelled', 'Returned') THEN 'Rejected' ELSE 'Pending' END
    AS "StatusCategory",
  count(*) AS lines, {_money('"Amount"')} AS amount
FROM lines_current GROUP BY ALL"""

ORDER_TOTALS_SQL = BASE_CTES + f"""
SELECT "Order_ID", count(*) AS lines, CAST(sum("Qty") AS BIGINT) AS units,
  {_money('"Amount"')} AS amount, min("Date") AS order_date
FROM lines_current GROUP BY "Order_ID\""""

PENDING_ORDER_AGING_SQL = BASE_CTES + """
SELECT "Order_ID", "Status", "Date",
  CAST(date_diff('day', "Date",
    CAST((SELECT max(arrived_at) FROM landing_files) AT TIME ZONE 'UTC' AS DATE)) AS INTEGER)
    AS age_days
FROM orders_current
WHERE "Order_ID" <> 'UNKNOWN_ORDER_ID'
  AND ("Status" IS NULL OR "Status" NOT IN
       ('Shipped', 'Delivered', 'Expedited', 'Cancelled', 'Returned'))"""

EXACT_MEDIAN_AMOUNT_BY_CATEGORY_SQL = BASE_CTES + """
SELECT "Category", count(*) AS n, quantile_disc("Amount", 0.5) AS median_amount
FROM lines_current WHERE "Category" IS NOT NULL GROUP BY "Category\""""

BASKET_PAIRS_SQL = BASE_CTES + """
, items AS (SELECT DISTINCT "Order_ID", "SKU" FROM lines_current
            WHERE "Order_ID" <> 'UNKNOWN_ORDER_ID' AND "SKU" <> 'UNKNOWN_SKU')
SELECT a."SKU" AS sku_a, b."SKU" AS sku_b, count(*) AS orders
FROM items a JOIN items b ON a."Order_ID" = b."Order_ID" AND a."SKU" < b."SKU"
GROUP BY 1, 2 HAVING count(*) >= 3"""

CATEGORY_REVENUE_MOVING_AVG_SQL = BASE_CTES + """
SELECT "Category", "Date", "TotalAmount",
  avg("TotalAmount") OVER (PARTITION BY "Category" ORDER BY "Date"
    RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS ma7_amount
FROM summary WHERE "Category" IS NOT NULL"""

_RULES = {
    "rule1": '"Order_ID" IS NOT NULL',
    "rule2": '"SKU" IS NOT NULL',
    "rule3": '"Date" IS NOT NULL',
    "rule4": '"Qty" IS NOT NULL AND "Qty" > 0',
    "rule5": '"Amount" IS NOT NULL AND "Amount" > 0',
}

BRONZE_QUALITY_METRICS_SQL = BASE_CTES + "\nUNION ALL\n".join(
    f"SELECT '{r}' AS rule, count(*) FILTER (WHERE coalesce({p}, false)) AS passed, "
    f"count(*) FILTER (WHERE NOT coalesce({p}, false)) AS failed FROM bronze"
    for r, p in _RULES.items())

QUALITY_FLAG_ROWS_SQL = BASE_CTES + "SELECT \"index\", file_id, \"Order_ID\", " + ", ".join(
    f"coalesce({p}, false) AS {r}" for r, p in _RULES.items()) + " FROM bronze"

QUALITY_METRICS_PER_FILE_SQL = BASE_CTES + "\nUNION ALL\n".join(
    f"SELECT b.file_id, l.file_name, l.arrived_at AT TIME ZONE 'UTC' AS arrived_at, '{r}' AS rule, "
    f"count(*) FILTER (WHERE coalesce({p}, false)) AS passed, "
    f"count(*) FILTER (WHERE NOT coalesce({p}, false)) AS failed "
    f"FROM bronze b JOIN landing_files l ON b.file_id = l.file_id "
    f"GROUP BY b.file_id, l.file_name, l.arrived_at"
    for r, p in _RULES.items())

UNPARSABLE_VALUES_SQL = f"""
SELECT column_name, raw_value, count(*) AS occurrences FROM (
  SELECT 'order_date' AS column_name, order_date AS raw_value FROM report_lines
    WHERE order_date IS NOT NULL AND {_report_date('order_date')} IS NULL
  UNION ALL SELECT 'qty', qty FROM report_lines
    WHERE qty IS NOT NULL AND {_int_text('qty', 'INTEGER')} IS NULL
  UNION ALL SELECT 'amount', amount FROM report_lines
    WHERE amount IS NOT NULL AND {_double_text('amount')} IS NULL
  UNION ALL SELECT 'index', "index" FROM report_lines
    WHERE "index" IS NOT NULL AND {_int_text('"index"', 'BIGINT')} IS NULL)
GROUP BY ALL"""

DUPLICATE_LINE_REPORT_SQL = """
WITH idx AS (
  SELECT r.file_id, trim(r."index") AS i, l.arrived_at
  FROM report_lines r JOIN landing_files l ON r.file_id = l.file_id WHERE r."index" IS NOT NULL),
first_seen AS (SELECT i, min(arrived_at) AS first_at FROM idx GROUP BY i),
redelivered AS (SELECT idx.file_id, count(*) FILTER (WHERE first_at < arrived_at) AS n
                FROM idx JOIN first_seen USING (i) GROUP BY idx.file_id),
counts AS (SELECT file_id, count(*) AS lines FROM report_lines GROUP BY file_id),
distinct_rows AS (SELECT file_id, count(*) AS d FROM (SELECT DISTINCT * FROM report_lines)
                  GROUP BY file_id)
SELECT l.file_id, l.file_name, l.arrived_at AT TIME ZONE 'UTC' AS arrived_at,
  coalesce(c.lines, 0) AS lines,
  coalesce(c.lines, 0) - coalesce(d.d, 0) AS duplicate_lines,
  coalesce(r.n, 0) AS redelivered_lines
FROM landing_files l LEFT JOIN counts c USING (file_id) LEFT JOIN distinct_rows d USING (file_id)
  LEFT JOIN redelivered r USING (file_id)"""

LATE_LINES_BY_FILE_SQL = BASE_CTES + """
, b AS (SELECT file_id, ingestion_timestamp,
          date_diff('day', "Date", CAST(ingestion_timestamp AS DATE)) AS late
        FROM bronze)
SELECT file_id, min(ingestion_timestamp) AS arrived_at, count(*) AS lines,
  count(*) FILTER (WHERE late > 7) AS late_lines, CAST(max(late) AS INTEGER) AS max_lateness_days
FROM b GROUP BY file_id"""

LANDING_FILE_INVENTORY_SQL = BASE_CTES + """
, per_file AS (SELECT file_id, count(*) AS lines, count(DISTINCT "index") AS distinct_indexes,
                 min("Date") AS min_date, max("Date") AS max_date FROM bronze GROUP BY file_id)
SELECT l.file_id, l.file_name, l.arrived_at AT TIME ZONE 'UTC' AS arrived_at,
  coalesce(p.lines, 0) AS lines,
  coalesce(p.distinct_indexes, 0) AS distinct_indexes, p.min_date, p.max_date
FROM landing_files l LEFT JOIN per_file p USING (file_id)"""

LINE_STATUS_HISTORY_SQL = BASE_CTES + ", line_events AS (SELECT DISTINCT \"index\", \"Status\", " \
    "ingestion_timestamp FROM silver WHERE \"index\" IS NOT NULL),\n" + _scd2(
        "line_history", "line_events", "index", ["Status"], ["Status"], ["index", "Status"]) + \
    "\nSELECT * FROM line_history"

STATUS_TRANSITION_COUNTS_SQL = BASE_CTES + f"""
, rows AS (SELECT DISTINCT * FROM silver WHERE "index" IS NOT NULL),
seq AS (SELECT lag("Status") OVER w AS from_status, "Status" AS to_status,
          row_number() OVER w AS __n
        FROM rows WINDOW w AS (PARTITION BY "index" ORDER BY ingestion_timestamp, file_id,
          {", ".join(f'{_q(c)} ASC NULLS FIRST' for c in SILVER_COLUMNS)}))
SELECT from_status, to_status, count(*) AS transitions FROM seq
WHERE __n > 1 AND from_status IS DISTINCT FROM to_status GROUP BY ALL"""

STATE_SPELLING_VARIANTS_SQL = """
SELECT lower(trim(ship_state)) AS normalized_state,
  list_sort(list(DISTINCT ship_state)) AS variants, count(*) AS lines
FROM report_lines WHERE ship_state IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT ship_state) >= 2"""

_EMAIL_OK = ("coalesce(regexp_full_match(email, "
             "'[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}'), false)")

USERS_EMAIL_VALIDITY_SQL = f"SELECT user_id, email, {_EMAIL_OK} AS valid_email FROM app_users"

USERS_EMAIL_SUMMARY_SQL = f"""
SELECT user_type, count(user_id) AS total_count,
  count(*) FILTER (WHERE {_EMAIL_OK}) AS count_valid_emails
FROM app_users GROUP BY user_type"""

USERS_CURRENT_SQL = """
SELECT user_id, email, name, user_type, created_at AT TIME ZONE 'UTC' AS created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST,
    email DESC NULLS LAST, user_type DESC NULLS LAST, name DESC NULLS LAST) AS __rn
  FROM app_users WHERE user_id IS NOT NULL) WHERE __rn = 1"""

USERS_EMAIL_DOMAIN_COUNTS_SQL = f"""
SELECT lower(split_part(email, '@', -1)) AS domain, count(*) AS records,
  count(DISTINCT user_id) AS users
FROM app_users WHERE {_EMAIL_OK} GROUP BY 1"""

SALES_WIDE_TABLE_SQL = BASE_CTES + """
SELECT f."SalesKey", t."Date", t."Year", t."Quarter", t."Month", t."Week", p."SKU", p."Style", p."Category",
  p."Size", l."ShipState", l."ShipPostalCode", l."ShipCountry", c."salesChannel", c."fulfilmentType",
  c."servicelevel", s."orderStatus", s."StatusCategory", f."Qty", f."Amount"
FROM fact f
JOIN dim_time t ON f."TimeKey" = t."TimeKey"
JOIN dim_product p ON f."ProductKey" = p.product_key AND p."__END_AT" IS NULL
JOIN dim_location l ON f."LocationKey" = l.location_key AND l."__END_AT" IS NULL
JOIN dim_sales_channel c ON f."SalesChannelKey" = c."channelKey" AND c."__END_AT" IS NULL
JOIN dim_order_status s ON f."OrderStatusKey" = s.status_key AND s."__END_AT" IS NULL"""

MONTHLY_REVENUE_AS_REPORTED_SQL = BASE_CTES + f"""
, known AS (
  SELECT d.as_of, s.*, row_number() OVER (PARTITION BY d.as_of, "index" ORDER BY ingestion_timestamp DESC,
    file_id DESC, {_desc_all(SILVER_COLUMNS)}) AS __rn
  FROM silver s JOIN (SELECT DISTINCT arrived_at AT TIME ZONE 'UTC' AS as_of FROM landing_files) d
    ON s.ingestion_timestamp <= d.as_of)
SELECT as_of, "Year", "Month", count(*) AS lines, {_money('"Amount"')} AS revenue
FROM known WHERE __rn = 1 OR "index" IS NULL GROUP BY ALL"""

ORDERS_CHANGED_BY_LAST_DELIVERY_SQL = BASE_CTES + f"""
, earlier AS (
  SELECT *, row_number() OVER (PARTITION BY "Order_ID" ORDER BY ingestion_timestamp DESC,
    "index" DESC NULLS LAST, file_id DESC, {_desc_all(SILVER_COLUMNS)}) AS __rn
  FROM silver WHERE ingestion_timestamp < (SELECT max(ingestion_timestamp) FROM silver))
SELECT n."Order_ID", CASE WHEN o."Order_ID" IS NULL THEN 'new' ELSE 'changed' END AS change,
  n."Status", n."Date", n."Qty", n."Amount", o."Status" AS "old_Status", o."Date" AS "old_Date",
  o."Qty" AS "old_Qty", o."Amount" AS "old_Amount"
FROM orders_current n LEFT JOIN (SELECT * FROM earlier WHERE __rn = 1) o ON n."Order_ID" = o."Order_ID"
WHERE n."Order_ID" <> 'UNKNOWN_ORDER_ID' AND (o."Order_ID" IS NULL
  OR (n."Status", n."Date", n."Qty", n."Amount") IS DISTINCT FROM (o."Status", o."Date", o."Qty", o."Amount"))"""

SILVER_SALES_SQL = BASE_CTES + "SELECT * FROM silver"

FACT_SALES_KEYS_SQL = BASE_CTES + """
SELECT "Order_ID" AS "SalesKey", "SKU" || "Style" AS "ProductKey",
  strftime("Date", '%Y%m%d') AS "TimeKey",
  "ship-state" || '_' || "ship-country" || '_' || "ship-postal-code" AS "LocationKey",
  "Sales_Channel_" || '_' || "Fulfilment" || '_' || "ship-service-level" AS "SalesChannelKey",
  "Status" AS "OrderStatusKey", "Qty", "Amount"
FROM silver"""

CHANGE_FEED_CURRENT_SQL = """
SELECT user_id, ts, event_id, event_type, value FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC,
    user_id DESC NULLS LAST, ts DESC NULLS LAST, event_id DESC NULLS LAST,
    event_type DESC NULLS LAST, value DESC NULLS LAST) AS __rn
  FROM events) WHERE __rn = 1"""

CHANGE_FEED_HISTORY_SQL = "WITH feed AS (SELECT user_id, ts AS ingestion_timestamp, event_id, " \
    "event_type FROM events),\n" + _scd2("feed_history", "feed", "user_id", ["event_id", "event_type"],
                                         ["event_type"], ["user_id", "event_type"]) + \
    "\nSELECT * FROM feed_history"

ORACLES = {
    "bronze_ingest": BRONZE_INGEST_SQL,
    "orders_current_upsert": ORDERS_CURRENT_UPSERT_SQL,
    "sales_summary_running": SALES_SUMMARY_RUNNING_SQL,
    "dim_product_history": DIM_PRODUCT_HISTORY_SQL,
    "dim_location_history": DIM_LOCATION_HISTORY_SQL,
    "dim_sales_channel_history": DIM_SALES_CHANNEL_HISTORY_SQL,
    "dim_order_status_history": DIM_ORDER_STATUS_HISTORY_SQL,
    "dim_time_build": DIM_TIME_BUILD_SQL,
    "fact_sales_build": FACT_SALES_BUILD_SQL,
    "current_products": CURRENT_PRODUCTS_SQL,
    "report_top_categories": REPORT_TOP_CATEGORIES_SQL,
    "report_revenue_by_state": REPORT_REVENUE_BY_STATE_SQL,
    "state_revenue_share": STATE_REVENUE_SHARE_SQL,
    "report_monthly_revenue": REPORT_MONTHLY_REVENUE_SQL,
    "monthly_revenue_growth": MONTHLY_REVENUE_GROWTH_SQL,
    "weekly_revenue": WEEKLY_REVENUE_SQL,
    "report_orders_by_status": REPORT_ORDERS_BY_STATUS_SQL,
    "revenue_by_sales_channel": REVENUE_BY_SALES_CHANNEL_SQL,
    "revenue_rollup_month_category": REVENUE_ROLLUP_MONTH_CATEGORY_SQL,
    "category_units_as_of_sale": CATEGORY_UNITS_AS_OF_SALE_SQL,
    "sku_category_changes": SKU_CATEGORY_CHANGES_SQL,
    "new_products_per_month": NEW_PRODUCTS_PER_MONTH_SQL,
    "product_key_collisions": PRODUCT_KEY_COLLISIONS_SQL,
    "unmatched_fact_keys": UNMATCHED_FACT_KEYS_SQL,
    "summary_fact_reconciliation": SUMMARY_FACT_RECONCILIATION_SQL,
    "top_skus_per_state": TOP_SKUS_PER_STATE_SQL,
    "sku_daily_units": SKU_DAILY_UNITS_SQL,
    "distinct_orders_per_day": DISTINCT_ORDERS_PER_DAY_SQL,
    "rejection_rate_by_category": REJECTION_RATE_BY_CATEGORY_SQL,
    "promotion_code_usage": PROMOTION_CODE_USAGE_SQL,
    "size_mix_by_category": SIZE_MIX_BY_CATEGORY_SQL,
    "status_category_mix_by_month": STATUS_CATEGORY_MIX_BY_MONTH_SQL,
    "order_totals": ORDER_TOTALS_SQL,
    "pending_order_aging": PENDING_ORDER_AGING_SQL,
    "exact_median_amount_by_category": EXACT_MEDIAN_AMOUNT_BY_CATEGORY_SQL,
    "basket_pairs": BASKET_PAIRS_SQL,
    "category_revenue_moving_avg": CATEGORY_REVENUE_MOVING_AVG_SQL,
    "bronze_quality_metrics": BRONZE_QUALITY_METRICS_SQL,
    "quality_flag_rows": QUALITY_FLAG_ROWS_SQL,
    "quality_metrics_per_file": QUALITY_METRICS_PER_FILE_SQL,
    "unparsable_values": UNPARSABLE_VALUES_SQL,
    "duplicate_line_report": DUPLICATE_LINE_REPORT_SQL,
    "late_lines_by_file": LATE_LINES_BY_FILE_SQL,
    "landing_file_inventory": LANDING_FILE_INVENTORY_SQL,
    "line_status_history": LINE_STATUS_HISTORY_SQL,
    "status_transition_counts": STATUS_TRANSITION_COUNTS_SQL,
    "state_spelling_variants": STATE_SPELLING_VARIANTS_SQL,
    "users_email_validity": USERS_EMAIL_VALIDITY_SQL,
    "users_email_summary": USERS_EMAIL_SUMMARY_SQL,
    "users_current": USERS_CURRENT_SQL,
    "users_email_domain_counts": USERS_EMAIL_DOMAIN_COUNTS_SQL,
    "silver_sales": SILVER_SALES_SQL,
    "sales_wide_table": SALES_WIDE_TABLE_SQL,
    "monthly_revenue_as_reported": MONTHLY_REVENUE_AS_REPORTED_SQL,
    "orders_changed_by_last_delivery": ORDERS_CHANGED_BY_LAST_DELIVERY_SQL,
    "fact_sales_keys": FACT_SALES_KEYS_SQL,
    "change_feed_current": CHANGE_FEED_CURRENT_SQL,
    "change_feed_history": CHANGE_FEED_HISTORY_SQL,
}


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over the raw tables registered as views."""
    return dict(ORACLES)
