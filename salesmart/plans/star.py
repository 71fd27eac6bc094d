"""The star schema: four type 2 dimensions, the date dimension and the fact.

A ``Dimension`` describes one dimension once: how its attributes come out of
silver, how its key is built, which columns break ties and which judge a
change.  The same description builds the dimension's history and the fact's
foreign key, so the two key expressions cannot drift apart.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import calendar_parts, concat_key, status_category, time_key
from salesmart.operators.history import END, START, current_versions, scd2_versions

SEQUENCE = "ingestion_timestamp"


@dataclass(frozen=True)
class Dimension:
    """A type 2 dimension fed by silver rows."""

    name: str
    key: str
    # attribute name -> silver column it is taken from (names kept exactly)
    source: dict[str, str]
    # key expression; its argument maps an attribute name to a column
    key_expr: Callable[[Callable[[str], Column]], Column]
    # derived attributes computed from the source attributes
    derived: dict[str, Callable[[], Column]]
    tie_break: tuple[str, ...]
    tracked: tuple[str, ...]
    output: tuple[str, ...]
    # whether rows without a key have a history of their own
    null_key: bool = True

    def attributes(self, silver_rows: DataFrame) -> DataFrame:
        """Silver rows projected to this dimension's source attributes."""
        return silver_rows.select(
            *[F.col(f"`{src}`").alias(attr) for attr, src in self.source.items()],
            F.col(SEQUENCE))

    def events(self, silver_rows: DataFrame) -> DataFrame:
        """Distinct change events: attributes and stamp, with derived columns.

        The distinct runs as a partial aggregation on the map side, so a hot
        product or state is reduced to one row per delivery before any
        shuffle.
        """
        ev = self.attributes(silver_rows).distinct()
        keyed = ev.withColumns({k: f() for k, f in self.derived.items()}) \
                  .withColumn(self.key, self.key_expr(_col))
        return keyed if self.null_key else keyed.where(_col(self.key).isNotNull())

    def history(self, events: DataFrame) -> DataFrame:
        """Versions with ``__START_AT`` and ``__END_AT`` from change events."""
        keep = [c for c in self.output if c not in (START, END)]
        return scd2_versions(events, [self.key], SEQUENCE, self.tracked,
                             self.tie_break, keep=keep)

    def fact_key(self) -> Column:
        """The same key, computed on a silver row."""
        return self.key_expr(lambda attr: _col(self.source[attr]))


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


PRODUCT = Dimension(
    name="dim_product",
    key="product_key",
    source={"SKU": "SKU", "Style": "Style", "Category": "Category", "Size": "Size"},
    # SKU immediately followed by Style, with no separator.
    key_expr=lambda c: concat_key([c("SKU"), c("Style")]),
    derived={
        "ProductCode": lambda: F.substring("SKU", 1, 4),
        "Line": lambda: F.substring("SKU", 5, 3),
    },
    tie_break=("SKU", "Style", "Category", "Size"),
    tracked=("SKU", "Style", "Category", "Size", "ProductCode", "Line"),
    output=("SKU", "Style", "Category", "Size", "ProductCode", "Line",
            "product_key", START, END),
)

LOCATION = Dimension(
    name="dim_location",
    key="location_key",
    source={"ShipState": "ship-state", "ShipPostalCode": "ship-postal-code",
            "ShipCountry": "ship-country"},
    # state, country, postal code: not the column order.
    key_expr=lambda c: concat_key([c("ShipState"), c("ShipCountry"), c("ShipPostalCode")], "_"),
    derived={},
    tie_break=("ShipState", "ShipPostalCode", "ShipCountry"),
    tracked=("ShipState", "ShipPostalCode", "ShipCountry"),
    output=("ShipState", "ShipPostalCode", "ShipCountry", "location_key", START, END),
)

SALES_CHANNEL = Dimension(
    name="dim_sales_channel",
    key="channelKey",
    source={"salesChannel": "Sales_Channel_", "fulfilmentType": "Fulfilment",
            "servicelevel": "ship-service-level"},
    key_expr=lambda c: concat_key([c("salesChannel"), c("fulfilmentType"), c("servicelevel")], "_"),
    derived={},
    tie_break=("salesChannel", "fulfilmentType", "servicelevel"),
    tracked=("salesChannel", "fulfilmentType", "servicelevel"),
    output=("salesChannel", "fulfilmentType", "servicelevel", "channelKey", START, END),
)

ORDER_STATUS = Dimension(
    name="dim_order_status",
    key="status_key",
    source={"orderStatus": "Status"},
    key_expr=lambda c: c("orderStatus"),
    derived={"StatusCategory": lambda: status_category(F.col("orderStatus"))},
    tie_break=("orderStatus",),
    tracked=("orderStatus", "StatusCategory"),
    output=("orderStatus", "StatusCategory", "status_key", START, END),
)

DIMENSIONS = (PRODUCT, LOCATION, SALES_CHANNEL, ORDER_STATUS)

# Fact column that carries each dimension's key.
FACT_KEY_COLUMN = {
    "dim_product": "ProductKey",
    "dim_order_status": "OrderStatusKey",
    "dim_sales_channel": "SalesChannelKey",
    "dim_location": "LocationKey",
}

FACT_COLUMNS = ["SalesKey", "ProductKey", "TimeKey", "LocationKey",
                "SalesChannelKey", "OrderStatusKey", "Qty", "Amount"]

DIM_TIME_COLUMNS = ["Date", "Day", "Month", "Quarter", "Year", "Week", "TimeKey"]


def dimension_history(dim: Dimension, silver_rows: DataFrame) -> DataFrame:
    """A dimension's full type 2 history from silver rows."""
    return dim.history(dim.events(silver_rows))


def dates_of(silver_rows: DataFrame) -> DataFrame:
    """Distinct filled order dates."""
    return silver_rows.select("Date").distinct()


def dim_time(dates: DataFrame) -> DataFrame:
    """Calendar attributes and the ``yyyyMMdd`` key of each date."""
    return dates.withColumns(calendar_parts(F.col("Date"))) \
                .withColumn("TimeKey", time_key(F.col("Date"))) \
                .select(*DIM_TIME_COLUMNS)


def sale_month() -> Column:
    """Year and month of a fact line as one number, by which the stored fact is partitioned."""
    return F.substring("TimeKey", 1, 6).cast("int")


def fact_keys(silver_rows: DataFrame) -> DataFrame:
    """Silver lines with their six keys and two measures, before resolution."""
    return silver_rows.select(
        F.col("Order_ID").alias("SalesKey"),
        PRODUCT.fact_key().alias("ProductKey"),
        time_key(F.col("Date")).alias("TimeKey"),
        LOCATION.fact_key().alias("LocationKey"),
        SALES_CHANNEL.fact_key().alias("SalesChannelKey"),
        ORDER_STATUS.fact_key().alias("OrderStatusKey"),
        F.col("Qty"), F.col("Amount"))


def unresolved_keys(keys: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    """The different keys of fact lines that no open dimension version has: ``column, key``.

    Each key is looked up once, however many lines carry it.
    """
    dims = [dim for dim in DIMENSIONS if dim.name in histories]
    used = F.explode(F.array(*[F.struct(F.lit(FACT_KEY_COLUMN[dim.name]).alias("column"), F.col(FACT_KEY_COLUMN[dim.name]).alias("key"))
                               for dim in dims]))
    known = [current_versions(histories[dim.name]).select(F.lit(FACT_KEY_COLUMN[dim.name]).alias("column"), _col(dim.key).alias("key"))
             for dim in dims]
    return (keys.select(used.alias("used")).select("used.*").where("key IS NOT NULL").distinct()
                .join(reduce(DataFrame.unionAll, known), ["column", "key"], "left_anti"))


def resolve_fact(keys: DataFrame, histories: dict[str, DataFrame],
                 dates: DataFrame | None = None, unresolved: DataFrame | None = None) -> DataFrame:
    """Keep fact lines whose keys all match an open dimension version.

    Lines are dropped by the keys that match none, which are few or none at all,
    while the product and location dimensions grow with the data.  Given the
    ``unresolved`` keys as a stored table, Spark sees that they are few and sends
    them to the lines; otherwise they are found here.  No lookup can multiply fact rows.
    """
    fact = keys
    unresolved = unresolved if unresolved is not None else unresolved_keys(keys, histories)
    for dim in DIMENSIONS:
        if dim.name not in histories:
            continue
        col = FACT_KEY_COLUMN[dim.name]
        unknown = unresolved.where(F.col("column") == col).select(F.col("key").alias(col))
        fact = fact.where(F.col(col).isNotNull()).join(unknown, col, "left_anti")
    if dates is not None:
        fact = fact.join(dim_time(dates).select("TimeKey"), "TimeKey", "left_semi")
    return fact.select(*FACT_COLUMNS)


def fact_sales(silver_rows: DataFrame, histories: dict[str, DataFrame] | None = None,
               dates: DataFrame | None = None) -> DataFrame:
    """The sales fact: one row per silver line whose keys all resolve.

    With ``histories`` the keys are resolved against the given dimensions'
    open versions (the incremental warehouse passes its stored tables).
    Without, the dimensions are the ones built from these same silver rows,
    where every non-NULL key has exactly one open version and every date is
    in the date dimension by construction; resolution then reduces to a NULL
    check, a single pass with no join and no shuffle.
    """
    keys = fact_keys(silver_rows)
    if histories is None:
        resolved = keys
        for col in FACT_KEY_COLUMN.values():
            resolved = resolved.where(F.col(col).isNotNull())
        return resolved.select(*FACT_COLUMNS)
    return resolve_fact(keys, histories, dates)
