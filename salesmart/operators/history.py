"""Change capture: current state (type 1) and full history (type 2).

Both operators are batch DataFrame functions.  They are deterministic and
depend only on the rows they are given, never on the order rows arrive in, so
the incremental warehouse can call them on any grouping of deliveries and get
the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "__START_AT"
END = "__END_AT"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def whole_row_order(df: DataFrame, descending: bool = True) -> list[Column]:
    """Sort orders over every column, in column order, NULL lowest.

    Used as the last tie-break between rows that agree on the business
    ordering, so the surviving row never depends on physical row order.
    """
    if descending:
        return [F.col(f"`{c}`").desc_nulls_last() for c in df.columns]
    return [F.col(f"`{c}`").asc_nulls_first() for c in df.columns]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row that sorts first under ``order`` (type 1).

    ``order`` lists sort expressions, e.g. ``[F.col("ts").desc()]``.  The
    whole row, descending, breaks any remaining tie, so the choice never
    depends on the physical order of rows.

    With ``columns`` only these are returned.  Rows are compared column by
    column, so columns behind the last of these can't change the result: rows
    that agree up to there give the same values.  They are neither read nor
    shuffled, however long they are.  The ``row_number() == 1`` filter
    lets Spark insert a partial group limit before the shuffle, so a hot key
    (such as the placeholder for missing ids) is thinned on the map side.
    """
    deciding = df if columns is None else df.select(
        *[F.col(f"`{c}`") for c in df.columns[:max(map(df.columns.index, columns)) + 1]])
    w = Window.partitionBy(*_cols(keys)).orderBy(*order, *whole_row_order(deciding))
    latest = df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    return latest.select(*[F.col(f"`{c}`") for c in columns or df.columns])


def scd2_versions(events: DataFrame, keys: Sequence[str], sequence: str,
                  tracked: Sequence[str], tie_break: Sequence[str],
                  keep: Sequence[str] | None = None) -> DataFrame:
    """Build type 2 versions from change events.

    1. Per key and sequence value one event survives: the greatest by
       ``tie_break`` (code-point order, NULL lowest).
    2. In sequence order, the first survivor and every survivor whose
       ``tracked`` columns differ null-safely from the previous survivor open
       a version.  Its sequence value is ``__START_AT``; the next version's
       start is ``__END_AT`` (NULL for the open version).

    NULL is an ordinary key value; a NULL sequence value sorts first.  An
    unchanged redelivery adds nothing and a late event splits the version it
    falls into, because versions are always rebuilt from the events.  The
    events are shuffled once, by key, which serves both steps; each key's group
    in the ordering windows holds one row per sequence value (per delivery, for
    the warehouse's dimensions).
    """
    keys = list(keys)
    keep = list(keep) if keep is not None else list(dict.fromkeys([*tracked, *keys]))
    # One survivor per key and sequence value: the maximum of a struct that
    # leads with the tie-break columns (structs compare field by field, NULL
    # lowest).
    rest = [c for c in events.columns if c not in (*keys, sequence, *tie_break)]
    packed = F.struct(*[F.col(f"`{c}`").alias(f"__{i}")
                        for i, c in enumerate([*tie_break, *rest])])
    names = [*tie_break, *rest]
    survivors = (events.repartition(*_cols(keys)).groupBy(*_cols(keys), F.col(sequence))
                       .agg(F.max(packed).alias("__e"))
                       .select(*_cols(keys), F.col(sequence),
                               *[F.col(f"__e.__{i}").alias(c) for i, c in enumerate(names)]))
    in_order = Window.partitionBy(*_cols(keys)).orderBy(F.col(sequence).asc_nulls_first())
    same = [F.col(f"`{c}`").eqNullSafe(F.lag(F.col(f"`{c}`")).over(in_order))
            for c in tracked]
    unchanged = same[0]
    for s in same[1:]:
        unchanged = unchanged & s
    first = F.row_number().over(in_order) == 1
    opened = survivors.withColumn("__opens", first | ~unchanged).where("__opens")
    return (opened
            .withColumn(START, F.col(sequence))
            .withColumn(END, F.lead(F.col(sequence)).over(in_order))
            .select(*[F.col(f"`{c}`") for c in keep], START, END))


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.where(F.col(END).isNull())


def versions_as_of(history: DataFrame, at: Column) -> DataFrame:
    """The versions valid at an instant: start at or before it, end after."""
    return history.where((F.col(START) <= at)
                         & (F.col(END).isNull() | (F.col(END) > at)))
