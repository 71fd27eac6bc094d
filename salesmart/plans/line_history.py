"""Status history of individual report lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.history import END, START, whole_row_order
from salesmart.plans.star import Dimension

# Type 2 versions of each report line's status; lines without an index have none.
LINE_STATUS = Dimension(
    name="line_status_history",
    key="index",
    source={"index": "index", "Status": "Status"},
    key_expr=lambda c: c("index"),
    derived={},
    tie_break=("Status",),
    tracked=("Status",),
    output=("index", "Status", START, END),
    null_key=False,
)


def status_transition_counts(silver_rows: DataFrame) -> DataFrame:
    """How often a line's status changes from one delivery to the next.

    Identical rows within one file count once.  Each line's deliveries are
    ordered by stamp, then file, then the whole row; a line has about as many
    rows as deliveries that hold it.  Columns behind the status can't change the
    result, as rows that agree up to there have the same status and stand together.
    They are neither read nor shuffled.
    """
    deciding = silver_rows.columns[:silver_rows.columns.index("Status") + 1]
    rows = (silver_rows.where(F.col("index").isNotNull())
                       .select(*[F.col(f"`{c}`") for c in dict.fromkeys([*deciding, "ingestion_timestamp", "file_id"])])
                       .repartition("index").distinct())
    order = [F.col("ingestion_timestamp").asc(), F.col("file_id").asc(),
             *whole_row_order(rows, descending=False)]
    in_order = Window.partitionBy("index").orderBy(*order)
    steps = rows.select("Status", F.row_number().over(in_order).alias("__n"),
                        F.lag("Status").over(in_order).alias("from_status"))
    return (steps.where((F.col("__n") > 1) & ~F.col("from_status").eqNullSafe(F.col("Status")))
                 .groupBy("from_status", F.col("Status").alias("to_status"))
                 .agg(F.count("*").alias("transitions")))
