"""Streaming jobs: incremental reads and windowed reports over bronze.

Every job runs a Structured Streaming query with ``availableNow``: it
processes whatever arrived since its checkpoint, then stops.  Results go to
Parquet file sinks, whose commit log makes each batch's output visible
exactly once even if the job is stopped and rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import exact_sum, money_sum, utc_date
from salesmart.operators.history import latest_per_key
from salesmart.plans.layers import silver
from salesmart.sources.landing import REPORT_HEADER
from salesmart.streaming.files import landing_stream, table_stream

LANDING_COLUMNS = {raw: name for name, raw in REPORT_HEADER.items()}


DONE_SCHEMA = "batch_id long, path string"


def write_batch_once(batch: DataFrame, batch_id: int, output_dir: str) -> None:
    """Write one micro-batch so that a replay never doubles it.

    The rows go to a fresh attempt folder; a row naming the folder is then
    appended to ``_done``.  Readers take one finished attempt per batch, so a
    replayed batch (or the leftovers of a stopped one) is never read twice.
    """
    path = f"{output_dir}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"
    batch.write.parquet(path)
    (batch.sparkSession.createDataFrame([(batch_id, path)], DONE_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{output_dir}/_done"))


def read_batches(spark: SparkSession, output_dir: str, schema) -> DataFrame:
    """The finished batches written by ``write_batch_once``, one attempt each."""
    try:
        done = spark.read.schema(DONE_SCHEMA).parquet(f"{output_dir}/_done")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    paths = [r[0] for r in done.groupBy("batch_id").agg(F.min("path")).select("min(path)").collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def drain(stream: DataFrame, checkpoint: str, output_dir: str,
          output_mode: str = "append") -> DataFrame:
    """Run ``stream`` until it has caught up; return the rows this run wrote.

    Each run writes to its own ``output_dir`` while the checkpoint (and so
    the record of what was already read) is shared between runs.  Rerunning
    a stopped run with the same folder completes it without duplicates.
    """
    spark = stream.sparkSession
    q = (stream.writeStream.outputMode(output_mode)
         .foreachBatch(lambda df, bid: write_batch_once(df, bid, output_dir))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_batches(spark, output_dir, stream.schema)


def new_landing_lines(spark: SparkSession, landing_dir: str, checkpoint: str,
                      output_dir: str, null_value: str = "") -> DataFrame:
    """Lines of the landing files not read by an earlier run, once each.

    Columns carry the landing-table names plus ``file_id``, ``file_name``
    and ``arrived_at``.  Files read by an earlier run never return, even when
    a later file repeats their lines; a run with no new file returns nothing.
    """
    raw = landing_stream(spark, landing_dir, null_value=null_value, files_per_batch=None)
    named = raw.select(*[F.col(f"`{c}`").alias(LANDING_COLUMNS.get(c, c)) for c in raw.columns])
    return drain(named, checkpoint, output_dir)


def new_table_rows(spark: SparkSession, table_dir: str, checkpoint: str,
                   output_dir: str, columns: Sequence[str] = ()) -> DataFrame:
    """Rows appended to a stored table since the previous run, once each.

    Naming the ``columns`` that are needed keeps the others from being read and written.
    """
    schema = spark.read.parquet(table_dir).schema
    rows = table_stream(spark, table_dir, schema)
    return drain(rows.select(*[F.col(f"`{c}`") for c in columns or rows.columns]), checkpoint, output_dir)


def _per_hour(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.window("ingestion_timestamp", "1 hour").alias("w"))
                .agg(F.count(F.lit(1)).alias("lines"), money_sum(F.col("Amount")).alias("revenue"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "lines", "revenue"))


def hourly_arrival_revenue(spark: SparkSession, bronze_dir: str, checkpoint: str,
                           output_dir: str, open_hours: bool = False) -> DataFrame:
    """Revenue and lines per one-hour window of arrival (UTC), streaming.

    A watermark on the arrival stamp bounds the state; each window is written
    to ``output_dir`` once, when a later file moves the watermark past its end.
    Runs share that folder, and every run returns all windows written so far.
    With ``open_hours`` the result also has the hours that are still filling up,
    as they stand; these are not written.
    """
    schema = spark.read.parquet(bronze_dir).schema
    rows = silver(table_stream(spark, bronze_dir, schema)).withWatermark(
        "ingestion_timestamp", "0 seconds")
    closed = drain(_per_hour(rows), checkpoint, output_dir)
    if not open_hours:
        return closed
    closed_end = closed.agg(F.max("window_end")).scalar()
    tail = spark.read.parquet(bronze_dir).where(
        closed_end.isNull() | (F.col("ingestion_timestamp") >= closed_end))
    return closed.unionByName(_per_hour(silver(tail)))


def late_order_counts(spark: SparkSession, bronze_dir: str, checkpoint: str,
                      output_dir: str, days: int = 7) -> DataFrame:
    """Per arrival day: lines, lines more than ``days`` late, unparsed dates.

    An update-mode aggregate: every micro-batch writes the new totals of the
    days it touched, tagged with the batch id; the latest row per day is the
    current count.  A replayed batch writes identical rows.
    """
    schema = spark.read.parquet(bronze_dir).schema
    rows = table_stream(spark, bronze_dir, schema)
    day = utc_date(F.col("ingestion_timestamp"))
    counts = (rows.groupBy(day.alias("arrival_date"))
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.count_if(F.col("Date").isNotNull()
                                  & (F.datediff(day, F.col("Date")) > days)).alias("late_lines"),
                       F.count_if(F.col("Date").isNull()).alias("unparsed_dates")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("__batch", F.lit(batch_id).cast("long")) \
             .write.mode("append").parquet(output_dir)

    q = (counts.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    log = spark.read.parquet(output_dir)
    return latest_per_key(log, ["arrival_date"], [F.col("__batch").desc()]).drop("__batch")


DAYS_SCHEMA = "ingestion_timestamp timestamp, Date date, lines long, revenue decimal(38,6)"


def daily_revenue_watermarked(spark: SparkSession, bronze_dir: str, checkpoint: str,
                              output_dir: str, lateness_days: int = 3) -> DataFrame:
    """Revenue per order date; a day closes ``lateness_days`` after the newest date.

    The watermark a delivery meets is the newest order date of all deliveries
    that arrived strictly before it, minus the allowance.  Its rows for days
    older than that are dropped: those days are closed.  The result lists the
    closed days: those older than the watermark after the last delivery.

    Bronze files may have been written in any order and read in any grouping,
    so nothing is dropped while reading.  The stream keeps totals per delivery
    and day, once for each batch, and the watermarks are put against these
    totals in arrival order.
    """
    rows = silver(table_stream(spark, bronze_dir, spark.read.parquet(bronze_dir).schema))

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("ingestion_timestamp", "Date").agg(
            F.count(F.lit(1)).alias("lines"), exact_sum(F.col("Amount")).alias("revenue"))
        write_batch_once(totals, batch_id, output_dir)

    q = (rows.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    days = read_batches(spark, output_dir, DAYS_SCHEMA)
    deliveries = days.groupBy("ingestion_timestamp").agg(F.max("Date").alias("newest"))
    earlier = Window.orderBy("ingestion_timestamp").rowsBetween(Window.unboundedPreceding, -1)  # a row per delivery
    marks = deliveries.select("ingestion_timestamp", F.date_sub(F.max("newest").over(earlier), lateness_days).alias("mark"))
    closed_before = F.date_sub(deliveries.agg(F.max("newest")).scalar(), lateness_days)
    return (days.join(marks, "ingestion_timestamp")
                .where((F.col("mark").isNull() | (F.col("Date") >= F.col("mark"))) & (F.col("Date") < closed_before))
                .groupBy("Date").agg(F.sum("lines").alias("lines"), F.sum("revenue").cast("double").alias("revenue")))
