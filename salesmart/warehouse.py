"""The incremental sales warehouse: keep every table up to date with new files.

``refresh(spark, landing_dir, warehouse_dir)`` reads the CSV files that
arrived in the landing folder since the last refresh and brings nine tables up
to date:

============================  ==============================================
``bronze_sales``              typed lines; streaming Parquet sink (append)
``dim_product`` ...           four type 2 dimensions
``dim_time``                  one row per order date
``fact_sales``                resolved sales lines, partitioned by month
``sales_summary``             running totals per category and date
``orders_current``            latest row per order (type 1)
============================  ==============================================

It also keeps the status history of every report line (``line_status_history``),
totals per date and dimension key (``sales_totals``) and the quality counts of
every file (``quality_metrics``).

How a refresh works:

- New files go to bronze first.  A second stream then names the new bronze files,
  and one micro-batch updates all other tables from them; each table reads only the
  columns it needs.
- Tables are stored in parts.  Keyed tables are dealt into buckets by a hash of
  their key, and a batch writes only the buckets that its keys fall into; the
  files of the others stay as they are.  The fact and the quality counts have a
  part for each batch.  So have the change events, which are kept since a late
  delivery can split versions; a part is dealt into buckets too.
- A batch becomes visible when one row for each of its parts is appended to
  ``_parts``, in one write.  Readers take the newest row of every part, so all
  tables change together and a half-written batch is never read.

A refresh that stops at any point is finished by running it again: the stream
repeats the batch, whose parts were never published, and skips one that was.
No stored state of a table is ever deleted.

``full_rebuild`` starts a new generation (fresh tables and checkpoints) and
processes every file in one batch; the new generation becomes current only
when it is complete.  ``withdraw_file`` does the same without a file that was
delivered by mistake, and later refreshes skip that file.  Tables depend only on
the arrival stamps of files, not on how files were grouped into runs.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.quality import SALES_RULES, flag_rows, observed_counts, rule_counts, rule_metrics
from salesmart.plans import analytics, star
from salesmart.plans.layers import UNKNOWN_ORDER_ID, bronze, orders_current, silver, with_date_parts
from salesmart.plans.line_history import LINE_STATUS
from salesmart.session import remove_own, with_settings
from salesmart.streaming.files import as_named, landing_stream, table_stream

TABLES = ("bronze_sales", "orders_current", "sales_summary", "dim_product",
          "dim_location", "dim_sales_channel", "dim_order_status", "dim_time",
          "fact_sales")
HISTORIES = (*star.DIMENSIONS, LINE_STATUS)
# Buckets of a keyed table.  A large warehouse wants many: a bucket is what a
# delivery rewrites at least, and a task reads it whole.
BUCKETS = 16
# Orders are long rows, so their buckets are made smaller: a first delivery puts at most
# so many lines into one, which a task can sort in memory.
ORDER_LINES = 600_000
# Bytes of stored lines that a task reads; they take some twenty times as much in memory.
READ_BYTES = 16 << 20
# Bytes of shuffled rows that Spark puts together for one task.  They are short rows, so a
# million of them may come to that; it has to hold and sort them in memory.
SORTED_BYTES = 16 << 20
# Compression of the stored tables, which are mostly text.
CODEC = "zstd"
# Lines of a bronze file at most.  Tasks can't share the lines that a file holds in one
# group, so that a longer one would be sorted whole by one task.
FILE_LINES = 400_000
# Buckets of orders that are settled at the same time.
SETTLED_AT_ONCE = 32
GENERATION = "__generation__"
BUCKET_COUNT = "__buckets__"
ORDER_BUCKET_COUNT = "__order_buckets__"
WITHDRAWN_SCHEMA = "file_id long, generation int"
PARTS_SCHEMA = "generation int, table string, part long, batch long, path string, committed_at timestamp"

# newest path and batch of each part, by generation, table and part
Parts = dict[tuple[int, str, int], tuple[int, str]]


def _parts(spark: SparkSession, root: str) -> Parts:
    """The newest state of every part; as many rows as the tables have parts."""
    try:
        rows = spark.read.schema(PARTS_SCHEMA).parquet(f"{root}/_parts")
    except AnalysisException:
        return {}
    newest = rows.groupBy("generation", "table", "part").agg(F.max(F.struct("batch", "committed_at", "path")).alias("n"))
    return {(r["generation"], r["table"], r["part"]): (r["n"]["batch"], r["n"]["path"]) for r in newest.collect()}


def _publish(spark: SparkSession, root: str, parts: Parts) -> None:
    """Make parts visible, all at once: their rows are one file."""
    now = datetime.datetime.now(datetime.timezone.utc)
    rows = [(*key, *state, now) for key, state in parts.items()]
    spark.createDataFrame(rows, PARTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_parts")


def _generation_of(parts: Parts) -> int | None:
    return max((g for g, table, _ in parts if table == GENERATION), default=None)


def current_generation(spark: SparkSession, root: str) -> int | None:
    """The generation readers see, or None before the first refresh ends."""
    return _generation_of(_parts(spark, root))


def _withdrawals(spark: SparkSession, root: str) -> dict[int, int]:
    """Withdrawn files, each with the first generation built without it."""
    try:
        df = spark.read.schema(WITHDRAWN_SCHEMA).parquet(f"{root}/_withdrawn")
    except AnalysisException:
        return {}
    return dict(df.groupBy("file_id").agg(F.min("generation")).collect())


def _events_of(dim: star.Dimension) -> str:
    return f"events_{dim.name}"


def _define(table: str, rows: DataFrame) -> DataFrame:
    """What a table holds after a first delivery of these silver rows."""
    for dim in HISTORIES:
        if table == dim.name:
            return star.dimension_history(dim, rows).select(*dim.output)
        if table == _events_of(dim):
            return dim.events(rows)
    if table == "orders_current":
        return orders_current(rows)
    if table == "dim_time":
        return star.dim_time(star.dates_of(rows))
    if table == "sales_summary":
        return analytics.exact_summary(rows)
    if table == "fact_sales":
        return star.fact_sales(rows).withColumn("SaleMonth", star.sale_month())
    if table == "sales_totals":
        return analytics.totals_per_date_and_key(star.fact_sales(rows))
    if table == "quality_metrics":
        return _quality(rows, SALES_RULES)
    raise ValueError(f"the warehouse has no table {table}")


def _quality(rows: DataFrame, rules: dict[str, str]) -> DataFrame:
    counts = rule_metrics(rows, rules, group_by=["file_id", "file_name", "ingestion_timestamp"])
    return counts.withColumnRenamed("ingestion_timestamp", "arrived_at")


def _read_parts(spark: SparkSession, base: str, table: str, paths: Iterable[str],
                buckets: Iterable[int] | None = None) -> DataFrame:
    """Parts of a table as one DataFrame, of some buckets if given; an empty one if there are none."""
    paths = list(paths)
    if paths:
        # orders carry all columns of the report, which later files may add to
        rows = (spark.read.option("basePath", f"{base}/{table}").option("mergeSchema", table == "orders_current")
                     .parquet(*paths))
        return (rows if buckets is None else rows.where(F.col("bucket").isin(list(buckets)))).drop("write", "bucket")
    return _define(table, silver(_bronze(spark, base).limit(0)))


def _bronze(spark: SparkSession, base: str) -> DataFrame:
    """The stored lines, with the columns of all files."""
    return spark.read.option("mergeSchema", True).parquet(f"{base}/bronze_sales")


@dataclass
class _Run:
    spark: SparkSession
    landing: str
    root: str
    generation: int
    null_value: str
    files_per_batch: int | None
    on_step: Callable[[str], None] | None
    buckets: int
    multi_line: bool = False
    on_quality: Callable[[dict[str, tuple[int, int]]], None] | None = None
    parts: Parts = field(default_factory=dict)

    @property
    def base(self) -> str:
        return f"{self.root}/g{self.generation}"

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/_checkpoints/{name}"

    def step(self, name: str) -> None:
        if self.on_step:
            self.on_step(name)

    def begin(self) -> None:
        """Know the parts stored so far; the first run of a generation fixes its number of buckets."""
        self.parts = {key: state for key, state in _parts(self.spark, self.root).items() if key[0] == self.generation}
        fixed = [part for _, table, part in self.parts if table == BUCKET_COUNT]
        if fixed:
            self.buckets = fixed[0]
        else:
            _publish(self.spark, self.root, {(self.generation, BUCKET_COUNT, self.buckets): (-1, "")})

    def ingest(self) -> None:
        """Landing CSV files -> bronze_sales."""
        self.step("bronze_sales")
        raw = landing_stream(self.spark, self.landing, null_value=self.null_value,
                             files_per_batch=self.files_per_batch, multi_line=self.multi_line)
        withdrawn = list(_withdrawals(self.spark, self.root))
        if withdrawn:
            raw = raw.where(F.col("file_id").isNull() | ~F.col("file_id").isin(withdrawn))
        lines = bronze(raw, keep_file_name=True)
        if self.on_quality:
            lines = lines.observe("quality", *rule_counts())
        q = (lines.writeStream.format("parquet").option("maxRecordsPerFile", FILE_LINES).option("compression", CODEC)
             .option("checkpointLocation", self.checkpoint("bronze_sales"))
             .trigger(availableNow=True).start(f"{self.base}/bronze_sales"))
        q.awaitTermination()
        for batch in q.recentProgress if self.on_quality else []:
            if "quality" in batch.observedMetrics:
                self.on_quality(observed_counts(batch.observedMetrics["quality"]))

    def upkeep(self) -> None:
        """New bronze rows -> all other tables, one batch at a time."""
        applied = max((batch for batch, _ in self.parts.values()), default=-1)
        stopped: list[Exception] = []

        def update(batch: DataFrame, batch_id: int) -> None:
            if batch_id <= applied:  # published before the stream could note it
                return
            try:
                self.update(batch, batch_id)
            except Exception as e:
                stopped.append(e)
                raise

        path = f"{self.base}/bronze_sales"
        q = (table_stream(self.spark, path, _bronze(self.spark, self.base).schema)
             .select(as_named(F.col("_metadata.file_path")).alias("file")).writeStream.foreachBatch(update).option("checkpointLocation", self.checkpoint("upkeep"))
             .trigger(availableNow=True).start())
        try:
            q.awaitTermination()
        except StreamingQueryException:
            if stopped:
                raise stopped[0] from None
            raise

    # ------------------------------------------------------------ one batch

    def bucket(self, *key: Column) -> Column:
        return F.pmod(F.hash(*key), F.lit(self.buckets))

    def order_buckets(self, rows: DataFrame) -> int:
        """The number of buckets of orders, which the first lines of a generation fix."""
        fixed = [part for _, table, part in self.parts if table == ORDER_BUCKET_COUNT]
        if fixed:
            return fixed[0]
        count = self.buckets
        if not any(table == "orders_current" for _, table, _ in self.parts):
            lines = rows.count()
            while lines > count * ORDER_LINES:
                count *= 2
        return count

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Write the parts that a batch of bronze files changes, then publish them together.

        ``batch`` has the file of every new row.
        """
        files = [r["file"] for r in batch.distinct().collect()]
        if not files:
            return
        new_rows = self.spark.read.schema(_bronze(self.spark, self.base).schema).parquet(*files)
        # the quality rules look at values as delivered, all else at the filled ones
        flagged = silver(flag_rows(new_rows))
        rows = flagged.drop(*SALES_RULES)
        order_buckets = self.order_buckets(new_rows)
        order_bucket = F.pmod(F.hash("Order_ID"), F.lit(order_buckets))
        keys = {dim.name: (self.bucket(dim.fact_key()), dim.fact_key() if not dim.null_key else F.lit(0)) for dim in HISTORIES} | {
            "orders_current": (order_bucket, F.lit(0)), "sales_summary": (self.bucket(F.col("Date")), F.lit(0))}
        # at most one number for each bucket
        touched = flagged.agg(F.count("*").alias("lines"), *[
            F.collect_set(F.when(needed.isNotNull(), bucket)).alias(name)
            for name, (bucket, needed) in keys.items()]).first()
        if touched["lines"]:
            new = self.together({
                **{dim.name: partial(self.history, dim, rows, batch_id, touched[dim.name]) for dim in HISTORIES},
                "dim_time": lambda: self.dates(rows, batch_id),
                "sales_summary": lambda: self.summary(rows, batch_id, touched["sales_summary"]),
                "orders_current": lambda: self.orders(rows, batch_id, order_bucket, touched["orders_current"]),
                "quality_metrics": lambda: self.write(
                    "quality_metrics", _quality(flagged, {rule: rule for rule in SALES_RULES}), batch_id)})
            self.step("fact_sales")
            new |= self.facts(rows, batch_id, new)
            self.step("sales_totals")
            new |= self.totals(batch_id, new)
            new[self.generation, ORDER_BUCKET_COUNT, order_buckets] = (-1, "")
            _publish(self.spark, self.root, new)
            self.parts |= new

    def together(self, tables: dict[str, Callable[[], Parts]]) -> Parts:
        """Update independent tables at the same time, as each alone keeps a cluster busy for moments only."""
        new: Parts = {}
        with ThreadPoolExecutor(len(tables)) as pool:
            running = []
            for name, table in tables.items():
                self.step(name)
                running.append(pool.submit(inheritable_thread_target(self.spark)(table)))
            for done in running:
                new |= done.result()
        return new

    def history(self, dim: star.Dimension, rows: DataFrame, batch_id: int, buckets: list[int]) -> Parts:
        """Add the change events, then rebuild the versions of the buckets they fall into."""
        key = self.bucket(F.col(f"`{dim.key}`"))
        events = _events_of(dim)
        # numbers below that of the buckets are parts that hold a bucket's events of many batches
        new = self.write(events, dim.events(rows).withColumn("bucket", key), batch_id, by="bucket",
                         part=self.buckets + batch_id)
        known = _read_parts(self.spark, self.base, events, [
            path for (_, name, _), (_, path) in (self.parts | new).items() if name == events], buckets)
        return new | self.write(dim.name, dim.history(known).select(*dim.output), batch_id, key, buckets)

    def dates(self, rows: DataFrame, batch_id: int) -> Parts:
        dates = self.stored("dim_time", [0]).unionByName(_define("dim_time", rows)).distinct()
        return self.write("dim_time", dates, batch_id, F.lit(0), [0])

    def facts(self, rows: DataFrame, batch_id: int, new: Parts) -> Parts:
        """The batch's lines whose keys match an open version, those of this batch included."""
        histories = {dim.name: self.stored(dim.name, None, new) for dim in star.DIMENSIONS}
        keys = star.fact_keys(rows)
        # stored first, so that Spark knows how few they are and leaves the lines where they are
        [(_, unresolved)] = self.write("unresolved_keys", star.unresolved_keys(keys, histories), batch_id).values()
        fact = star.resolve_fact(keys, histories, unresolved=self.spark.read.parquet(unresolved)).join(
            self.stored("dim_time", None, new).select("TimeKey"), "TimeKey", "left_semi")
        months = fact.select(*star.FACT_COLUMNS, star.sale_month().alias("SaleMonth"))
        return self.write("fact_sales", months, batch_id, by="SaleMonth")

    def totals(self, batch_id: int, new: Parts) -> Parts:
        """Add the batch's own fact lines to the totals per date and key."""
        fact = self.stored("fact_sales", [batch_id], new)
        days = self.bucket(F.col("TimeKey"))
        buckets = [r[0] for r in fact.select(days).distinct().collect()]
        both = self.stored("sales_totals", buckets).unionByName(analytics.amounts_per_key(fact))
        return self.write("sales_totals", analytics.add_totals(both), batch_id, days, buckets)

    def summary(self, rows: DataFrame, batch_id: int, buckets: list[int]) -> Parts:
        both = self.stored("sales_summary", buckets).unionByName(analytics.exact_summary(rows))
        return self.write("sales_summary", analytics.add_summaries(both), batch_id, self.bucket(F.col("Date")), buckets)

    def orders(self, rows: DataFrame, batch_id: int, bucket: Column, buckets: list[int]) -> Parts:
        """Settle the latest row of each order, one bucket in one task.

        Whole rows take several times more room in a shuffle than in a table.  So the
        new ones are written to their buckets by the tasks that read them, and each
        bucket is then read by itself, with the rows stored before.  What was written
        on the way is deleted.
        """
        lines = rows.drop("Year", "Month", "Day")
        # lines without an id are one order, of which the latest will do
        nameless = F.col("Order_ID") == UNKNOWN_ORDER_ID
        lines = lines.where(~nameless).unionByName(orders_current(lines.where(nameless)))
        delivered = self.write("orders_current", lines, batch_id, bucket, buckets)
        folder = self.folder("orders_current", batch_id)

        def settle(key: tuple[int, str, int]) -> Parts:
            paths = [parts[key][1] for parts in (self.parts, delivered) if key in parts]
            both = self.spark.read.schema(lines.schema).parquet(*paths).coalesce(1)
            path = f"{folder}/bucket={key[2]}"
            with_date_parts(orders_current(both)).write.parquet(path)
            return {key: (batch_id, path)}

        with ThreadPoolExecutor(SETTLED_AT_ONCE) as pool:
            running = [pool.submit(inheritable_thread_target(self.spark)(settle), key) for key in delivered]
            settled = {key: state for done in running for key, state in done.result().items()}
        for dealt in {path.rsplit("/", 1)[0] for _, path in delivered.values()}:
            remove_own(dealt)
        return settled

    def stored(self, table: str, parts: Iterable[int] | None, new: Parts | None = None) -> DataFrame:
        """Some parts of a table (all if None), with those that this batch has written."""
        known = self.parts | (new or {})
        wanted = None if parts is None else set(parts)
        return _read_parts(self.spark, self.base, table, [
            path for (_, name, part), (_, path) in known.items() if name == table and (wanted is None or part in wanted)])

    def folder(self, table: str, batch_id: int) -> str:
        """A fresh folder for what a batch writes to a table."""
        return f"{self.base}/{table}/write={batch_id:09d}-{uuid.uuid4().hex[:8]}"

    def write(self, table: str, df: DataFrame, batch_id: int, bucket: Column | None = None,
              buckets: Iterable[int] = (), by: str | None = None, part: int | None = None) -> Parts:
        """Write buckets of a table to a fresh folder, or else a part for the batch; return the new parts."""
        folder = self.folder(table, batch_id)
        if bucket is None:
            (df.write.partitionBy(by) if by else df.write).parquet(folder)
            try:
                self.spark.read.parquet(folder)
            except AnalysisException:  # no rows, so no partition
                return {}
            return {(self.generation, table, batch_id if part is None else part): (batch_id, folder)}
        # the rows come dealt by key, to few tasks if they are few; each task adds a file to its buckets
        df.withColumn("bucket", bucket).write.partitionBy("bucket").parquet(folder)
        return {(self.generation, table, b): (batch_id, f"{folder}/bucket={b}") for b in buckets}


def read_table(spark: SparkSession, warehouse_dir: str, table: str,
               generation: int | None = None, parts: Parts | None = None, exact: bool = False) -> DataFrame:
    """Read a stored warehouse table as of the last completed batch.

    Sums of money are stored as decimals and returned as doubles, unless ``exact``.
    """
    root = warehouse_dir.rstrip("/")
    parts = parts if parts is not None else _parts(spark, root)
    gen = generation if generation is not None else _generation_of(parts)
    if gen is None:
        raise ValueError(f"no refresh of {warehouse_dir} has completed yet")
    base = f"{root}/g{gen}"
    if table == "bronze_sales":
        return _bronze(spark, base)
    df = _read_parts(spark, base, table, [path for (g, name, _), (_, path) in parts.items() if (g, name) == (gen, table)])
    if exact or "TotalAmount" not in df.columns:
        return df
    return df.withColumn("TotalAmount", F.col("TotalAmount").cast("double"))


def table_counts(spark: SparkSession, warehouse_dir: str,
                 generation: int | None = None) -> DataFrame:
    """One row per stored table: its name and row count."""
    parts = _parts(spark, warehouse_dir.rstrip("/"))
    counts = [read_table(spark, warehouse_dir, t, generation, parts).agg(
        F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for t in TABLES]
    return reduce(DataFrame.unionAll, counts)


def _run(spark, landing_dir, warehouse_dir, generation, null_value, files_per_batch,
         on_step, buckets=BUCKETS, multi_line=False, on_quality=None) -> None:
    r = _Run(spark, landing_dir.rstrip("/"), warehouse_dir.rstrip("/"), generation,
             null_value, files_per_batch, on_step, buckets, multi_line, on_quality)
    r.begin()
    r.ingest()
    try:
        spark.read.parquet(f"{r.base}/bronze_sales")
    except AnalysisException:
        return
    r.spark = with_settings(spark, {"spark.sql.parquet.compression.codec": CODEC,
                                    "spark.sql.files.maxPartitionBytes": str(READ_BYTES),
                                    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SORTED_BYTES)})
    r.upkeep()
    if current_generation(spark, r.root) != generation:
        _publish(spark, r.root, {(generation, GENERATION, 0): (-1, r.base)})


def refresh(spark: SparkSession, landing_dir: str, warehouse_dir: str, *,
            null_value: str = "", files_per_batch: int | None = None,
            on_step: Callable[[str], None] | None = None, buckets: int = BUCKETS,
            multi_line: bool = False,
            on_quality: Callable[[dict[str, tuple[int, int]]], None] | None = None) -> DataFrame:
    """Bring every table up to date with the files that arrived since last time.

    Returns one row per table with its row count.  A refresh that finds no
    new file writes nothing.  If a refresh stops part-way, running it again
    finishes the work; nothing has to be cleaned up by hand.  The first refresh
    fixes the number of ``buckets`` of keyed tables; later ones keep it.  Values
    may hold line breaks with ``multi_line``, which reads a file in one task.

    ``on_quality`` is told how many new lines pass and fail each quality rule, once
    for each batch of files.  They are counted while the lines are written, and told
    before any other table changes: raising an error there keeps bad files out of the
    reports until the next refresh.  Spark remembers the last 100 batches of a run.
    """
    gen = current_generation(spark, warehouse_dir.rstrip("/"))
    gen = 0 if gen is None else gen
    _run(spark, landing_dir, warehouse_dir, gen, null_value, files_per_batch, on_step, buckets, multi_line, on_quality)
    return table_counts(spark, warehouse_dir)


def full_rebuild(spark: SparkSession, landing_dir: str, warehouse_dir: str, *,
                 null_value: str = "", on_step: Callable[[str], None] | None = None,
                 multi_line: bool = False) -> DataFrame:
    """Rebuild every table from all delivered files, in one batch.

    The rebuild goes to a new generation with its own tables and progress
    records; readers switch to it only when it is complete, and the old
    generation is left untouched.
    """
    parts = _parts(spark, warehouse_dir.rstrip("/"))
    last = max((g for g, _, _ in parts), default=None)
    current = _generation_of(parts)
    if last is None:
        gen = 0
    elif current is not None and last <= current:
        gen = current + 1
    else:
        gen = last
    _run(spark, landing_dir, warehouse_dir, gen, null_value, None, on_step, multi_line=multi_line)
    return table_counts(spark, warehouse_dir)


def withdraw_file(spark: SparkSession, landing_dir: str, warehouse_dir: str, file_id: int, *,
                  null_value: str = "", on_step: Callable[[str], None] | None = None,
                  multi_line: bool = False) -> DataFrame:
    """Take a file back out of every table, as if it had never arrived.

    The withdrawal is recorded first, so that no refresh reads the file again.
    The tables are then rebuilt without it in a new generation, which readers see
    when it is complete.  Repeating the call finishes a withdrawal that stopped
    part-way and changes nothing after one that did not.  Files are known by their
    ``file_id=<id>`` folder.  Returns one row per table with its row count.
    """
    root = warehouse_dir.rstrip("/")
    parts, withdrawn = _parts(spark, root), _withdrawals(spark, root)
    current = _generation_of(parts)
    if current is None:
        raise ValueError(f"no refresh of {warehouse_dir} has completed yet")
    if file_id not in withdrawn:
        # an unfinished rebuild may hold the file already, so its generation is skipped
        begun = [current + 1, *withdrawn.values(), *(g for g, _, _ in parts)]
        withdrawn[file_id] = max(begun) + 1
        (spark.createDataFrame([(file_id, withdrawn[file_id])], WITHDRAWN_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{root}/_withdrawn"))
    if current < withdrawn[file_id]:
        _run(spark, landing_dir, warehouse_dir, withdrawn[file_id], null_value, None, on_step,
             multi_line=multi_line)
    return table_counts(spark, warehouse_dir)


def quality_metrics(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per-file quality counts recorded as each file was ingested."""
    return read_table(spark, warehouse_dir, "quality_metrics")


def register_views(spark: SparkSession, warehouse_dir: str) -> None:
    """Make the stored tables known to SQL under their names, as temporary views."""
    parts = _parts(spark, warehouse_dir.rstrip("/"))
    for table in (*TABLES, LINE_STATUS.name):
        read_table(spark, warehouse_dir, table, parts=parts).createOrReplaceTempView(table)


def bronze_path(spark: SparkSession, warehouse_dir: str) -> str:
    """Folder of the bronze table; streaming readers use it to follow the table as it grows."""
    root = warehouse_dir.rstrip("/")
    return f"{root}/g{current_generation(spark, root) or 0}/bronze_sales"
