"""The incremental warehouse and readers against the batch definitions.

The landing folder is built by the test from the hand-made golden lines:
one CSV file per delivery, with the delivery's arrival as modification time.
"""

from __future__ import annotations

import csv
import datetime
import gzip
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from golden import BATCH_0, BATCH_1, HEADER, T0, T1, delivered

from salesmart import warehouse
from salesmart.plans import analytics, star
from salesmart.plans.layers import bronze, orders_current, silver
from salesmart.plans.line_history import LINE_STATUS
from salesmart.session import with_settings
from salesmart.streaming import jobs
from salesmart.streaming.files import landing_stream

NULL = "\\N"


class Stopped(Exception):
    """Raised by a test to stop a refresh at a step."""


def drop_file(landing: str, file_id: int | None, name: str, rows, stamp: datetime.datetime,
              header=HEADER) -> None:
    folder = landing if file_id is None else f"{landing}/file_id={file_id}"
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}"
    with open(path, "w", newline="") as out:
        w = csv.writer(out)
        w.writerow(header)
        for r in rows:
            w.writerow([NULL if v is None else v for v in r])
    t = stamp.replace(tzinfo=datetime.timezone.utc).timestamp()
    os.utime(path, (t, t))


def expected_tables(spark, file_id: int | None = None):
    """The batch tables over all files, or over one."""
    lines = bronze(delivered(spark))
    if file_id is not None:
        lines = lines.where(f"file_id = {file_id}")
    s = silver(lines)
    histories = {d.name: star.dimension_history(d, s).select(*d.output) for d in star.DIMENSIONS}
    dates = star.dates_of(s)
    return {
        "bronze_sales": lines,
        LINE_STATUS.name: star.dimension_history(LINE_STATUS, s),
        "orders_current": orders_current(s),
        "sales_summary": analytics.sales_summary(s),
        "sales_totals": analytics.totals_per_date_and_key(star.fact_sales(s, histories, dates))
                                 .withColumn("TotalAmount", F.col("TotalAmount").cast("double")),
        **histories,
        "dim_time": star.dim_time(dates),
        "fact_sales": star.fact_sales(s, histories, dates),
    }


def assert_same_as_batch(spark, wh, file_id: int | None = None):
    expected = expected_tables(spark, file_id)
    for name, exp in expected.items():
        got = warehouse.read_table(spark, wh, name).select(*exp.columns)
        assert got.exceptAll(exp).count() == 0, name
        assert exp.exceptAll(got).count() == 0, name


def test_refresh_in_order_rerun_and_resume(spark, scratch):
    landing, wh = f"{scratch}/landing", f"{scratch}/warehouse"
    drop_file(landing, 1, "batch_0.csv", BATCH_0, T0)
    warehouse.refresh(spark, landing, wh, null_value=NULL)
    before = {t: files_by_bucket(spark, wh, t) for t in ("orders_current", "dim_product", "line_status_history")}
    drop_file(landing, 2, "batch 1 [late copy].csv", BATCH_1, T1)

    def stop_soon(step):
        if step == "fact_sales":
            raise Stopped
    with pytest.raises(Stopped):
        warehouse.refresh(spark, landing, wh, null_value=NULL, on_step=stop_soon)
    counts = {r[0]: r[1] for r in warehouse.refresh(spark, landing, wh, null_value=NULL).collect()}
    assert counts["bronze_sales"] == 9 and counts["fact_sales"] == 7
    assert_same_as_batch(spark, wh)
    quality = warehouse.quality_metrics(spark, wh)
    assert quality.count() == 10
    assert {r["file_name"] for r in quality.collect()} == {"batch_0.csv", "batch 1 [late copy].csv"}
    # three lines change at most three buckets of a table; the others keep their files
    for table, files in before.items():
        now = files_by_bucket(spark, wh, table)
        changed = {bucket for bucket in now if now[bucket] != files.get(bucket)}
        assert 1 <= len(changed) <= 3 and len(files.keys() - changed) >= 1, table
    again = {r[0]: r[1] for r in warehouse.refresh(spark, landing, wh, null_value=NULL).collect()}
    assert again == counts


def files_by_bucket(spark, wh: str, table: str) -> dict[str, set[str]]:
    found: dict[str, set[str]] = {}
    for file in warehouse.read_table(spark, wh, table).inputFiles():
        found.setdefault(file.split("/bucket=")[1].split("/")[0], set()).add(file)
    return found


def test_orders_are_settled_without_a_shuffle(spark, scratch, monkeypatch):
    landing, wh = f"{scratch}/landing", f"{scratch}/warehouse"
    settled = []

    def noted(rows):
        latest = orders_current(rows)
        if any("/orders_current/" in file for file in latest.inputFiles()):
            settled.append(latest._jdf.queryExecution().executedPlan().toString())
        return latest
    monkeypatch.setattr(warehouse, "orders_current", noted)
    monkeypatch.setattr(warehouse, "ORDER_LINES", 1)
    for file_id, rows, stamp in ((1, BATCH_0, T0), (2, BATCH_1, T1)):
        drop_file(landing, file_id, f"batch_{file_id}.csv", rows, stamp)
        warehouse.refresh(spark, landing, wh, null_value=NULL, buckets=1)
    assert settled and not any("Exchange" in plan for plan in settled)
    assert len(files_by_bucket(spark, wh, "orders_current")) > 1  # more lines than one bucket takes
    assert len(os.listdir(f"{wh}/g0/orders_current")) == 2  # one folder for each refresh
    assert_same_as_batch(spark, wh)


def test_tasks_of_a_refresh_read_few_lines_each(spark, scratch, monkeypatch):
    landing, wh = f"{scratch}/landing", f"{scratch}/warehouse"
    limits = set()

    def noted(session, *args, **kwargs):
        limits.add(session.conf.get("spark.sql.files.maxPartitionBytes"))
        return read_parts(session, *args, **kwargs)
    read_parts = warehouse._read_parts
    monkeypatch.setattr(warehouse, "FILE_LINES", 2)
    for file_id, rows, stamp in ((1, BATCH_0, T0), (2, BATCH_1, T1)):
        drop_file(landing, file_id, f"batch_{file_id}.csv", rows, stamp)
        with monkeypatch.context() as during:
            during.setattr(warehouse, "_read_parts", noted)
            during.setattr(warehouse, "table_counts", lambda *_: None)
            warehouse.refresh(spark, landing, wh, null_value=NULL)
    assert limits == {str(warehouse.READ_BYTES)}
    files = warehouse.read_table(spark, wh, "bronze_sales").groupBy("_metadata.file_path").count()
    assert files.agg(F.max("count")).first()[0] == 2
    assert_same_as_batch(spark, wh)


def test_tasks_of_a_refresh_sort_few_shuffled_rows_each(spark, scratch, monkeypatch):
    landing, wh = f"{scratch}/landing", f"{scratch}/warehouse"
    monkeypatch.setattr(warehouse, "SORTED_BYTES", 1)
    # Spark puts all of these few rows together for one task, unless it is told how many a task may get
    session = with_settings(spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
                                    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    drop_file(landing, 1, "batch_1.csv", BATCH_0, T0)
    warehouse.refresh(session, landing, wh, null_value=NULL, buckets=1)
    [files] = files_by_bucket(spark, wh, LINE_STATUS.name).values()
    assert len(files) > 1  # one for each task that had rows


def test_stored_tables_are_compressed_alike(spark, scratch):
    landing, wh = f"{scratch}/landing", f"{scratch}/warehouse"
    drop_file(landing, 1, "batch_1.csv", BATCH_0, T0)
    warehouse.refresh(spark, landing, wh, null_value=NULL, buckets=1)
    for table in (*warehouse.TABLES, LINE_STATUS.name):
        files = warehouse.read_table(spark, wh, table).inputFiles()
        assert files and all(f.endswith(".zstd.parquet") for f in files), table


def test_compressed_files_and_events_that_stay(spark, scratch):
    landing, wh = f"{scratch}/landing", f"{scratch}/warehouse"
    events_of = lambda: {path for (_, table, _), (_, path) in warehouse._parts(spark, wh).items() if table == "events_dim_product"}
    for file_id, rows, stamp, header in ((1, BATCH_0, T0, HEADER), (2, [r[::-1] for r in BATCH_1], T1, HEADER[::-1])):
        drop_file(scratch, file_id, "plain.csv", rows, stamp, header)
        folder = f"{landing}/file_id={file_id}"
        os.makedirs(folder)
        with open(f"{scratch}/file_id={file_id}/plain.csv", "rb") as plain, gzip.open(f"{folder}/packed.csv.gz", "wb") as packed:
            packed.write(plain.read())
        os.utime(f"{folder}/packed.csv.gz", (os.path.getmtime(plain.name),) * 2)
        before = events_of()
        warehouse.refresh(spark, landing, wh, null_value=NULL)
        assert before < events_of()
    assert_same_as_batch(spark, wh)


def test_batch_that_was_published_is_not_added_again(spark, scratch, monkeypatch):
    landing, wh = f"{scratch}/landing", f"{scratch}/warehouse"
    drop_file(landing, 1, "batch_0.csv", BATCH_0, T0)
    publish = warehouse._publish

    def publish_and_stop(spark, root, parts):
        publish(spark, root, parts)
        if any(table == "fact_sales" for _, table, _ in parts):
            raise Stopped
    monkeypatch.setattr(warehouse, "_publish", publish_and_stop)
    with pytest.raises(Stopped):
        warehouse.refresh(spark, landing, wh, null_value=NULL)
    monkeypatch.setattr(warehouse, "_publish", publish)
    warehouse.refresh(spark, landing, wh, null_value=NULL)
    assert_same_as_batch(spark, wh, file_id=1)


def test_first_delivery_without_lines(spark, scratch):
    landing, wh = f"{scratch}/landing", f"{scratch}/warehouse"
    drop_file(landing, 9, "empty.csv", [], T0)
    counts = warehouse.refresh(spark, landing, wh, null_value=NULL).collect()
    assert {r[1] for r in counts} == {0}
    drop_file(landing, 1, "batch_0.csv", BATCH_0, T0)
    drop_file(landing, 2, "batch_1.csv", BATCH_1, T1)
    warehouse.refresh(spark, landing, wh, null_value=NULL)
    assert_same_as_batch(spark, wh)


@pytest.mark.parametrize("multi_line", [False, True])
def test_files_with_reordered_columns(spark, scratch, multi_line):
    landing, wh = f"{scratch}/landing", f"{scratch}/warehouse"
    drop_file(landing, 1, "batch_0.csv", BATCH_0, T0)
    warehouse.refresh(spark, landing, wh, null_value=NULL, multi_line=multi_line)
    drop_file(landing, 2, "batch_1.csv", [r[::-1] for r in BATCH_1], T1, HEADER[::-1])
    warehouse.refresh(spark, landing, wh, null_value=NULL, multi_line=multi_line)
    assert_same_as_batch(spark, wh)


def test_files_with_added_and_missing_columns(spark, scratch):
    landing, wh = f"{scratch}/landing", f"{scratch}/warehouse"
    drop_file(landing, 1, "batch_0.csv", BATCH_0, T0)
    warehouse.refresh(spark, landing, wh, null_value=NULL)
    drop_file(landing, 2, "batch_1.csv", [("gift", *r) for r in BATCH_1], T1, ["Order note", *HEADER])
    warehouse.refresh(spark, landing, wh, null_value=NULL)
    assert_same_as_batch(spark, wh)
    note = lambda table: {(r["index"], r["Order_note"]) for r in warehouse.read_table(spark, wh, table).collect()}
    lines = {(i, None) for i in range(6)} | {(i, "gift") for i in range(6, 9)}
    assert note("bronze_sales") == lines and note("orders_current") < lines
    # a later file without the new column and without the country
    drop_file(landing, 3, "batch_2.csv", [("9", "A9", *BATCH_1[0][2:-1])], T1, HEADER[:-1])
    warehouse.refresh(spark, landing, wh, null_value=NULL)
    assert note("bronze_sales") == lines | {(9, None)}
    last = warehouse.read_table(spark, wh, "orders_current").where("Order_ID = 'A9'").first()
    assert last["ship-country"] is None and last["ship-state"] == "North" and last["Amount"] == 100.0


def test_file_with_another_header_than_demanded_is_refused(spark, scratch):
    landing = f"{scratch}/landing"
    drop_file(landing, 2, "swapped.csv", [r[::-1] for r in BATCH_1], T1, HEADER[::-1])
    stream = landing_stream(spark, landing, columns=HEADER, null_value=NULL)
    with pytest.raises(StreamingQueryException):
        jobs.drain(stream, f"{scratch}/checkpoint", f"{scratch}/lines")


def test_quality_is_counted_while_lines_are_written(spark, scratch):
    landing, wh = f"{scratch}/landing", f"{scratch}/warehouse"
    told = []
    for file_id, rows, stamp in [(1, BATCH_0, T0), (2, BATCH_1, T1)]:
        drop_file(landing, file_id, f"batch_{file_id}.csv", rows, stamp)
        warehouse.refresh(spark, landing, wh, null_value=NULL, on_quality=told.append)
        stored = warehouse.quality_metrics(spark, wh).where(F.col("file_id") == file_id).collect()
        assert told[-1] == {r["rule"]: (r["passed"], r["failed"]) for r in stored}
    warehouse.refresh(spark, landing, wh, null_value=NULL, on_quality=told.append)
    assert len(told) == 2


def test_values_with_line_breaks(spark, scratch):
    landing, wh = f"{scratch}/landing", f"{scratch}/warehouse"
    broken = [(*r[:13], "North\nWest", *r[14:]) for r in BATCH_0]
    drop_file(landing, 1, "batch_0.csv", broken, T0)
    warehouse.refresh(spark, landing, wh, null_value=NULL, multi_line=True)
    rows = warehouse.read_table(spark, wh, "bronze_sales").collect()
    assert len(rows) == len(broken) and {r["ship-state"] for r in rows} == {"North\nWest"}


def test_files_outside_id_folders(spark, scratch):
    landing, wh = f"{scratch}/landing", f"{scratch}/warehouse"
    drop_file(landing, None, "batch_0.csv", BATCH_0, T0)
    drop_file(landing, None, "batch_1.csv", BATCH_1, T1)
    warehouse.refresh(spark, landing, wh, null_value=NULL)
    assert warehouse.read_table(spark, wh, "bronze_sales").count() == len(BATCH_0) + len(BATCH_1)
    assert warehouse.quality_metrics(spark, wh).count() == 10


def test_late_file_splits_versions(spark, scratch):
    landing, wh = f"{scratch}/landing", f"{scratch}/warehouse"
    drop_file(landing, 2, "batch_1.csv", BATCH_1, T1)
    warehouse.refresh(spark, landing, wh, null_value=NULL)
    drop_file(landing, 1, "batch_0.csv", BATCH_0, T0)
    warehouse.refresh(spark, landing, wh, null_value=NULL)
    assert_same_as_batch(spark, wh)
    rebuilt = f"{scratch}/rebuilt"
    warehouse.full_rebuild(spark, landing, rebuilt, null_value=NULL)
    assert_same_as_batch(spark, rebuilt)


def test_withdrawn_file_leaves_no_trace(spark, scratch):
    landing, wh = f"{scratch}/landing", f"{scratch}/warehouse"
    drop_file(landing, 1, "batch_0.csv", BATCH_0, T0)
    drop_file(landing, 2, "batch_1.csv", BATCH_1, T1)
    warehouse.refresh(spark, landing, wh, null_value=NULL)

    def stop_soon(step):
        if step == "fact_sales":
            raise Stopped
    with pytest.raises(Stopped):
        warehouse.withdraw_file(spark, landing, wh, 1, null_value=NULL, on_step=stop_soon)
    assert_same_as_batch(spark, wh)
    warehouse.withdraw_file(spark, landing, wh, 1, null_value=NULL)
    assert_same_as_batch(spark, wh, file_id=2)
    generation = warehouse.current_generation(spark, wh)
    warehouse.withdraw_file(spark, landing, wh, 1, null_value=NULL)
    assert warehouse.current_generation(spark, wh) == generation
    drop_file(landing, 3, "empty.csv", [], T1)
    warehouse.refresh(spark, landing, wh, null_value=NULL)
    assert_same_as_batch(spark, wh, file_id=2)


def test_hours_are_written_once(spark, scratch):
    landing, wh, state = f"{scratch}/landing", f"{scratch}/warehouse", f"{scratch}/hourly"
    hours = lambda **more: sorted((r["window_start"], r["lines"]) for r in jobs.hourly_arrival_revenue(
        spark, warehouse.bronze_path(spark, wh), f"{state}/ck", f"{state}/out", **more).collect())
    drop_file(landing, 1, "batch_0.csv", BATCH_0, T0)
    warehouse.refresh(spark, landing, wh, null_value=NULL)
    assert hours() == []
    assert [n for _, n in hours(open_hours=True)] == [len(BATCH_0)]
    drop_file(landing, 2, "batch_1.csv", BATCH_1, T1)
    warehouse.refresh(spark, landing, wh, null_value=NULL)
    assert [n for _, n in hours()] == [len(BATCH_0)]
    assert [n for _, n in hours(open_hours=True)] == [len(BATCH_0), len(BATCH_1)]


def test_new_files_are_read_once(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/reader"
    drop_file(landing, 1, "batch_0.csv", BATCH_0, T0)
    first = jobs.new_landing_lines(spark, landing, f"{state}/ck", f"{state}/r1", NULL)
    assert first.count() == len(BATCH_0)
    drop_file(landing, 2, "batch_1.csv", BATCH_0[:2] + BATCH_1, T1)
    second = jobs.new_landing_lines(spark, landing, f"{state}/ck", f"{state}/r2", NULL)
    assert second.count() == 2 + len(BATCH_1)
    assert {r["file_id"] for r in second.collect()} == {2}
    row = second.where("index = '3'").collect()
    assert row == []
    third = jobs.new_landing_lines(spark, landing, f"{state}/ck", f"{state}/r3", NULL)
    assert third.count() == 0
    padded = first.where("index = '3'").first()
    assert padded["order_id"] == " A3 " and padded["fulfilment"] is None


def test_new_table_rows_store_the_named_columns_only(spark, scratch):
    found = []
    for run in (1, 2):
        spark.createDataFrame([(run, "long text")], "id int, `ship-city` string").write.mode("append").parquet(f"{scratch}/table")
        rows = jobs.new_table_rows(spark, f"{scratch}/table", f"{scratch}/checkpoint", f"{scratch}/run{run}", ["id"])
        found.append([tuple(r) for r in rows.collect()])
        assert spark.read.parquet(*rows.inputFiles()).columns == ["id"]
    assert found == [[(1,)], [(2,)]]


def test_reports_on_stored_tables_equal_batch_reports(spark, scratch):
    from salesmart.jobs import warehouse_reports
    from salesmart.plans import reports
    landing, wh = f"{scratch}/landing", f"{scratch}/warehouse"
    drop_file(landing, 1, "batch_0.csv", BATCH_0, T0)
    drop_file(landing, 2, "batch_1.csv", BATCH_1, T1)
    warehouse.refresh(spark, landing, wh, null_value=NULL)
    t = expected_tables(spark)
    batch_reports = {
        "top_categories": reports.top_categories(t["fact_sales"], t["dim_product"]),
        "revenue_by_state": reports.top_states_by_revenue(t["fact_sales"], t["dim_location"]),
        "monthly_revenue": reports.monthly_revenue(t["fact_sales"], t["dim_time"]),
        "orders_by_status": reports.orders_by_status(t["fact_sales"], t["dim_order_status"]),
    }
    for name, report in warehouse_reports.REPORTS.items():
        assert report(spark, wh).collect() == batch_reports[name].collect(), name
        assert not [f for f in report(spark, wh).inputFiles() if "/fact_sales/" in f], name
    # a report on one month reads the fact's lines of that month only
    fact, dates = (warehouse.read_table(spark, wh, name) for name in ("fact_sales", "dim_time"))
    january = reports.monthly_revenue(fact, dates.where("Year = 2022 AND Month = 1"))
    assert [tuple(r) for r in january.collect()] == [r for r in batch_reports["monthly_revenue"].collect() if r["Year"] == 2022 and r["Month"] == 1]
    scan = january._jdf.queryExecution().optimizedPlan().toString()
    assert "dynamicpruning" in scan
    timed = warehouse_reports.timed_reports(spark, wh).collect()
    assert len(timed) == sum(r.count() for r in batch_reports.values())
    assert all(r["seconds"] > 0 for r in timed)
    top = batch_reports["top_categories"].first()
    assert ("report_top_categories", 1, top[0], float(top[1])) in {tuple(r)[:4] for r in timed}
    warehouse.register_views(spark, wh)
    assert spark.sql("SELECT count(*) FROM fact_sales").first()[0] == t["fact_sales"].count()


def test_watermarked_daily_revenue_closes_days_and_drops_late_rows(spark, scratch):
    landing, wh, state = f"{scratch}/landing", f"{scratch}/warehouse", f"{scratch}/daily"
    day_a = [r for r in BATCH_0 if r[2] == "04-30-22"]
    late = ("20", "Z1", "01-01-22", "Shipped", "Merchant", "Web", "Standard", "S1",
            "TOP1001-M", "Top", "M", "1", "999.00", "North", "1001", "XX")
    newer = ("21", "Z2", "05-02-22", "Shipped", "Merchant", "Web", "Standard", "S1",
             "TOP1001-M", "Top", "M", "1", "5.00", "North", "1001", "XX")
    drop_file(landing, 1, "a.csv", day_a, T0)
    drop_file(landing, 2, "b.csv", [late, newer], T1)
    warehouse.refresh(spark, landing, wh, null_value=NULL)
    bronze_dir = warehouse.bronze_path(spark, wh)
    days = jobs.daily_revenue_watermarked(spark, bronze_dir, f"{state}/ck", f"{state}/out",
                                          lateness_days=0).collect()
    assert [(r["Date"], r["lines"], r["revenue"]) for r in days] == [
        (datetime.date(2022, 4, 30), len(day_a), 450.5)]


def test_daily_revenue_is_the_same_for_any_write_order(spark, scratch):
    """Four deliveries appended to a stored table in every order, one at a time or all at once."""
    from itertools import permutations
    days = [(1, "2022-05-01", "2022-04-30"), (2, "2022-05-02", "2022-05-03"), (3, "2022-05-03", "2022-05-01"),
            (4, "2022-05-04", "2022-05-08")]
    # each also brings a line for 30 April and one for 2 May
    rows = bronze(delivered(spark)).limit(1)
    lines = {f: rows.selectExpr("*", f"explode(array(date'{newest}', date'2022-04-30', date'2022-05-02')) d").withColumns({
        "Date": F.col("d"), "Amount": F.lit(float(10 ** f)), "ingestion_timestamp": F.lit(at).cast("timestamp"),
        "file_id": F.lit(f).cast("long")}).drop("d").coalesce(1).persist() for f, at, newest in days}
    # watermarks without allowance: none, 2 May, 3 May, 3 May, and 8 May at the end
    expected = [("2022-04-30", 2, 20.0), ("2022-05-02", 2, 110.0), ("2022-05-03", 1, 100.0)]
    for n, order in enumerate([*permutations([1, 2, 3, 4])][::5]):
        table, state = f"{scratch}/bronze{n}", f"{scratch}/daily{n}"
        report = lambda: jobs.daily_revenue_watermarked(spark, table, f"{state}/ck", f"{state}/out", lateness_days=0)
        for f in order:
            lines[f].write.mode("append").parquet(table)
            if n % 2:
                report()
        assert sorted((str(r["Date"]), r["lines"], r["revenue"]) for r in report().collect()) == expected, order
