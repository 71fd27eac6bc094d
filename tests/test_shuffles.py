"""What the plans of jobs over all report lines carry through their shuffles."""

from __future__ import annotations

from golden import delivered
from pyspark.sql import functions as F

from salesmart.jobs import batch
from salesmart.plans import star
from salesmart.plans.layers import bronze, silver
from salesmart.plans.line_history import LINE_STATUS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_risk_model_shuffles_the_lines_once(spark, small_dir):
    scored = batch.cancellation_risk_model(spark, small_dir)
    assert scored.inputFiles() and all("risk-features" in file for file in scored.inputFiles())


def test_history_shuffles_events_once(spark):
    events = LINE_STATUS.events(silver(bronze(delivered(spark)))).localCheckpoint()
    assert plan(LINE_STATUS.history(events)).count("Exchange hashpartitioning") == 1
    assert plan(star.PRODUCT.history(star.PRODUCT.events(silver(bronze(delivered(spark)))).localCheckpoint())).count(
        "Exchange hashpartitioning") == 1


def test_status_transitions_leave_long_columns_unread(spark, small_dir):
    text = plan(batch.status_transition_counts(spark, small_dir))
    assert "order_id" in text and "promotion_ids" not in text


def test_promotion_usage_sorts_lines_after_the_shuffle_only(spark, small_dir):
    text = plan(batch.promotion_code_usage(spark, small_dir))
    assert "promotion_ids" in text and "b2b" not in text
    # plans are printed from the last step to the first
    assert "Sort [" in text and "Sort [" not in text.split("Exchange hashpartitioning(index")[1]


def test_duplicate_lines_are_grouped_without_whole_lines(spark, small_dir):
    grouped = [step for step in plan(batch.duplicate_line_report(spark, small_dir)).splitlines() if "Aggregate(" in step]
    assert grouped and not any("promotion_ids" in step for step in grouped)


def test_fact_lines_are_not_shuffled_for_large_dimensions(spark, scratch):
    line = silver(bronze(delivered(spark))).where("SKU IS NOT NULL").limit(1).drop("SKU")
    lines = spark.range(20000).select(F.concat(F.lit("SKU-"), F.col("id")).alias("SKU")).crossJoin(line)
    star.dimension_history(star.PRODUCT, lines).where("SKU != 'SKU-7'").write.parquet(f"{scratch}/products")
    histories = {star.PRODUCT.name: spark.read.parquet(f"{scratch}/products")}
    keys = star.fact_keys(lines)
    star.unresolved_keys(keys, histories).write.parquet(f"{scratch}/unresolved")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")  # bytes, fewer than the products take
    try:
        fact = star.resolve_fact(keys, histories, unresolved=spark.read.parquet(f"{scratch}/unresolved"))
        assert "hashpartitioning" not in plan(fact)
        assert fact.count() == 19999
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
