"""Models judged on held-out data."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from salesmart.jobs import batch
from salesmart.plans import models


def area_under_curve(scored) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label",
                                         metricName="areaUnderROC").evaluate(scored)


def test_cancellation_model_learns_a_risky_category(spark, small_dir):
    """Statuses made up for the test: two categories are mostly cancelled."""
    lines = batch.current_lines(spark, small_dir)
    risky = F.col("Category").isin("Set", "Tunic") == (F.pmod(F.xxhash64("index", "SKU"), F.lit(10)) > 0)
    made_up = lines.withColumn("Status", F.when(risky, "Cancelled").otherwise("Shipped"))
    middle = lines.agg(F.percentile_approx("ingestion_timestamp", 0.5)).first()[0]
    assert area_under_curve(models.cancellation_risk(made_up, F.lit(middle))) > 0.7


def test_cancellation_model_does_not_see_the_outcome(spark, small_dir):
    scored = batch.cancellation_risk_model(spark, small_dir)
    assert scored.count() > 0
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    risk, share = scored.agg(F.avg("risk"), F.avg("label")).first()
    assert abs(risk - share) < 0.1
    assert not {"Qty", "Amount", "currency", "Status"} & {*models.CATEGORICAL, *models.NUMERIC}


def test_every_sku_is_forecast_from_its_whole_history(spark):
    rows = [("OLD-1", 14, "2021-06-02"), ("NEW-1", 7, "2022-05-25")]
    lines = spark.createDataFrame(rows, "SKU string, Qty int, day string").withColumn("Date", F.to_date("day"))
    got = models.demand_forecast(lines, F.to_date(F.lit("2022-05-31")), horizon_days=7)
    units = {r[0]: r[1] for r in got.groupBy("SKU").agg(F.sum("units_forecast")).collect()}
    assert got.count() == 14
    assert 0 < units["OLD-1"] < units["NEW-1"]


def test_backtest_keeps_later_files_from_the_forecast(spark, small_dir):
    rows = batch.silver_rows(spark, small_dir)
    last = rows.agg(F.max("ingestion_timestamp")).first()[0]
    day = F.to_date(F.lit(last))
    first_day = F.date_sub(day, 13)
    got = models.demand_backtest(rows, day).cache()
    assert got.count() == 2 * rows.select("SKU").distinct().count()
    assert got.where("forecast_units < 0").count() == 0
    lines = batch.current_lines(spark, small_dir).where(F.col("Date").between(first_day, day))
    assert got.agg(F.sum("actual_units")).first()[0] == (lines.agg(F.sum("Qty")).first()[0] or 0)
    early = rows.where(F.to_date("ingestion_timestamp") < first_day).select("SKU").distinct()
    assert got.where("forecast_units IS NOT NULL").count() == 2 * early.count() > 0
    # made-up change of the later deliveries
    inflated = rows.withColumn("Qty", F.when(F.to_date("ingestion_timestamp") < first_day, F.col("Qty")).otherwise(99))
    columns = ["SKU", "week_start", "forecast_units"]
    assert models.demand_backtest(inflated, day).select(columns).exceptAll(got.select(columns)).count() == 0


def test_forecast_beats_zero_on_a_held_out_fortnight(spark, small_dir):
    lines = batch.current_lines(spark, small_dir)
    cutoff = F.to_date(F.lit("2022-05-31"))
    history = lines.where(F.col("Date") <= cutoff)
    forecast = models.demand_forecast(history, cutoff, horizon_days=14)
    assert forecast.where(F.col("units_forecast") < 0).count() == 0
    assert forecast.select("forecast_date").distinct().count() == 14
    # Per-SKU volume over the held-out fortnight, against the zero forecast.
    predicted = forecast.groupBy("SKU").agg(F.sum("units_forecast").alias("f"))
    actual = (lines.where((F.col("Date") > cutoff) & (F.col("Date") <= F.date_add(cutoff, 14)))
                   .groupBy("SKU").agg(F.sum("Qty").alias("a")))
    both = predicted.join(actual, "SKU", "full").fillna(0.0, ["f"]).fillna(0, ["a"])
    err = both.agg(F.sum(F.abs(F.col("f") - F.col("a"))), F.sum(F.abs(F.col("a")))).first()
    assert err[1] > 0
    assert err[0] < err[1]
