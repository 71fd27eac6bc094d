"""Predictive jobs: cancellation risk and SKU demand.

Both train and score on the executors: the classifier is a Spark ML pipeline
(indexing, one-hot encoding and logistic regression all run distributed),
and the forecast is a set of aggregations and a join.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import MISSING_DATE, REJECTED_STATUSES, utc_date
from salesmart.plans.layers import lines_current
from salesmart.session import scratch_path

# Order attributes the classifier may use: categorical and numeric.  Quantity,
# amount and currency are left out, as they are blanked when an order is cancelled.
CATEGORICAL = ["Category", "Size", "Fulfilment", "Sales_Channel_", "ship-service-level",
               "B2B", "ship-state"]
NUMERIC = ["promotions", "lateness"]
# Columns of a line that features, label and result are made of.
RISK_COLUMNS = ["index", "Order_ID", "Date", "Status", *CATEGORICAL, "promotion-ids", "file_id", "ingestion_timestamp"]


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def risk_features(lines: DataFrame) -> DataFrame:
    """Lines with model features and the label (1.0 when cancelled or returned)."""
    promos = F.when(_c("promotion-ids").isNull(), F.lit(0)).otherwise(
        F.size(F.split(_c("promotion-ids"), ",")))
    known_date = F.col("Date") != F.lit(MISSING_DATE).cast("date")
    lateness = F.when(known_date, F.datediff(utc_date(F.col("ingestion_timestamp")), F.col("Date")))
    days = F.coalesce(lateness, F.lit(0)).cast("double")
    return lines.select(
        "index", "Order_ID", "file_id", "ingestion_timestamp",
        *[_c(c).alias(c.replace("-", "_")) for c in CATEGORICAL],
        promos.cast("double").alias("promotions"),
        # signed logarithm, so that a year-old order does not outweigh all else
        (F.signum(days) * F.log1p(F.abs(days))).alias("lateness"),
        F.coalesce(F.col("Status").isin(*REJECTED_STATUSES), F.lit(False))
         .cast("double").alias("label"))


def risk_pipeline() -> Pipeline:
    cats = [c.replace("-", "_") for c in CATEGORICAL]
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats],
                            outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + NUMERIC,
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label",
                               maxIter=50, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def cancellation_risk(lines: DataFrame, train_before) -> DataFrame:
    """Train on lines that arrived before ``train_before``; score the rest.

    Returns the scored lines with the known outcome, the predicted
    probability of ending cancelled or returned, and the predicted class.

    Fitting and scoring read the features several times, so these are kept in the
    shared scratch folder; the lines themselves are read and shuffled once.
    """
    path = scratch_path(lines.sparkSession, "risk-features")
    risk_features(lines).write.parquet(path)
    data = lines.sparkSession.read.parquet(path)
    train = data.where(F.col("ingestion_timestamp") < train_before)
    new = data.where(F.col("ingestion_timestamp") >= train_before)
    fitted = risk_pipeline().fit(train)
    scored = fitted.transform(new)
    return scored.select("index", "Order_ID", "file_id", "label",
                         vector_to_array("probability")[1].alias("risk"),
                         F.col("prediction"))


def _steady_sum(units: Column) -> Column:
    """A sum that does not depend on the order of rows, so that forecasts can be repeated."""
    return F.sum(units.cast("decimal(38,12)")).cast("double")


def demand_forecast(lines: DataFrame, as_of: Column, horizon_days: int = 14,
                    half_life_weeks: float = 4.0) -> DataFrame:
    """Daily units per SKU for ``horizon_days`` after ``as_of``.

    The forecast for a day is the SKU's average units on the same weekday over
    all weeks up to ``as_of``, a week counting half as much for every
    ``half_life_weeks`` it lies back; a day without sales counts as zero, and so
    does one whose corrections outweigh its sales.  Every SKU in ``lines`` is
    forecast.  Placeholder dates of missing order dates are ignored.
    """
    past = lines.where((F.col("Date") <= as_of) & (F.col("Date") != F.lit(MISSING_DATE).cast("date")))
    age = F.floor(F.datediff(as_of, F.col("Date")) / 7)
    decay = 0.5 ** (1.0 / half_life_weeks)
    # the weights of all weeks, with and without sales, add up to 1 / (1 - decay)
    profile = (past.groupBy("SKU", F.dayofweek("Date").alias("dow"))
                   .agg((_steady_sum(F.col("Qty") * F.pow(F.lit(decay), age)) * (1 - decay)).alias("units_forecast")))
    skus = lines.select("SKU").distinct()
    days = F.explode(F.sequence(F.date_add(as_of, 1), F.date_add(as_of, horizon_days)))
    calendar = skus.select("SKU", days.alias("forecast_date")) \
                   .withColumn("dow", F.dayofweek("forecast_date"))
    return (calendar.join(profile, ["SKU", "dow"], "left")
                    .select("SKU", "forecast_date",
                            F.greatest("units_forecast", F.lit(0.0)).alias("units_forecast")))


def demand_backtest(silver_rows: DataFrame, last_day: Column, weeks: int = 2) -> DataFrame:
    """Forecast and actual units per SKU for the last ``weeks`` weeks up to ``last_day``.

    The forecast is made from the files that had arrived before the first of these
    days, and from nothing later.  It is null for a SKU that those files lack.
    """
    first_day = F.date_sub(last_day, 7 * weeks - 1)
    week_of = lambda day: F.date_add(first_day, (F.floor(F.datediff(day, first_day) / 7) * 7).cast("int"))
    seen = utc_date(F.col("ingestion_timestamp")) < first_day
    forecast = demand_forecast(lines_current(silver_rows.where(seen), "SKU", "Date", "Qty"), F.date_sub(first_day, 1), 7 * weeks)
    expected = (forecast.groupBy("SKU", week_of(F.col("forecast_date")).alias("week_start"))
                        .agg(_steady_sum(F.col("units_forecast")).alias("units")))
    sold = (lines_current(silver_rows, "SKU", "Date", "Qty").where(F.col("Date").between(first_day, last_day))
                                      .groupBy("SKU", week_of(F.col("Date")).alias("week_start"))
                                      .agg(F.sum("Qty").alias("actual_units")))
    starts = F.array(*[F.date_add(first_day, 7 * w) for w in range(weeks)])
    grid = (silver_rows.groupBy("SKU").agg(F.bool_or(seen).alias("known"))
                       .select("SKU", "known", F.explode(starts).alias("week_start")))
    units = F.when(F.col("known"), F.coalesce("units", F.lit(0.0)))
    actual = F.coalesce("actual_units", F.lit(0))
    return (grid.join(sold, ["SKU", "week_start"], "left").join(expected, ["SKU", "week_start"], "left")
                .select("SKU", "week_start", actual.alias("actual_units"), units.alias("forecast_units"),
                        (units - actual).alias("error")))
