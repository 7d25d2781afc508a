"""How many units of each product will be ordered in the coming months.

A product's forecast is a weighted mean of its earlier months in which the weight of a
month halves after some time. How fast suits the shop is measured: each candidate predicts
months that are already known, and the one with the smallest error is taken.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.time import utc_date_from_millis
from millrace.plans.retail import order_lines, orders
from millrace.session import materialise, run_dir
from millrace.sources.tables import read_table

FIRST_MONTH = dt.date(2014, 10, 1)
MONTHS_AHEAD = 3
# Months of history that a forecast looks back on.
MONTHS_BACK = 36
# Candidates for the months after which a month weighs half as much.
HALF_LIVES = (1, 2, 4, 8, 16, 32)
# The candidates predict the three months that start this long before the forecast.
TRIALS = (3, 6, 9, 12)


def monthly_units(spark: SparkSession, data_dir: str, first_month: dt.date, back: int, ahead: int) -> DataFrame:
    """``product_id, age, units``: units ordered per product and month.

    ``age`` is 0 for the month before ``first_month``, 1 for the one before that, and
    negative from ``first_month`` on. Months outside ``back`` and ``ahead`` are left out.
    """
    ordered_on = utc_date_from_millis(F.col("order_date"))
    months = (F.lit(first_month.year * 12 + first_month.month - 1)
              - F.year(ordered_on) * 12 - F.month(ordered_on)).cast("int")
    placed = orders(spark, data_dir, "order_date").filter("order_date IS NOT NULL").select("order_id", months.alias("age"))
    lines = order_lines(spark, data_dir, "order_item_order_id", "order_item_product_id", "order_item_quantity")
    return (lines.join(placed.filter(F.col("age").between(-ahead, back - 1)),
                       F.col("order_item_order_id") == F.col("order_id"))
            .groupBy(F.col("order_item_product_id").alias("product_id"), "age")
            .agg(F.sum("order_item_quantity").alias("units")))


def _level(history: Column, weights: list[float], skip: int = 0) -> Column:
    """The weighted mean of ``history`` from ``skip`` months back on."""
    weighed = F.zip_with(F.slice(history, skip + 1, len(weights)), F.array(*map(F.lit, weights)), lambda u, w: u * w)
    return F.aggregate(weighed, F.lit(0.0), lambda total, x: total + x) / sum(weights)


def _weights(half_life: int, months: int) -> list[float]:
    return [0.5 ** (age / half_life) for age in range(months)]


def best_half_life(histories: DataFrame, months: int) -> int:
    """The half-life whose forecasts of months already known have the smallest squared error.

    ``histories`` has one array ``history`` per product, latest month first, of which
    ``months`` are known. Trials that leave no earlier month are skipped.
    """
    trials = [skip for skip in TRIALS if skip < months]
    if not trials:
        return HALF_LIVES[-1]

    def error(half_life: int) -> Column:
        misses = [(F.col("history")[skip - ahead] - _level(F.col("history"), _weights(half_life, months - skip), skip)) ** 2
                  for skip in trials for ahead in range(1, MONTHS_AHEAD + 1)]
        return F.sum(sum(misses[1:], misses[0]))

    errors = histories.agg(*[error(h).alias(str(h)) for h in HALF_LIVES]).first()
    return min(HALF_LIVES, key=lambda h: errors[str(h)] or 0.0)


def forecast_units(units: DataFrame, products: DataFrame) -> DataFrame:
    """``product_id, forecast_units, last_units`` for each of ``products``.

    ``units`` has ``product_id, age, units`` of the months before the forecast. A month
    without orders counts as 0, from the first month in which the shop sold anything.
    """
    known = units.filter("age >= 0")
    months = (known.agg(F.max("age")).first()[0] or 0) + 1
    per_month = [F.coalesce(F.sum(F.when(F.col("age") == age, F.col("units"))), F.lit(0)).cast("double")
                 for age in range(months)]
    histories = materialise(known.groupBy("product_id").agg(F.array(*per_month).alias("history")), "unit-histories")
    weights = _weights(best_half_life(histories, months), months)
    return products.select("product_id").join(histories, "product_id", "left").select(
        "product_id", F.coalesce(_level(F.col("history"), weights), F.lit(0.0)).alias("forecast_units"),
        F.coalesce(F.col("history")[0], F.lit(0.0)).alias("last_units"))


def forecast_errors(forecast: DataFrame, units: DataFrame) -> DataFrame:
    """``model_rmse, baseline_rmse`` of ``product_id, age`` rows against the units ordered.

    The baseline repeats the last month before the forecast.
    """
    actual = F.coalesce("units", F.lit(0))
    return forecast.join(units, ["product_id", "age"], "left").select(
        F.sqrt(F.avg((F.col("forecast_units") - actual) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((F.col("last_units") - actual) ** 2)).alias("baseline_rmse"))


def demand_forecast(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Units of each catalogue product that will be ordered in October to December 2014.

    Only orders before October are learned from. ``path/errors`` receives the error of the
    forecast in those three months, and that of repeating September.
    """
    base = path or run_dir(spark, "demand_forecast")
    units = materialise(monthly_units(spark, data_dir, FIRST_MONTH, MONTHS_BACK, MONTHS_AHEAD), "monthly-units")
    products = read_table(spark, data_dir, "store_products", ["product_id"])
    ahead = F.explode(F.sequence(F.lit(1), F.lit(MONTHS_AHEAD)))
    forecast = materialise(forecast_units(units, products).withColumn("ahead", ahead)
                           .withColumn("age", -F.col("ahead")), "unit-forecasts")
    forecast_errors(forecast, units).write.parquet(f"{base}/errors")
    month = F.add_months(F.lit(FIRST_MONTH), F.col("ahead") - 1)
    return forecast.select("product_id", month.alias("month"), "forecast_units")
