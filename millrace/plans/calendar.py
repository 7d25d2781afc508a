"""Sales over time: completed orders per day, month and year, and customers who return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.money import cents
from millrace.functions.time import utc_date_from_millis
from millrace.plans.retail import COMPLETE, order_lines, orders


def completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """``order_id, customer_id, ordered_on`` of distinct completed orders with a date, in UTC."""
    known = orders(spark, data_dir, "order_date", "order_customer_id", "order_status")
    return (known.filter((F.col("order_status") == COMPLETE) & F.col("order_date").isNotNull())
            .select("order_id", F.col("order_customer_id").alias("customer_id"),
                    utc_date_from_millis(F.col("order_date")).alias("ordered_on")))


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders, buying customers and revenue per day, month and year, and in total.

    Parts of the date that a row sums over are NULL. A customer counts once in each row,
    so the days of a month need not add up to it. Orders are first added up per day and
    customer; only those rows are repeated for the four levels.
    """
    revenue = order_lines(spark, data_dir, "order_item_order_id", "order_item_subtotal").groupBy(
        F.col("order_item_order_id").alias("order_id")).agg(F.sum(cents(F.col("order_item_subtotal"))).alias("revenue"))
    buyers = (completed_orders(spark, data_dir).join(revenue, "order_id")
              .groupBy(F.year("ordered_on").alias("year"), F.month("ordered_on").alias("month"),
                       F.dayofmonth("ordered_on").alias("day"), "customer_id")
              .agg(F.count("*").alias("n"), F.sum("revenue").alias("revenue")))
    year, month, day = F.col("year"), F.col("month"), F.col("day")
    return buyers.groupingSets([[year, month, day], [year, month], [year], []], year, month, day).agg(
        F.sum("n").alias("n_orders"), F.count_distinct("customer_id").alias("n_customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue")).filter("n_orders > 0")


SALES_CALENDAR_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_customer_id AS customer, make_timestamp(order_date * 1000) AS ms
           FROM store_orders WHERE order_status = 'COMPLETE' AND order_date IS NOT NULL),
     i AS (SELECT order_item_order_id AS order_id,
                  sum(coalesce(CAST(order_item_subtotal AS DECIMAL(18, 2)), 0)) AS revenue
           FROM (SELECT DISTINCT order_item_id, order_item_order_id, order_item_subtotal FROM store_order_items)
           GROUP BY 1),
     s AS (SELECT CAST(year(ms) AS INTEGER) AS year, CAST(month(ms) AS INTEGER) AS month,
                  CAST(day(ms) AS INTEGER) AS day, customer, revenue FROM o JOIN i USING (order_id))
SELECT year, month, day, count(*) AS n_orders, count(DISTINCT customer) AS n_customers,
       CAST(sum(revenue) AS DOUBLE) AS revenue
FROM s GROUP BY ROLLUP (year, month, day) HAVING count(*) > 0
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first completed order, and how many order again later.

    One row per cohort and later month with such an order; ``months_later`` is 0 for the
    cohort's own month. Each customer is one row per month, however many orders they place.
    """
    active = completed_orders(spark, data_dir).select(
        "customer_id", F.trunc("ordered_on", "month").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = active.join(first, "customer_id").groupBy("cohort_month", later.alias("months_later")).agg(
        F.count("*").alias("n_customers"))
    sizes = counts.filter("months_later = 0").select("cohort_month", F.col("n_customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_later", "n_customers", "cohort_size")


CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT order_customer_id AS customer,
                  CAST(date_trunc('month', make_timestamp(order_date * 1000)) AS DATE) AS month
           FROM store_orders WHERE order_status = 'COMPLETE' AND order_date IS NOT NULL),
     f AS (SELECT *, min(month) OVER (PARTITION BY customer) AS cohort_month FROM m)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       count(*) AS n_customers,
       (SELECT count(DISTINCT g.customer) FROM f g WHERE g.cohort_month = f.cohort_month) AS cohort_size
FROM f GROUP BY 1, 2
"""
