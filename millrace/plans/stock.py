"""Goods in stock over time: periods in which more had been sold than delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.plans.retail import COMPLETE, order_lines, orders
from millrace.session import materialise
from millrace.sources.tables import read_table

PERIOD_MILLIS = 32 * 86_400_000


def running_level(changes: DataFrame, key: str, at: str, change: str, period: int = PERIOD_MILLIS) -> DataFrame:
    """``key, at, level``: the sum of a key's changes up to and including each time.

    Changes at the same time count together. A busy key is summed period by period, each
    starting from the total of the ones before, so it is not one task.
    """
    moments = materialise(changes.groupBy(key, at).agg(F.sum(change).alias("_change"))
                          .withColumn("_period", F.floor(F.col(at) / period)), "stock-moments")
    earlier = Window.partitionBy(key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    starts = moments.groupBy(key, "_period").agg(F.sum("_change").alias("_sum")).select(
        key, "_period", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(key, "_period").orderBy(at)
    return (moments.withColumn("_level", F.sum("_change").over(within)).join(starts, [key, "_period"])
            .select(key, at, (F.col("_level") + F.col("_start")).alias("level")))


def stock_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a product's completed orders exceeded its deliveries so far.

    A shortage lasts from when stock fell below 0 until it was next 0 or more (NULL if
    never). Times below 0 in a row are first put together within each period, so only
    those stretches are ordered per product.
    """
    delivered = read_table(spark, data_dir, "store_deliveries", [
        "delivery_product_id", "delivery_ms", "delivery_quantity"]).toDF("product_id", "at", "units")
    done = orders(spark, data_dir, "order_date", "order_status").filter(F.col("order_status") == COMPLETE)
    sold = order_lines(spark, data_dir, "order_item_order_id", "order_item_product_id", "order_item_quantity").join(
        done, F.col("order_item_order_id") == F.col("order_id")).select(
        F.col("order_item_product_id").alias("product_id"), F.col("order_date").alias("at"),
        (-F.col("order_item_quantity")).alias("units"))
    levels = running_level(delivered.unionByName(sold).filter("at IS NOT NULL"), "product_id", "at", "units")
    placed = materialise(levels.withColumn("period", F.floor(F.col("at") / PERIOD_MILLIS)), "stock-levels")
    within = Window.partitionBy("product_id", "period").orderBy("at")
    low = F.col("level") < 0
    turns = placed.withColumn("turn", F.coalesce(low != F.lag(low).over(within), F.lit(True)).cast("int")).withColumn(
        "run", F.sum("turn").over(within))
    runs = turns.groupBy("product_id", "period", "run").agg(
        F.min("at").alias("start"), F.min("level").alias("lowest"))
    ordered = Window.partitionBy("product_id").orderBy("start")
    negative = F.col("lowest") < 0
    joined = (runs.withColumn("new", F.coalesce(negative != F.lag(negative).over(ordered), F.lit(True)).cast("int"))
              .withColumn("stretch", F.sum("new").over(ordered)))
    stretches = joined.groupBy("product_id", "stretch").agg(F.min("start").alias("start"), F.min("lowest").alias("lowest"))
    return (stretches.withColumn("end", F.lead("start").over(ordered)).filter("lowest < 0")
            .select("product_id", F.col("start").alias("short_from_ms"), F.col("end").alias("short_to_ms"),
                    (-F.col("lowest")).alias("most_missing")))


STOCK_SHORTAGES_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM store_orders WHERE order_status = 'COMPLETE'),
     i AS (SELECT DISTINCT order_item_id, order_item_order_id, order_item_product_id, order_item_quantity
           FROM store_order_items),
     c AS (SELECT delivery_product_id AS product_id, delivery_ms AS ms, delivery_quantity AS units FROM store_deliveries
           UNION ALL SELECT i.order_item_product_id, o.order_date, -i.order_item_quantity
           FROM i JOIN o ON o.order_id = i.order_item_order_id),
     m AS (SELECT product_id, ms, sum(units) AS units FROM c WHERE ms IS NOT NULL GROUP BY 1, 2),
     l AS (SELECT product_id, ms, sum(units) OVER (PARTITION BY product_id ORDER BY ms) AS level FROM m),
     t AS (SELECT *, lag(level) OVER (PARTITION BY product_id ORDER BY ms) AS previous FROM l),
     r AS (SELECT *, sum(CASE WHEN (level < 0) IS DISTINCT FROM (previous < 0) THEN 1 ELSE 0 END)
                     OVER (PARTITION BY product_id ORDER BY ms) AS run FROM t),
     s AS (SELECT product_id, run, min(ms) AS start, min(level) AS lowest FROM r GROUP BY 1, 2),
     e AS (SELECT *, lead(start) OVER (PARTITION BY product_id ORDER BY start) AS until FROM s)
SELECT product_id, start AS short_from_ms, until AS short_to_ms, CAST(-lowest AS BIGINT) AS most_missing
FROM e WHERE lowest < 0
"""
