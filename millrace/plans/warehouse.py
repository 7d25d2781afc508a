"""Prepared order tables: de-duplicated once and bucketed by order id.

Many retail jobs join order lines to orders on the order id, and each of
them otherwise pays to remove re-delivered rows and to shuffle both tables
by that id. A data team running them daily can pay once instead: store
both tables de-duplicated and bucketed (and sorted) by the order id with
the same number of buckets. Later joins and per-order aggregations over
the stored tables then run without an exchange of either table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.money import cents
from millrace.functions.time import utc_date_from_millis
from millrace.plans.retail import COMPLETE
from millrace.session import store_database
from millrace.sources.tables import read_table

ORDERS_TABLE = "orders_by_id"
LINES_TABLE = "order_lines_by_order"


def prepare_order_tables(spark: SparkSession, data_dir: str, database: str | None = None,
                         buckets: int = 64) -> str:
    """Store distinct orders and distinct order lines bucketed by order id; returns
    the database. ``buckets`` should give buckets of a few hundred MB."""
    db = database or store_database(spark)
    orders = read_table(spark, data_dir, "store_orders").dropDuplicates(["order_id"])
    lines = read_table(spark, data_dir, "store_order_items").dropDuplicates(["order_item_id"])
    (orders.write.format("parquet").mode("overwrite")
     .bucketBy(buckets, "order_id").sortBy("order_id")
     .saveAsTable(f"{db}.{ORDERS_TABLE}"))
    (lines.write.format("parquet").mode("overwrite")
     .bucketBy(buckets, "order_item_order_id").sortBy("order_item_order_id")
     .saveAsTable(f"{db}.{LINES_TABLE}"))
    return db


def daily_completed_revenue_prepared(spark: SparkSession, database: str) -> DataFrame:
    """The per-day completed revenue of the retail jobs, over the prepared tables.

    The join and the per-order sums use the tables' common bucketing, so
    only the final per-day rows (one per day and task) are shuffled.
    """
    orders = (spark.table(f"{database}.{ORDERS_TABLE}")
              .filter((F.col("order_status") == F.lit(COMPLETE)) & F.col("order_date").isNotNull())
              .select("order_id", utc_date_from_millis(F.col("order_date")).alias("day")))
    lines = spark.table(f"{database}.{LINES_TABLE}").select(
        "order_item_order_id", "order_item_subtotal")
    joined = lines.join(orders, lines.order_item_order_id == orders.order_id)
    per_order = joined.groupBy("order_id", "day").agg(
        F.sum(cents(F.col("order_item_subtotal"))).alias("revenue"))
    return per_order.groupBy("day").agg(
        F.count("*").alias("n_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"))
