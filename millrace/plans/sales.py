"""The cleaned sales table, and revenue and profit by product and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.money import cents
from millrace.functions.time import utc_date_from_millis
from millrace.operators.asof import latest_before
from millrace.operators.catalog import save_table
from millrace.operators.rows import top_k_per_group
from millrace.plans.retail import COMPLETE, completed_order_ids, order_lines, orders
from millrace.session import materialise, run_dir, store_database
from millrace.sources.sinks import write_quarantine
from millrace.sources.tables import read_table


def sales_fact_table(spark: SparkSession, data_dir: str, table: str | None = None,
                     quarantine: str | None = None) -> DataFrame:
    """Every order line once, with its order, customer, product and category.

    Rows are stored as ``table`` (by default ``sales``), replacing it. Lines whose order is
    missing go to a quarantine folder instead. A missing customer, product or category
    leaves its columns NULL and never loses a line.
    """
    lines = order_lines(spark, data_dir, "order_item_order_id", "order_item_product_id", "order_item_quantity",
                        "order_item_subtotal")
    known = orders(spark, data_dir, "order_date", "order_status", "order_customer_id").withColumn("known", F.lit(True))
    joined = materialise(lines.join(known, F.col("order_item_order_id") == F.col("order_id"), "left"), "sales-lines")
    write_quarantine(joined.filter("known IS NULL").select(*lines.columns),
                     quarantine or f"{run_dir(spark, 'sales_fact_table')}/quarantine")

    customers = read_table(spark, data_dir, "store_customers", ["customer_id", "customer_state"])
    categories = read_table(spark, data_dir, "store_categories", ["category_id", "category_name", "category_department"])
    products = read_table(spark, data_dir, "store_products", ["product_id", "product_name", "product_category_id"])
    catalogue = products.withColumn("category_id", F.col("product_category_id").cast("bigint")).join(
        categories, "category_id", "left")
    facts = (joined.filter("known")
             .withColumnsRenamed({"order_customer_id": "customer_id", "order_item_product_id": "product_id"})
             .join(customers, "customer_id", "left").join(catalogue, "product_id", "left")
             .select("order_item_id", "order_id", utc_date_from_millis(F.col("order_date")).alias("order_day"),
                     "order_status", "customer_id", "customer_state", "product_id", "product_name", "category_id",
                     "category_name", "category_department", F.col("order_item_quantity").alias("quantity"),
                     F.col("order_item_subtotal").alias("subtotal")))
    name = table or f"{store_database(spark)}.sales"
    save_table(facts, name)
    return spark.table(name)


SALES_FACT_TABLE_SQL = """
SELECT i.order_item_id, o.order_id, CAST(make_timestamp(o.order_date * 1000) AS DATE) AS order_day, o.order_status,
       o.order_customer_id AS customer_id, c.customer_state, i.order_item_product_id AS product_id, p.product_name,
       CAST(p.product_category_id AS BIGINT) AS category_id, g.category_name, g.category_department,
       i.order_item_quantity AS quantity, i.order_item_subtotal AS subtotal
FROM (SELECT DISTINCT order_item_id, order_item_order_id, order_item_product_id, order_item_quantity,
             order_item_subtotal FROM store_order_items) i
JOIN (SELECT DISTINCT * FROM store_orders) o ON o.order_id = i.order_item_order_id
LEFT JOIN store_customers c ON c.customer_id = o.order_customer_id
LEFT JOIN store_products p ON p.product_id = i.order_item_product_id
LEFT JOIN store_categories g ON g.category_id = p.product_category_id
"""


def category_sales(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Revenue of each product category from completed orders, with its ``k`` best products."""
    lines = order_lines(spark, data_dir, "order_item_order_id", "order_item_product_id", "order_item_subtotal")
    done = completed_order_ids(spark, data_dir)
    revenue = (lines.join(done, F.col("order_item_order_id") == F.col("order_id"), "left_semi")
               .groupBy(F.col("order_item_product_id").alias("product_id"))
               .agg(F.coalesce(F.sum(cents(F.col("order_item_subtotal"))), F.lit(0)).alias("revenue")))
    products = read_table(spark, data_dir, "store_products", ["product_id", "product_name", "product_category_id"])
    sold = materialise(revenue.join(products, "product_id")
                       .withColumn("category_id", F.col("product_category_id").cast("bigint")), "product-revenue")
    totals = sold.groupBy("category_id").agg(F.sum("revenue").cast("double").alias("category_revenue"))
    categories = read_table(spark, data_dir, "store_categories", ["category_id", "category_name", "category_department"])
    best = top_k_per_group(sold, ["category_id"], k, [F.desc("revenue"), F.asc("product_id")], "product_rank")
    return best.join(totals, "category_id").join(categories, "category_id", "left").select(
        "category_id", "category_name", "category_department", "category_revenue", "product_rank", "product_id",
        "product_name", F.col("revenue").cast("double").alias("product_revenue"))


CATEGORY_SALES_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, order_item_product_id, order_item_subtotal FROM store_order_items
           WHERE order_item_order_id IN (SELECT order_id FROM store_orders WHERE order_status = 'COMPLETE')),
     r AS (SELECT p.product_category_id AS category, p.product_id, p.product_name,
                  sum(coalesce(CAST(l.order_item_subtotal AS DECIMAL(18, 2)), 0)) AS revenue
           FROM l JOIN store_products p ON p.product_id = l.order_item_product_id GROUP BY 1, 2, 3),
     n AS (SELECT *, sum(revenue) OVER (PARTITION BY category) AS total,
                  row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS place FROM r)
SELECT CAST(category AS BIGINT) AS category_id, c.category_name, c.category_department,
       CAST(total AS DOUBLE) AS category_revenue, CAST(place AS INTEGER) AS product_rank, product_id, product_name,
       CAST(revenue AS DOUBLE) AS product_revenue
FROM n LEFT JOIN store_categories c ON c.category_id = category WHERE place <= 3
"""


def product_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost and profit per product from completed orders.

    A unit costs what the product's latest delivery cost when it was ordered. Lines without
    such a delivery, an order date or a subtotal are counted as uncosted and left out of
    the sums. Lines of one product at one time are added up first.
    """
    lines = order_lines(spark, data_dir, "order_item_order_id", "order_item_product_id", "order_item_quantity",
                        "order_item_subtotal")
    done = orders(spark, data_dir, "order_date", "order_status").filter(F.col("order_status") == COMPLETE)
    usable = F.col("order_item_subtotal").isNotNull()
    sold = (lines.join(done, F.col("order_item_order_id") == F.col("order_id"))
            .groupBy(F.col("order_item_product_id").alias("product_id"), F.col("order_date").alias("at"))
            .agg(F.count("*").alias("n"), F.count_if(usable).alias("n_usable"),
                 F.sum(F.when(usable, F.col("order_item_quantity"))).alias("units"),
                 F.sum(cents(F.col("order_item_subtotal"))).alias("revenue")))
    deliveries = read_table(spark, data_dir, "store_deliveries", [
        "delivery_id", "delivery_product_id", "delivery_ms", "delivery_unit_cents"]).dropna().select(
        F.col("delivery_product_id").alias("product_id"), F.col("delivery_ms").alias("at"), "delivery_id",
        F.col("delivery_unit_cents").alias("unit_cents"))
    costed = latest_before(sold, deliveries, "product_id", "at", "delivery_id", "unit_cents")
    known = F.col("unit_cents").isNotNull()
    sums = costed.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(known, F.col("revenue"))), F.lit(0)).alias("revenue"),
        (F.coalesce(F.sum(F.when(known, F.col("units") * F.col("unit_cents"))), F.lit(0)).cast("decimal(20,0)")
         / 100).alias("cost"),
        F.sum(F.col("n") - F.when(known, F.col("n_usable")).otherwise(0)).alias("n_uncosted"))
    products = read_table(spark, data_dir, "store_products", ["product_id", "product_name"])
    return sums.join(products, "product_id", "left").select(
        "product_id", "product_name", F.col("revenue").cast("double"), F.col("cost").cast("double"),
        (F.col("revenue") - F.col("cost")).cast("double").alias("profit"), "n_uncosted")


PRODUCT_PROFIT_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM store_orders WHERE order_status = 'COMPLETE'),
     l AS (SELECT DISTINCT order_item_id, order_item_order_id, order_item_product_id AS product_id,
                  order_item_quantity AS units, CAST(order_item_subtotal AS DECIMAL(18, 2)) AS revenue
           FROM store_order_items),
     c AS (SELECT l.*, CASE WHEN revenue IS NOT NULL THEN (
                    SELECT d.delivery_unit_cents FROM store_deliveries d
                    WHERE d.delivery_product_id = l.product_id AND d.delivery_ms <= o.order_date
                      AND d.delivery_unit_cents IS NOT NULL
                    ORDER BY d.delivery_ms DESC, d.delivery_id DESC LIMIT 1) END AS unit_cents
           FROM l JOIN o ON o.order_id = l.order_item_order_id),
     s AS (SELECT product_id, coalesce(sum(revenue) FILTER (unit_cents IS NOT NULL), 0) AS revenue,
                  coalesce(sum(units * unit_cents), 0) AS cost, count(*) FILTER (unit_cents IS NULL) AS n_uncosted
           FROM c GROUP BY 1)
SELECT s.product_id, p.product_name, CAST(revenue AS DOUBLE) AS revenue, cost / 100 AS cost,
       CAST(revenue * 100 - cost AS DOUBLE) / 100 AS profit, n_uncosted
FROM s LEFT JOIN store_products p USING (product_id)
"""
