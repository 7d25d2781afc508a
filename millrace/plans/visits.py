"""Visits of the web shop, following visitors rather than addresses.

A visit is a run of one visitor's page requests without a long pause. Requests that lack a
visitor, a time or a path are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.sessions import session_starts
from millrace.session import materialise
from millrace.sources.tables import read_table

PAUSE_MILLIS = 1_800_000
BUCKET_MILLIS = 600_000
CHECKOUT = "/checkout"


def product_in(path: Column, prefix: str) -> Column:
    """The product id of a path that is ``prefix`` and an id in plain digits, else NULL."""
    digits = F.regexp_extract(path, rf"^\Q{prefix}\E(0|[1-9][0-9]*)\z", 1)
    return digits.try_cast("bigint")


def shop_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """``visitor_id, at, path`` of complete requests, exact copies once."""
    requests = read_table(spark, data_dir, "site_requests", ["visitor_id", "requested_ms", "path"])
    return requests.dropna().withColumnRenamed("requested_ms", "at").distinct()


def visitor_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue product: visits in which it was viewed, then put in the cart, then bought.

    Each step counts from the first time of the step before it. A visitor who never pauses
    is spread over many tasks: visits are found bucket by bucket, and their steps are
    grouped by visit and product.
    """
    requests = materialise(shop_requests(spark, data_dir), "requests")
    visits = session_starts(requests.select("visitor_id", "at").distinct(), "visitor_id", "at",
                            PAUSE_MILLIS, BUCKET_MILLIS)
    steps = materialise(
        requests.select("visitor_id", "at", product_in(F.col("path"), "/product/").alias("viewed"),
                        product_in(F.col("path"), "/cart/add?product=").alias("carted"),
                        (F.col("path") == CHECKOUT).alias("checkout"))
        .filter("viewed IS NOT NULL OR carted IS NOT NULL OR checkout")
        .join(visits, ["visitor_id", "at"]), "steps")
    visit = ["visitor_id", "session_start"]
    views = (steps.filter("viewed IS NOT NULL").groupBy(*visit, F.col("viewed").alias("product_id"))
             .agg(F.min("at").alias("first_view")))
    carts = steps.filter("carted IS NOT NULL").select(*visit, F.col("carted").alias("product_id"), "at")
    # Written first, so that the many products of one long visit can be split when joined to its checkout.
    reached = materialise(
        views.join(carts, [*visit, "product_id"], "left")
        .groupBy(*visit, "product_id").agg(F.min(F.when(F.col("at") >= F.col("first_view"), F.col("at"))).alias("first_cart")),
        "carts")
    paid = materialise(steps.filter("checkout").groupBy(*visit).agg(F.max("at").alias("last_checkout")), "checkouts")
    counts = reached.join(paid, visit, "left").groupBy("product_id").agg(
        F.count("*").alias("n_viewed"), F.count("first_cart").alias("n_carted"),
        F.count_if(F.col("last_checkout") >= F.col("first_cart")).alias("n_bought"))
    products = read_table(spark, data_dir, "store_products", ["product_id", "product_name"])
    return products.join(counts, "product_id").select(
        "product_id", "product_name", "n_viewed", "n_carted", "n_bought")


VISITOR_PURCHASE_FUNNEL_SQL = """
WITH r AS (SELECT DISTINCT visitor_id, requested_ms AS ms, path FROM site_requests
           WHERE visitor_id IS NOT NULL AND requested_ms IS NOT NULL AND path IS NOT NULL),
     m AS (SELECT DISTINCT visitor_id, ms FROM r),
     b AS (SELECT *, CASE WHEN ms - lag(ms) OVER w <= 1800000 THEN 0 ELSE 1 END AS new
           FROM m WINDOW w AS (PARTITION BY visitor_id ORDER BY ms)),
     v AS (SELECT visitor_id, ms, sum(new) OVER (PARTITION BY visitor_id ORDER BY ms) AS visit FROM b),
     e AS (SELECT r.*, v.visit FROM r JOIN v USING (visitor_id, ms)),
     viewed AS (SELECT p.product_id, e.visitor_id, e.visit, min(e.ms) AS ms FROM e
                JOIN store_products p ON e.path = '/product/' || p.product_id GROUP BY ALL),
     carted AS (SELECT s.product_id, s.visitor_id, s.visit, min(e.ms) AS ms FROM viewed s JOIN e
                ON e.visitor_id = s.visitor_id AND e.visit = s.visit AND e.ms >= s.ms
                AND e.path = '/cart/add?product=' || s.product_id GROUP BY ALL),
     bought AS (SELECT DISTINCT s.product_id, s.visitor_id, s.visit FROM carted s JOIN e
                ON e.visitor_id = s.visitor_id AND e.visit = s.visit AND e.ms >= s.ms AND e.path = '/checkout')
SELECT p.product_id, p.product_name, count(*) AS n_viewed,
       (SELECT count(*) FROM carted c WHERE c.product_id = p.product_id) AS n_carted,
       (SELECT count(*) FROM bought c WHERE c.product_id = p.product_id) AS n_bought
FROM viewed JOIN store_products p USING (product_id) GROUP BY 1, 2
"""
