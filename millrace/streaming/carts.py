"""Products left in the cart: put there, but no checkout by the visitor within a day.

Page requests can arrive in any order and any length of time late, so no request settles
a cart for good. Each micro-batch therefore only stores what it saw: the cart requests, and
the first and last checkout of each visitor and day. Whether a cart is abandoned follows
from these when the result is read, so a late checkout takes the cart back, and the stream
keeps no state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.time import MILLIS_PER_DAY
from millrace.plans.visits import CHECKOUT, product_in
from millrace.session import run_dir
from millrace.sources.tables import read_table
from millrace.streaming.common import run_available, table_stream

CARTS = "visitor_id bigint, product_id bigint, requested_ms bigint, batch int"
CHECKOUTS = "visitor_id bigint, day bigint, first_ms bigint, last_ms bigint, batch int"


def _day(millis: Column) -> Column:
    """Days since 1970, in whole numbers throughout."""
    return F.floor((millis - F.pmod(millis, F.lit(MILLIS_PER_DAY))) / MILLIS_PER_DAY)


def start_cart_watch(requests: DataFrame, sink: str, checkpoint: str) -> None:
    """Store the cart requests and checkouts of a stream of page requests below ``sink``.

    A micro-batch that is repeated after a failure writes its own folders again.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        known = batch.select("visitor_id", "requested_ms", "path").dropna()
        carts = known.withColumn("product_id", product_in(F.col("path"), "/cart/add?product=")) \
            .filter("product_id IS NOT NULL").select("visitor_id", "product_id", "requested_ms").distinct()
        carts.write.mode("overwrite").parquet(f"{sink}/carts/batch={batch_id}")
        paid = known.filter(F.col("path") == CHECKOUT).groupBy("visitor_id", _day(F.col("requested_ms")).alias("day")) \
            .agg(F.min("requested_ms").alias("first_ms"), F.max("requested_ms").alias("last_ms"))
        paid.write.mode("overwrite").parquet(f"{sink}/checkouts/batch={batch_id}")

    run_available(requests.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(write_batch).trigger(availableNow=True).start())


def abandoned_carts(spark: SparkSession, sink: str, products: DataFrame) -> DataFrame:
    """The carts that are abandoned by all requests stored so far, with their product's name.

    The day after a cart request ends on the next calendar day. So there is a checkout in
    time if the last one of the same day is not earlier than the cart, or the first one
    of the next day is at most a day later.
    """
    stored = spark.read.schema(CARTS).parquet(f"{sink}/carts").drop("batch").distinct()
    paid = spark.read.schema(CHECKOUTS).parquet(f"{sink}/checkouts").groupBy("visitor_id", "day").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
    same_day = paid.select("visitor_id", "day", "last_ms")
    next_day = paid.select("visitor_id", (F.col("day") - 1).alias("day"), "first_ms")
    at = F.col("requested_ms")
    in_time = (F.coalesce(F.col("last_ms") >= at, F.lit(False))
               | F.coalesce(F.col("first_ms") - at <= MILLIS_PER_DAY, F.lit(False)))
    return (stored.withColumn("day", _day(at)).join(same_day, ["visitor_id", "day"], "left")
            .join(next_day, ["visitor_id", "day"], "left").filter(~in_time)
            .join(products, "product_id").select("visitor_id", "product_id", "requested_ms", "product_name"))


def streaming_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the page requests; catalogue products left in a cart without a checkout within a day."""
    base = run_dir(spark, "streaming_abandoned_carts")
    start_cart_watch(table_stream(spark, data_dir, "site_requests"), f"{base}/sink", f"{base}/checkpoint")
    return abandoned_carts(spark, f"{base}/sink",
                           read_table(spark, data_dir, "store_products", ["product_id", "product_name"]))


STREAMING_ABANDONED_CARTS_SQL = """
WITH r AS (SELECT visitor_id, requested_ms, path FROM site_requests
           WHERE visitor_id IS NOT NULL AND requested_ms IS NOT NULL AND path IS NOT NULL)
SELECT DISTINCT r.visitor_id, p.product_id, r.requested_ms, p.product_name
FROM r JOIN store_products p ON r.path = '/cart/add?product=' || p.product_id
WHERE NOT EXISTS (SELECT 1 FROM r c WHERE c.visitor_id = r.visitor_id AND c.path = '/checkout'
                  AND c.requested_ms BETWEEN r.requested_ms AND r.requested_ms + 86400000)
"""
