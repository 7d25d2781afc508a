"""Address history of customers, kept up to date from a feed of address changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.catalog import save_table
from millrace.operators.merge import upsert_latest
from millrace.session import job_database, store_database
from millrace.sources.tables import read_table

FIELDS = ["street", "city", "state", "zipcode"]


def address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``change_id, customer_id, valid_from_ms`` and the full address of each dated change."""
    return read_table(spark, data_dir, "store_address_changes").filter("change_ms IS NOT NULL").select(
        "change_id", F.col("change_customer_id").alias("customer_id"), F.col("change_ms").alias("valid_from_ms"),
        *[F.col(f"change_{field}").alias(field) for field in FIELDS])


def apply_changes(spark: SparkSession, changes: DataFrame, table: str) -> None:
    """Add a batch of changes to ``table``, which keeps one per customer and time.

    Of changes at the same time the last to arrive counts, in whatever batch it comes.
    """
    keyed = changes.withColumn("moment", F.struct("customer_id", "valid_from_ms"))
    upsert_latest(spark, table, keyed, "moment", "change_id")


def address_periods(changes: DataFrame) -> DataFrame:
    """Periods of unchanged address per customer, from one change per customer and time.

    Each period ends where the next begins; the last has no end. A change to the address
    already held starts nothing new.
    """
    in_time = Window.partitionBy("customer_id").orderBy("valid_from_ms")
    address = F.struct(*FIELDS)
    # Two structs are equal if all fields are, and null equals null.
    moves = changes.withColumn("held", F.lag(address).over(in_time)).filter(~F.col("held").eqNullSafe(address))
    return moves.select("customer_id", "valid_from_ms", F.lead("valid_from_ms").over(in_time).alias("valid_to_ms"), *FIELDS)


def customer_address_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Each customer's addresses with the time they were valid, stored as a table.

    The feed is applied in two batches, as it arrives; changes dated earlier than those
    already stored find their place. Without ``table``, the changes are kept in a new
    database and the history replaces the stored ``address_history``.
    """
    database = job_database(spark, "addresses") if table is None else None
    stored = f"{database}.address_changes" if database else f"{table}_changes"
    changes = address_changes(spark, data_dir)
    middle = changes.agg(F.percentile_approx("change_id", 0.5)).first()[0] or 0
    for batch in (changes.filter(F.col("change_id") > middle), changes.filter(F.col("change_id") <= middle)):
        apply_changes(spark, batch, stored)
    name = table or f"{store_database(spark)}.address_history"
    save_table(address_periods(spark.table(stored)), name)
    return spark.table(name)


CUSTOMER_ADDRESS_HISTORY_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY change_customer_id, change_ms ORDER BY change_id DESC) AS place
           FROM store_address_changes WHERE change_ms IS NOT NULL),
     a AS (SELECT change_customer_id AS customer_id, change_ms AS ms, change_street AS street, change_city AS city,
                  change_state AS state, change_zipcode AS zipcode FROM c WHERE place = 1),
     h AS (SELECT *, row_number() OVER w AS number, lag(street) OVER w AS s, lag(city) OVER w AS t, lag(state) OVER w AS u,
                  lag(zipcode) OVER w AS v FROM a WINDOW w AS (PARTITION BY customer_id ORDER BY ms)),
     m AS (SELECT * FROM h WHERE number = 1 OR street IS DISTINCT FROM s OR city IS DISTINCT FROM t
           OR state IS DISTINCT FROM u OR zipcode IS DISTINCT FROM v)
SELECT customer_id, ms AS valid_from_ms, lead(ms) OVER (PARTITION BY customer_id ORDER BY ms) AS valid_to_ms,
       street, city, state, zipcode FROM m
"""
