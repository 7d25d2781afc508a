"""Loyalty programme export: nested parsing, lookups, catalog workflows and upserts.

Lines look like ``cust_id|fname|lname|email|level|phone|order_ids|order_value``
where ``phone`` is a map (``HOME:408-555-0101,WORK:...``), ``order_ids`` a
list and ``order_value`` a four-integer struct (``min,max,avg,total``).

The stored ``loyalty_program`` table holds the eight declared columns and,
after them, the ``line_id`` of the source line as a row key, so rows read
back can be tied to their line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.money import cents
from millrace.operators.catalog import (
    describe_columns,
    drop_table,
    list_tables,
    rename_column,
    rename_table,
    save_table,
)
from millrace.operators.merge import latest_per_key, upsert_latest
from millrace.plans.retail import order_lines
from millrace.session import job_database, store_database
from millrace.sources.delimited import LOYALTY_FIELDS, parse_loyalty
from millrace.sources.tables import read_table

HOME = "HOME"


def loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed loyalty lines: ``line_id`` and the eight typed columns."""
    return parse_loyalty(read_table(spark, data_dir, "loyalty_lines", ["line_id", "value"]))


def create_loyalty_table(spark: SparkSession, data_dir: str, table: str) -> None:
    """Store the parsed export as ``table`` (replacing it): declared columns, then ``line_id``."""
    save_table(loyalty(spark, data_dir).select(*LOYALTY_FIELDS, "line_id"), table)


def loyalty_load(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Parse the export into the nested ``loyalty_program`` table and return its rows."""
    name = table or f"{store_database(spark)}.loyalty_program"
    create_loyalty_table(spark, data_dir, name)
    return spark.table(name).select("line_id", *LOYALTY_FIELDS)


def member_lookup(cust_id: Column, member: str | int) -> Column:
    """Match a member id given as a number or as its digits written as text."""
    return cust_id == F.lit(str(member)).try_cast("bigint")


def loyalty_home_phone(spark: SparkSession, data_dir: str,
                       member: str | int | None = None) -> DataFrame:
    """Each member's ``HOME`` phone (case-sensitive key; first value of a repeated key)."""
    parsed = loyalty(spark, data_dir)
    if member is not None:
        parsed = parsed.filter(member_lookup(F.col("cust_id"), member))
    return parsed.select("line_id", "cust_id",
                         F.try_element_at("phone", F.lit(HOME)).alias("home_phone"))


def loyalty_third_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based element 2 of each member's order list; NULL for shorter lists."""
    return loyalty(spark, data_dir).select("line_id", "cust_id",
                                           F.get("order_ids", 2).alias("order_id"))


def loyalty_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``total`` field of each member's order-value struct."""
    return loyalty(spark, data_dir).select("line_id", "cust_id",
                                           F.col("order_value.total").alias("total"))


def loyalty_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct members per level text as written (NULL level is a group)."""
    return (loyalty(spark, data_dir).groupBy("level")
            .agg(F.count_distinct("cust_id").alias("n")))


def loyalty_order_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed order id with its position and the order's status."""
    members = loyalty(spark, data_dir).select(
        "line_id", "cust_id", F.posexplode("order_ids").alias("position", "order_id"))
    listed = members.filter(F.col("order_id").isNotNull())
    statuses = (read_table(spark, data_dir, "store_orders", ["order_id", "order_status"])
                .groupBy("order_id").agg(F.min("order_status").alias("order_status")))
    return (listed.join(statuses, "order_id", "left")
            .select("line_id", "cust_id", F.col("position").cast("int"), "order_id",
                    "order_status"))


def rename_level_to_status(spark: SparkSession, database: str, data_dir: str) -> str:
    """Build ``loyalty_program``, rename its ``level`` column to ``status`` in place and
    the table to ``reward_program``; returns the new table name."""
    old = f"{database}.loyalty_program"
    new = f"{database}.reward_program"
    drop_table(spark, new)
    create_loyalty_table(spark, data_dir, old)
    rename_column(spark, old, "level", "status")
    rename_table(spark, old, new)
    return new


def loyalty_rename_and_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename ``level`` to ``status`` and the table to ``reward_program``, then read
    ``line_id, cust_id, status`` by the new names."""
    table = rename_level_to_status(spark, store_database(spark), data_dir)
    return spark.table(table).select("line_id", "cust_id", "status")


def describe_loyalty_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared columns of the renamed table in order, with their types.

    Describes ``reward_program`` as left by :func:`loyalty_rename_and_read`;
    only when it does not exist yet is the load-and-rename run first.
    """
    table = f"{store_database(spark)}.reward_program"
    if not spark.catalog.tableExists(table):
        table = rename_level_to_status(spark, store_database(spark), data_dir)
    described = describe_columns(spark, table)
    return described.filter(F.col("position") <= len(LOYALTY_FIELDS))


def drop_and_list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """In a database of its own holding ``ratings``, ``orders_corrected`` and
    ``reward_program``: drop ``reward_program`` if it exists (twice, the second
    a no-op) and list the tables left."""
    from millrace.plans.ratings import load_ratings_table
    from millrace.plans.retail import orders_corrected

    database = job_database(spark, "warehouse_jobs")
    load_ratings_table(spark, data_dir, f"{database}.ratings")
    orders_corrected(spark, data_dir, table=f"{database}.orders_corrected")
    rename_level_to_status(spark, database, data_dir)
    for _ in range(2):
        drop_table(spark, f"{database}.reward_program")
    return list_tables(spark, database)


def loyalty_merge_latest(spark: SparkSession, data_dir: str,
                         table: str | None = None) -> DataFrame:
    """Upsert the export into a table keyed by ``cust_id``: each member keeps the
    line with the largest ``line_id``. Re-running with the same lines changes nothing.

    The older half of the lines is applied first, and the newer half then updates it."""
    parsed = loyalty(spark, data_dir).filter(F.col("cust_id").isNotNull())
    # Without a target, the export is merged into a new table of its own, so members
    # of another export never mix in.
    name = table or f"{job_database(spark, 'loyalty_merge')}.loyalty_current"
    middle = parsed.agg(F.percentile_approx("line_id", 0.5)).first()[0] or 0
    for batch in (parsed.filter(F.col("line_id") <= middle), parsed.filter(F.col("line_id") > middle)):
        upsert_latest(spark, name, batch, "cust_id", "line_id")
    return spark.table(name).select("cust_id", "line_id", *LOYALTY_FIELDS[1:])


def latest_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged state without storing it: latest line per member."""
    parsed = loyalty(spark, data_dir).filter(F.col("cust_id").isNotNull())
    return latest_per_key(parsed, "cust_id", "line_id")


# DuckDB reference SQL: the fields of a loyalty line.
_LOYALTY_FIELDS_SQL = """
SELECT line_id,
  CASE WHEN regexp_full_match(nullif(f[1], '\\N'), '[+-]?[0-9]+')
       THEN TRY_CAST(nullif(f[1], '\\N') AS BIGINT) END AS cust_id,
  nullif(f[5], '\\N') AS level, nullif(f[6], '\\N') AS phone_text,
  nullif(f[7], '\\N') AS orders_text, nullif(f[8], '\\N') AS value_text
FROM (SELECT line_id, string_split(value, '|') AS f FROM loyalty_lines)
"""

LOYALTY_THIRD_ORDER_SQL = f"""
SELECT line_id, cust_id,
  CASE WHEN regexp_full_match(string_split(orders_text, ',')[3], '[+-]?[0-9]+')
       THEN TRY_CAST(string_split(orders_text, ',')[3] AS BIGINT) END AS order_id
FROM ({_LOYALTY_FIELDS_SQL})
"""

LOYALTY_TOTAL_SQL = f"""
SELECT line_id, cust_id,
  CASE WHEN regexp_full_match(string_split(value_text, ',')[4], '[+-]?[0-9]+')
       THEN TRY_CAST(string_split(value_text, ',')[4] AS INTEGER) END AS total
FROM ({_LOYALTY_FIELDS_SQL})
"""

LOYALTY_HOME_PHONE_SQL = f"""
SELECT line_id, cust_id,
  CASE WHEN instr(h, ':') > 0 THEN substr(h, instr(h, ':') + 1) END AS home_phone
FROM (SELECT line_id, cust_id,
        list_filter(string_split(phone_text, ','), lambda x: split_part(x, ':', 1) = 'HOME')[1] AS h
      FROM ({_LOYALTY_FIELDS_SQL}))
"""

LOYALTY_LEVEL_COUNTS_SQL = f"""
SELECT level, count(DISTINCT cust_id) AS n FROM ({_LOYALTY_FIELDS_SQL}) GROUP BY level
"""

LOYALTY_ORDER_STATUSES_SQL = f"""
WITH items AS (
  SELECT line_id, cust_id, CAST(pos - 1 AS INTEGER) AS position,
    CASE WHEN regexp_full_match(item, '[+-]?[0-9]+') THEN TRY_CAST(item AS BIGINT) END AS order_id
  FROM (SELECT line_id, cust_id, unnest(string_split(orders_text, ',')) AS item,
               unnest(range(1, len(string_split(orders_text, ',')) + 1)) AS pos
        FROM ({_LOYALTY_FIELDS_SQL}) WHERE orders_text <> ''))
SELECT i.line_id, i.cust_id, i.position, i.order_id, o.order_status
FROM items i LEFT JOIN (SELECT DISTINCT order_id, order_status FROM store_orders) o
  ON o.order_id = i.order_id
WHERE i.order_id IS NOT NULL
"""

LOYALTY_RENAME_AND_READ_SQL = f"SELECT line_id, cust_id, level AS status FROM ({_LOYALTY_FIELDS_SQL})"


def loyalty_order_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's order-value summary recomputed from the order lines, and whether the
    stored one agrees.

    An order's value is the exact sum of its lines, cut to whole units. Ids listed twice
    count once, and ids without a line not at all. A member without such an order has no
    values, which agrees only with a stored summary without values.
    """
    members = loyalty(spark, data_dir).select("line_id", "cust_id", "order_ids", "order_value")
    values = order_lines(spark, data_dir, "order_item_order_id", "order_item_subtotal").groupBy(
        F.col("order_item_order_id").alias("order_id")).agg(
        F.coalesce(F.sum(cents(F.col("order_item_subtotal"))), F.lit(0)).cast("bigint").alias("value"))
    listed = members.select("line_id", F.explode(F.array_distinct("order_ids")).alias("order_id"))
    found = listed.join(values, "order_id").groupBy("line_id").agg(
        F.count("*").alias("n_orders"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.expr("sum(value) div count(*)").alias("avg_value"), F.sum("value").alias("total_value"))
    agrees = F.lit(True)
    for field in ("min", "max", "avg", "total"):
        agrees = agrees & F.col(f"order_value.{field}").eqNullSafe(F.col(f"{field}_value"))
    return members.join(found, "line_id", "left").select(
        "line_id", "cust_id", F.coalesce("n_orders", F.lit(0)).alias("n_orders"), "min_value", "max_value",
        "avg_value", "total_value", agrees.alias("agrees"))
