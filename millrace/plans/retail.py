"""Retail warehouse jobs: customers, products, orders, order lines and revenue.

Conventions shared by every job here:

- ``store_orders`` and ``store_order_items`` may contain re-delivered rows;
  rows with the same id are exact copies, so each id counts once.
- "Completed" means ``order_status`` exactly ``'COMPLETE'`` (variants such
  as ``'complete'`` do not qualify).
- Dates are UTC calendar dates of the epoch-millisecond ``order_date``;
  a one-day filter is expressed as a millisecond range so it reaches the
  Parquet scan as a pushed filter.
- Revenue sums subtotals rounded half-up to cents as decimals, so no
  partitioning can change the total.
- Joins carry no unconditional broadcast hints: the catalogue tables are
  broadcast by Spark's size check (and AQE at run time) while they are
  small, and fall back to sort-merge joins when they are not; one day's
  orders are broadcast only after a count shows they are few.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame. Where
a DuckDB statement can state the expected result over the same tables, it
sits next to the job as ``<JOB>_SQL``.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.money import cents, dollars
from millrace.functions.time import datestr_from_millis, utc_date_from_millis
from millrace.operators.catalog import save_table
from millrace.operators.rows import broadcast_if_small, distinct_by_key, top_k, top_k_per_group
from millrace.operators.sketch import approx_distinct, approx_quantiles
from millrace.session import run_dir, store_database, work_root
from millrace.sources.sinks import write_quarantine
from millrace.sources.tables import read_table

COMPLETE = "COMPLETE"
DAY = "2014-05-17"

CUSTOMER_COLUMNS = ("customer_id", "customer_fname", "customer_lname", "customer_email",
                    "customer_password", "customer_street", "customer_city",
                    "customer_state", "customer_zipcode")


# ----------------------------------------------------------------- inputs --

def order_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct order lines (one row per ``order_item_id``) with the given columns."""
    cols = ["order_item_id", *[c for c in columns if c != "order_item_id"]]
    return distinct_by_key(read_table(spark, data_dir, "store_order_items", cols),
                           ["order_item_id"])


def orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per order id with the given columns.

    Rows sharing an order id are exact copies, so any copy's values serve;
    grouping by the id (rather than ``distinct`` on all columns) leaves the
    result hash-partitioned by the id, so a later join on it needs no
    second shuffle of the orders.
    """
    cols = [c for c in columns if c != "order_id"]
    raw = read_table(spark, data_dir, "store_orders", ["order_id", *cols])
    return raw.groupBy("order_id").agg(*[F.min(c).alias(c) for c in cols]) if cols \
        else raw.select("order_id").distinct()


def day_range_millis(day: str, zone: str = "UTC") -> tuple[int, int]:
    """First and last epoch millisecond of a calendar day in ``zone`` (23 or 25 hours
    long on daylight-saving changes)."""
    tz = ZoneInfo(zone)
    start = dt.datetime.fromisoformat(day).replace(tzinfo=tz)
    end = (start + dt.timedelta(days=1)).replace(tzinfo=tz)
    return int(start.timestamp() * 1000), int(end.timestamp() * 1000) - 1


def completed_order_ids(spark: SparkSession, data_dir: str, day: str | None = None,
                        zone: str = "UTC") -> DataFrame:
    """Ids of completed orders, optionally placed on one calendar day in ``zone``."""
    raw = read_table(spark, data_dir, "store_orders", ["order_id", "order_date", "order_status"])
    cond = F.col("order_status") == F.lit(COMPLETE)
    if day is not None:
        first, last = day_range_millis(day, zone)
        cond = cond & F.col("order_date").between(first, last)
    return raw.filter(cond).select("order_id").distinct()


def households(with_city: bool) -> Column:
    """Address string per customer: street, [city,] state and zip joined by spaces;
    NULL when any part is NULL. Exact text: no trimming or case folding."""
    parts = ["customer_street", *(["customer_city"] if with_city else []),
             "customer_state", "customer_zipcode"]
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(" "))
        pieces.append(F.col(p))
    return F.concat(*pieces)


# -------------------------------------------------------------- customers --

def customer_search(spark: SparkSession, data_dir: str, name_pattern: str = "Br%an",
                    city: str = "CinderFalls") -> DataFrame:
    """Customers whose first name matches a ``%`` wildcard pattern (whole name,
    case-sensitive) and whose city equals ``city`` exactly."""
    customers = read_table(spark, data_dir, "store_customers", CUSTOMER_COLUMNS)
    return customers.filter((F.col("customer_city") == F.lit(city))
                            & F.col("customer_fname").like(name_pattern))


CUSTOMER_SEARCH_SQL = """
SELECT * FROM store_customers
WHERE customer_fname LIKE 'Br%an' AND customer_city = 'CinderFalls'
"""


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of customer rows with a customer id."""
    customers = read_table(spark, data_dir, "store_customers", ["customer_id"])
    return customers.agg(F.count("customer_id").alias("n"))


CUSTOMER_COUNT_SQL = "SELECT count(customer_id) AS n FROM store_customers"


def household_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postal addresses, once without and once with the city."""
    customers = read_table(spark, data_dir, "store_customers")
    return customers.agg(
        F.count_distinct(households(False)).alias("n_without_city"),
        F.count_distinct(households(True)).alias("n_with_city"))


HOUSEHOLD_COUNT_SQL = """
SELECT count(DISTINCT customer_street || ' ' || customer_state || ' ' || customer_zipcode)
         AS n_without_city,
       count(DISTINCT customer_street || ' ' || customer_city || ' ' || customer_state
                      || ' ' || customer_zipcode) AS n_with_city
FROM store_customers
"""


def approx_household_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The household counts of :func:`household_count` from HyperLogLog sketches
    (relative error about 0.4%; one pass, no shuffle of the addresses)."""
    customers = read_table(spark, data_dir, "store_customers")
    return customers.agg(
        approx_distinct(households(False)).alias("n_without_city"),
        approx_distinct(households(True)).alias("n_with_city"))


def household_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households (full address with city) shared by two or more customers."""
    customers = read_table(spark, data_dir, "store_customers")
    keyed = customers.select(households(True).alias("household"), "customer_id")
    return (keyed.filter(F.col("household").isNotNull())
            .groupBy("household")
            .agg(F.count("*").alias("n_customers"),
                 F.min("customer_id").alias("first_customer_id"))
            .filter(F.col("n_customers") >= 2))


HOUSEHOLD_MEMBERS_SQL = """
SELECT household, count(*) AS n_customers, min(customer_id) AS first_customer_id
FROM (SELECT customer_street || ' ' || customer_city || ' ' || customer_state || ' '
             || customer_zipcode AS household, customer_id FROM store_customers)
WHERE household IS NOT NULL
GROUP BY household HAVING count(*) >= 2
"""


def state_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per state, largest first, ties by state."""
    customers = read_table(spark, data_dir, "store_customers", ["customer_state", "customer_id"])
    counts = customers.groupBy("customer_state").agg(F.count("customer_id").alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("customer_state"))


STATE_CUSTOMER_COUNTS_SQL = """
SELECT customer_state, count(customer_id) AS n FROM store_customers
GROUP BY customer_state ORDER BY n DESC, customer_state
"""


def top_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state with the most customers (ties: smaller state name)."""
    customers = read_table(spark, data_dir, "store_customers", ["customer_state", "customer_id"])
    counts = customers.groupBy("customer_state").agg(F.count("customer_id").alias("n"))
    return top_k(counts, 1, [F.desc("n"), F.asc("customer_state")])


TOP_STATE_SQL = """
SELECT customer_state, count(customer_id) AS n FROM store_customers
GROUP BY customer_state ORDER BY n DESC, customer_state LIMIT 1
"""


# --------------------------------------------------------------- products --

def cheapest_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` cheapest priced products (ties by id)."""
    products = read_table(spark, data_dir, "store_products",
                          ["product_id", "product_price", "product_name"])
    priced = products.filter(F.col("product_price").isNotNull())
    return top_k(priced, k, [F.asc("product_price"), F.asc("product_id")])


CHEAPEST_PRODUCTS_SQL = """
SELECT product_id, product_price, product_name FROM store_products
WHERE product_price IS NOT NULL ORDER BY product_price, product_id LIMIT 10
"""


def products_at_price(spark: SparkSession, data_dir: str, price: float = 0.0) -> DataFrame:
    """Distinct product names whose price equals ``price`` exactly (as FLOAT)."""
    products = read_table(spark, data_dir, "store_products", ["product_name", "product_price"])
    return (products.filter(F.col("product_price") == F.lit(price).cast("float"))
            .select("product_name").distinct())


PRODUCTS_AT_PRICE_SQL = """
SELECT DISTINCT product_name FROM store_products WHERE product_price = CAST(0.0 AS FLOAT)
"""


def top_products(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` catalogue products with the most distinct order lines.

    Plan: one shuffle to de-duplicate lines by id, a partially aggregated
    count per product (a hot product costs one counter per task), a join of
    at most one row per product with the catalogue, and a top-k.
    """
    lines = order_lines(spark, data_dir, "order_item_product_id")
    counts = lines.groupBy("order_item_product_id").agg(F.count("*").alias("n"))
    products = read_table(spark, data_dir, "store_products", ["product_id", "product_name"])
    named = counts.join(products, counts.order_item_product_id == products.product_id)
    return top_k(named.select("product_name", "product_id", "n"), k,
                 [F.desc("n"), F.asc("product_id")])


TOP_PRODUCTS_SQL = """
SELECT p.product_name, p.product_id, count(DISTINCT i.order_item_id) AS n
FROM store_order_items i JOIN store_products p ON i.order_item_product_id = p.product_id
GROUP BY p.product_name, p.product_id
ORDER BY n DESC, p.product_id LIMIT 3
"""


def price_mismatch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose unit price differs from the catalogue's (single precision)."""
    lines = order_lines(spark, data_dir, "order_item_product_id", "order_item_product_price")
    products = (read_table(spark, data_dir, "store_products", ["product_id", "product_price"])
                .filter(F.col("product_price").isNotNull()))
    joined = lines.join(products, lines.order_item_product_id == products.product_id)
    return (joined.filter(F.col("order_item_product_price") != F.col("product_price"))
            .select("order_item_id", "order_item_product_id", "order_item_product_price",
                    "product_price"))


PRICE_MISMATCH_LINES_SQL = """
SELECT DISTINCT i.order_item_id, i.order_item_product_id, i.order_item_product_price,
       p.product_price
FROM store_order_items i JOIN store_products p ON i.order_item_product_id = p.product_id
WHERE p.product_price IS NOT NULL AND i.order_item_product_price <> p.product_price
"""


# ----------------------------------------------------------------- orders --

def orders_corrected(spark: SparkSession, data_dir: str, table: str | None = None,
                     zone: str = "UTC") -> DataFrame:
    """Orders with ``order_datestr``, the UTC ``yyyy-MM-dd HH:mm:ss`` of the
    epoch-millisecond date (sub-second part dropped), saved as a table.

    A rerun replaces the table. The conversion is integer arithmetic on a
    zone-less timestamp, so the session time zone does not matter.
    """
    raw = read_table(spark, data_dir, "store_orders",
                     ["order_id", "order_date", "order_customer_id", "order_status"])
    result = raw.withColumn("order_datestr", datestr_from_millis(F.col("order_date"), zone))
    name = table or f"{store_database(spark)}.orders_corrected"
    save_table(result, name)
    return spark.table(name)


ORDERS_CORRECTED_SQL = """
SELECT order_id, order_date, order_customer_id, order_status,
       strftime(make_timestamp(CAST(floor(order_date / 1000) AS BIGINT) * 1000000),
                '%Y-%m-%d %H:%M:%S') AS order_datestr
FROM store_orders
"""


def orders_on_day(spark: SparkSession, data_dir: str, day: str = DAY,
                  zone: str = "UTC") -> DataFrame:
    """Number of distinct completed orders placed on a calendar day (UTC by default)."""
    return completed_order_ids(spark, data_dir, day, zone).agg(F.count("*").alias("n"))


ORDERS_ON_DAY_SQL = """
SELECT count(DISTINCT order_id) AS n FROM store_orders
WHERE order_status = 'COMPLETE'
  AND DATE '1970-01-01' + CAST(floor(order_date / 86400000) AS INTEGER) = DATE '2014-05-17'
"""


def completed_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct completed orders per UTC calendar year and month."""
    raw = read_table(spark, data_dir, "store_orders", ["order_id", "order_date", "order_status"])
    done = raw.filter((F.col("order_status") == F.lit(COMPLETE)) & F.col("order_date").isNotNull())
    day = utc_date_from_millis(F.col("order_date"))
    monthly = done.select(F.year(day).alias("year"), F.month(day).alias("month"), "order_id")
    return monthly.groupBy("year", "month").agg(F.count_distinct("order_id").alias("n"))


COMPLETED_ORDERS_BY_MONTH_SQL = """
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(DISTINCT order_id) AS n
FROM (SELECT order_id, DATE '1970-01-01' + CAST(floor(order_date / 86400000) AS INTEGER) AS d
      FROM store_orders WHERE order_status = 'COMPLETE' AND order_date IS NOT NULL)
GROUP BY 1, 2
"""


def orders_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per status whose customer id is not in the customer table."""
    placed = orders(spark, data_dir, "order_customer_id", "order_status")
    customers = read_table(spark, data_dir, "store_customers", ["customer_id"])
    orphans = placed.join(customers, placed.order_customer_id == customers.customer_id,
                          "left_anti")
    return orphans.groupBy("order_status").agg(F.count_distinct("order_id").alias("n"))


ORDERS_WITHOUT_CUSTOMER_SQL = """
SELECT order_status, count(DISTINCT order_id) AS n FROM store_orders o
WHERE NOT EXISTS (SELECT 1 FROM store_customers c WHERE c.customer_id = o.order_customer_id)
GROUP BY order_status
"""


# ------------------------------------------------------------ order lines --

def orphan_order_lines(spark: SparkSession, data_dir: str,
                       quarantine: str | None = None) -> DataFrame:
    """Distinct order lines whose order is missing, written to a quarantine folder."""
    lines = order_lines(spark, data_dir, "order_item_order_id", "order_item_product_id",
                        "order_item_subtotal")
    known = read_table(spark, data_dir, "store_orders", ["order_id"])
    orphans = lines.join(known, lines.order_item_order_id == known.order_id, "left_anti")
    path = quarantine or f"{run_dir(spark, 'orphan_order_lines')}/quarantine"
    write_quarantine(orphans, path)
    return spark.read.parquet(path)


ORPHAN_ORDER_LINES_SQL = """
SELECT DISTINCT order_item_id, order_item_order_id, order_item_product_id, order_item_subtotal
FROM store_order_items i
WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = i.order_item_order_id)
"""


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order line ids delivered more than once, with their number of copies."""
    items = read_table(spark, data_dir, "store_order_items", ["order_item_id"])
    return (items.groupBy("order_item_id").agg(F.count("*").alias("copies"))
            .filter(F.col("copies") > 1))


DUPLICATE_ORDER_LINES_SQL = """
SELECT order_item_id, count(*) AS copies FROM store_order_items
GROUP BY order_item_id HAVING count(*) > 1
"""


def order_lines_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and lines per order status; lines without an order under ``MISSING_ORDER``.

    The NULL status is a group of its own, distinct from the missing order.
    """
    placed = orders(spark, data_dir, "order_status")
    lines = order_lines(spark, data_dir, "order_item_order_id")
    per_status = (placed.groupBy("order_status")
                  .agg(F.count("*").alias("n_orders"))
                  .select(F.lit(True).alias("found"), "order_status", "n_orders",
                          F.lit(0).cast("bigint").alias("n_lines")))
    matched = lines.join(placed, lines.order_item_order_id == placed.order_id, "left")
    line_counts = (matched.groupBy(F.col("order_id").isNotNull().alias("found"), "order_status")
                   .agg(F.count("*").alias("n_lines"))
                   .select("found", "order_status", F.lit(0).cast("bigint").alias("n_orders"),
                           "n_lines"))
    # The MISSING_ORDER row is always present, with 0 lines when none are orphaned.
    missing_row = spark.range(1).select(
        F.lit(False).alias("found"), F.lit(None).cast("string").alias("order_status"),
        F.lit(0).cast("bigint").alias("n_orders"), F.lit(0).cast("bigint").alias("n_lines"))
    combined = per_status.unionByName(line_counts).unionByName(missing_row)
    summed = combined.groupBy("found", "order_status").agg(
        F.sum("n_orders").alias("n_orders"), F.sum("n_lines").alias("n_lines"))
    return summed.select(
        F.when(F.col("found"), F.col("order_status"))
        .otherwise(F.lit("MISSING_ORDER")).alias("order_status"),
        "n_orders", "n_lines")


ORDER_LINES_PER_STATUS_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_status FROM store_orders),
     l AS (SELECT DISTINCT order_item_id, order_item_order_id FROM store_order_items),
     lo AS (SELECT l.order_item_id, o.order_id, o.order_status
            FROM l LEFT JOIN o ON l.order_item_order_id = o.order_id),
     per_status AS (SELECT order_status, count(*) AS n_orders FROM o GROUP BY order_status),
     line_status AS (SELECT order_status, count(*) AS n_lines FROM lo
                     WHERE order_id IS NOT NULL GROUP BY order_status)
SELECT s.order_status, s.n_orders, coalesce(ls.n_lines, 0) AS n_lines
FROM per_status s LEFT JOIN line_status ls ON s.order_status IS NOT DISTINCT FROM ls.order_status
UNION ALL
SELECT 'MISSING_ORDER', 0, (SELECT count(*) FROM lo WHERE order_id IS NULL)
"""


def _pair_counts(baskets: DataFrame) -> DataFrame:
    """``product_a, product_b, n_orders`` from the pairs inside each basket (a < b)."""
    a, b = baskets.alias("a"), baskets.alias("b")
    pairs = (a.join(b, (F.col("a.order_id") == F.col("b.order_id"))
                    & (F.col("a.product") < F.col("b.product")))
             .select(F.col("a.product").alias("product_a"), F.col("b.product").alias("product_b")))
    return pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders"))


def frequent_product_pairs(spark: SparkSession, data_dir: str, k: int = 20,
                           small_basket: int = 64) -> DataFrame:
    """The ``k`` product pairs found together in the most orders (exact).

    Orders with at most ``small_basket`` distinct products are paired in
    full (at most ``small_basket^2 / 2`` pairs each). Their ``k``-th best pair
    count is a lower bound ``LB`` on the true ``k``-th best count, and a pair
    can only reach ``LB`` if both products are in at least ``LB`` orders.
    Larger orders are therefore paired only among those frequent products,
    so one huge order cannot produce all its pairs. Pairs with an
    infrequent product keep an under-count, which is still below ``LB`` and
    so below every pair returned: the top ``k`` and their counts are exact.
    """
    work_root(spark)
    baskets = (read_table(spark, data_dir, "store_order_items",
                          ["order_item_order_id", "order_item_product_id"])
               .select(F.col("order_item_order_id").alias("order_id"),
                       F.col("order_item_product_id").alias("product"))
               .distinct())
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("size"))
    sized = baskets.join(sizes, "order_id").checkpoint()
    order = [F.desc("n_orders"), F.asc("product_a"), F.asc("product_b")]
    small_counts = _pair_counts(sized.filter(F.col("size") <= small_basket)
                                .select("order_id", "product"))
    if sized.filter(F.col("size") > small_basket).limit(1).count() == 0:
        return top_k(small_counts, k, order)
    small_counts = small_counts.checkpoint()
    bound = (top_k(small_counts, k, [F.desc("n_orders")])
             .agg(F.min("n_orders"), F.count("*")).first())
    lower_bound = bound[0] if bound[1] >= k else 1
    support = baskets.groupBy("product").agg(F.count("*").alias("n"))
    frequent = broadcast_if_small(support.filter(F.col("n") >= lower_bound).select("product"))
    large = (sized.filter(F.col("size") > small_basket).select("order_id", "product")
             .join(frequent, "product", "left_semi"))
    counts = (small_counts.unionByName(_pair_counts(large))
              .groupBy("product_a", "product_b").agg(F.sum("n_orders").alias("n_orders")))
    return top_k(counts, k, order)


FREQUENT_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_item_order_id AS order_id, order_item_product_id AS product
           FROM store_order_items)
SELECT x.product AS product_a, y.product AS product_b, count(*) AS n_orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product < y.product
GROUP BY 1, 2 ORDER BY n_orders DESC, product_a, product_b LIMIT 20
"""


def top_products_per_state(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per customer state, the ``k`` products with the most order lines.

    Lines are reduced to (state, product) counts before the per-state
    ranking, so a state holding a third of the customers only adds rows to
    a partially aggregated count, not to one task's sort.
    """
    lines = order_lines(spark, data_dir, "order_item_order_id", "order_item_product_id")
    placed = orders(spark, data_dir, "order_customer_id")
    customers = read_table(spark, data_dir, "store_customers", ["customer_id", "customer_state"])
    products = read_table(spark, data_dir, "store_products", ["product_id", "product_name"])
    located = (lines.join(placed, lines.order_item_order_id == placed.order_id)
               .join(customers, F.col("order_customer_id") == customers.customer_id))
    counts = (located.groupBy("customer_state", F.col("order_item_product_id").alias("product_id"))
              .agg(F.count("*").alias("n")))
    named = counts.join(products, "product_id")
    ranked = top_k_per_group(named, ["customer_state"], k,
                             [F.desc("n"), F.asc("product_id")], rank_col="product_rank")
    return ranked.select("customer_state", F.col("product_rank").cast("int"), "product_id",
                         "product_name", "n")


TOP_PRODUCTS_PER_STATE_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, order_item_order_id, order_item_product_id
           FROM store_order_items),
     o AS (SELECT DISTINCT order_id, order_customer_id FROM store_orders),
     c AS (SELECT c.customer_state, l.order_item_product_id AS product_id, count(*) AS n
           FROM l JOIN o ON l.order_item_order_id = o.order_id
                  JOIN store_customers c ON o.order_customer_id = c.customer_id
                  JOIN store_products p ON p.product_id = l.order_item_product_id
           GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY customer_state
                                        ORDER BY n DESC, product_id) AS product_rank FROM c)
SELECT r.customer_state, CAST(r.product_rank AS INTEGER) AS product_rank, r.product_id,
       p.product_name, r.n
FROM r JOIN store_products p ON p.product_id = r.product_id WHERE r.product_rank <= 3
"""


# ---------------------------------------------------------------- revenue --

def revenue_on_day_decimal(spark: SparkSession, data_dir: str, day: str = DAY,
                           zone: str = "UTC") -> DataFrame:
    """One row, ``revenue`` as DECIMAL: lines of orders completed on ``day``."""
    # One day's completed orders: broadcast after a size check, else a shuffle join.
    qualifying = broadcast_if_small(completed_order_ids(spark, data_dir, day, zone))
    items = read_table(spark, data_dir, "store_order_items",
                       ["order_item_id", "order_item_order_id", "order_item_subtotal"])
    # Semi-join first: only the qualifying lines are de-duplicated.
    chosen = items.join(qualifying, items.order_item_order_id == qualifying.order_id, "left_semi")
    lines = distinct_by_key(chosen, ["order_item_id"])
    return lines.agg(F.sum(cents(F.col("order_item_subtotal"))).alias("revenue"))


def revenue_on_day(spark: SparkSession, data_dir: str, day: str = DAY,
                   zone: str = "UTC") -> DataFrame:
    """Revenue of the lines of orders completed on a calendar day (NULL when none)."""
    return revenue_on_day_decimal(spark, data_dir, day, zone).select(
        F.col("revenue").cast("double").alias("revenue"))


REVENUE_ON_DAY_SQL = """
SELECT CAST(sum(CAST(order_item_subtotal AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT order_item_id, order_item_subtotal FROM store_order_items i
      WHERE order_item_order_id IN (
        SELECT order_id FROM store_orders WHERE order_status = 'COMPLETE'
          AND DATE '1970-01-01' + CAST(floor(order_date / 86400000) AS INTEGER)
              = DATE '2014-05-17'))
"""


def revenue_formatted(spark: SparkSession, data_dir: str, day: str = DAY,
                      zone: str = "UTC") -> DataFrame:
    """The day's revenue as ``$`` and two decimals."""
    return revenue_on_day_decimal(spark, data_dir, day, zone).select(
        dollars(F.col("revenue")).alias("revenue_str"))


REVENUE_FORMATTED_SQL = """
SELECT '$' || CAST(sum(CAST(order_item_subtotal AS DECIMAL(18,2))) AS VARCHAR) AS revenue_str
FROM (SELECT DISTINCT order_item_id, order_item_subtotal FROM store_order_items i
      WHERE order_item_order_id IN (
        SELECT order_id FROM store_orders WHERE order_status = 'COMPLETE'
          AND DATE '1970-01-01' + CAST(floor(order_date / 86400000) AS INTEGER)
              = DATE '2014-05-17'))
"""


def daily_completed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: completed orders with lines, and the revenue of their lines.

    Two-level aggregation: per (day, order) first, then per day, which avoids
    a distinct-count expansion.
    """
    raw = read_table(spark, data_dir, "store_orders", ["order_id", "order_date", "order_status"])
    done = (raw.filter((F.col("order_status") == F.lit(COMPLETE)) & F.col("order_date").isNotNull())
            .groupBy("order_id")
            .agg(F.min(utc_date_from_millis(F.col("order_date"))).alias("day")))
    lines = order_lines(spark, data_dir, "order_item_order_id", "order_item_subtotal")
    joined = lines.join(done, lines.order_item_order_id == done.order_id)
    per_order = joined.groupBy("order_id", "day").agg(
        F.sum(cents(F.col("order_item_subtotal"))).alias("revenue"))
    return per_order.groupBy("day").agg(
        F.count("*").alias("n_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"))


DAILY_COMPLETED_REVENUE_SQL = """
WITH d AS (SELECT DISTINCT order_id,
                  DATE '1970-01-01' + CAST(floor(order_date / 86400000) AS INTEGER) AS day
           FROM store_orders WHERE order_status = 'COMPLETE' AND order_date IS NOT NULL),
     l AS (SELECT DISTINCT order_item_id, order_item_order_id, order_item_subtotal
           FROM store_order_items)
SELECT d.day, count(DISTINCT d.order_id) AS n_orders,
       CAST(coalesce(sum(CAST(l.order_item_subtotal AS DECIMAL(18,2))), 0) AS DOUBLE) AS revenue
FROM l JOIN d ON l.order_item_order_id = d.order_id GROUP BY d.day
"""


def top_revenue_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` catalogue products with the highest completed-order revenue."""
    done = completed_order_ids(spark, data_dir)
    items = read_table(spark, data_dir, "store_order_items",
                       ["order_item_id", "order_item_order_id", "order_item_product_id",
                        "order_item_subtotal"])
    chosen = items.join(done, items.order_item_order_id == done.order_id, "left_semi")
    lines = distinct_by_key(chosen, ["order_item_id"])
    revenue = lines.groupBy("order_item_product_id").agg(
        F.sum(cents(F.col("order_item_subtotal"))).alias("revenue"))
    products = read_table(spark, data_dir, "store_products", ["product_id", "product_name"])
    named = revenue.join(products, revenue.order_item_product_id == products.product_id)
    top = top_k(named.select("product_id", "product_name",
                             F.coalesce("revenue", F.lit(0)).alias("revenue")),
                k, [F.desc("revenue"), F.asc("product_id")])
    return top.select("product_id", "product_name", F.col("revenue").cast("double"))


TOP_REVENUE_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, order_item_product_id, order_item_subtotal
           FROM store_order_items
           WHERE order_item_order_id IN (SELECT order_id FROM store_orders
                                         WHERE order_status = 'COMPLETE'))
SELECT p.product_id, p.product_name,
       CAST(coalesce(sum(CAST(l.order_item_subtotal AS DECIMAL(18,2))), 0) AS DOUBLE) AS revenue
FROM l JOIN store_products p ON p.product_id = l.order_item_product_id
GROUP BY 1, 2 ORDER BY revenue DESC, product_id LIMIT 10
"""


def customer_completed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with completed orders: how many, and the revenue of their lines."""
    raw = read_table(spark, data_dir, "store_orders",
                     ["order_id", "order_customer_id", "order_status"])
    done = (raw.filter(F.col("order_status") == F.lit(COMPLETE))
            .groupBy("order_id").agg(F.min("order_customer_id").alias("customer_id")))
    lines = order_lines(spark, data_dir, "order_item_order_id", "order_item_subtotal")
    per_order = lines.groupBy("order_item_order_id").agg(
        F.sum(cents(F.col("order_item_subtotal"))).alias("revenue"))
    joined = done.join(per_order, done.order_id == per_order.order_item_order_id, "left")
    return joined.groupBy("customer_id").agg(
        F.count("*").alias("n_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"))


CUSTOMER_COMPLETED_REVENUE_SQL = """
WITH d AS (SELECT DISTINCT order_id, order_customer_id AS customer_id FROM store_orders
           WHERE order_status = 'COMPLETE'),
     l AS (SELECT DISTINCT order_item_id, order_item_order_id, order_item_subtotal
           FROM store_order_items)
SELECT d.customer_id, count(DISTINCT d.order_id) AS n_orders,
       CAST(coalesce(sum(CAST(l.order_item_subtotal AS DECIMAL(18,2))), 0) AS DOUBLE) AS revenue
FROM d LEFT JOIN l ON l.order_item_order_id = d.order_id GROUP BY d.customer_id
"""


def order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``order_id, order_status, value``: sum of line subtotals of each order with lines."""
    placed = orders(spark, data_dir, "order_status")
    lines = order_lines(spark, data_dir, "order_item_order_id", "order_item_subtotal")
    values = lines.groupBy("order_item_order_id").agg(
        F.sum(F.col("order_item_subtotal").cast("double")).alias("value"))
    return placed.join(values, placed.order_id == values.order_item_order_id).select(
        "order_id", "order_status", "value")


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order status: exact order count, approximate median and 95th percentile
    of order value (each an actual order value within 0.01% of the target rank)."""
    values = order_values(spark, data_dir)
    summary = values.groupBy("order_status").agg(
        F.count("*").alias("n_orders"),
        approx_quantiles(F.col("value"), [0.5, 0.95]).alias("q"))
    return summary.select("order_status", "n_orders",
                          F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed-order revenue per UTC month, with the previous month's revenue and the
    change. Lines count once per id; months without completed revenue are absent, so the
    previous month is the previous month present. The final window runs over one row
    per month."""
    raw = read_table(spark, data_dir, "store_orders", ["order_id", "order_date", "order_status"])
    done = (raw.filter((F.col("order_status") == F.lit(COMPLETE)) & F.col("order_date").isNotNull())
            .groupBy("order_id")
            .agg(F.min(F.date_format(utc_date_from_millis(F.col("order_date")), "yyyy-MM"))
                 .alias("month")))
    lines = order_lines(spark, data_dir, "order_item_order_id", "order_item_subtotal")
    monthly = (lines.join(done, lines.order_item_order_id == done.order_id)
               .groupBy("month").agg(F.sum(cents(F.col("order_item_subtotal"))).alias("revenue")))
    by_month = Window.orderBy("month")
    previous = F.lag("revenue").over(by_month)
    return monthly.select(
        "month", F.col("revenue").cast("double").alias("revenue"),
        previous.cast("double").alias("previous_revenue"),
        (F.col("revenue") - previous).cast("double").alias("change"))


MONTHLY_REVENUE_GROWTH_SQL = """
WITH d AS (SELECT DISTINCT order_id,
                  strftime(DATE '1970-01-01' + CAST(floor(order_date / 86400000) AS INTEGER),
                           '%Y-%m') AS month
           FROM store_orders WHERE order_status = 'COMPLETE' AND order_date IS NOT NULL),
     l AS (SELECT DISTINCT order_item_id, order_item_order_id, order_item_subtotal
           FROM store_order_items),
     m AS (SELECT d.month, sum(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS revenue
           FROM l JOIN d ON l.order_item_order_id = d.order_id GROUP BY d.month)
SELECT month, CAST(revenue AS DOUBLE) AS revenue,
       CAST(lag(revenue) OVER (ORDER BY month) AS DOUBLE) AS previous_revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY month) AS DOUBLE) AS change
FROM m
"""


def late_order_dates(spark: SparkSession, data_dir: str, radius: int = 50,
                     min_days_early: int = 7) -> DataFrame:
    """Orders dated well before the orders with nearby ids (late arrivals).

    For each order with a date, its neighbours are the orders whose id is
    within ``radius`` of its own. An order is listed when its UTC date is at
    least ``min_days_early`` days before the median date of its neighbours:
    ``order_id, order_day, neighbour_day, days_early``.

    The neighbourhood is a range join done as an equi-join: every order has a
    home block of ids ``2 * radius`` wide, and as a candidate neighbour it is
    also copied into the adjacent block on the side it is nearer to. An order
    meets each neighbour exactly once, in its own home block, and is compared
    with at most ``4 * radius`` candidates, whatever the data.
    """
    placed = (orders(spark, data_dir, "order_date")
              .filter(F.col("order_date").isNotNull())
              .select("order_id", utc_date_from_millis(F.col("order_date")).alias("day")))
    width = 2 * radius
    block = F.floor(F.col("order_id") / width)
    homes = placed.withColumn("block", block)
    offset = F.col("order_id") - block * width
    near = homes.unionByName(
        placed.withColumn("block", F.when(offset < radius, block - 1).otherwise(block + 1)))
    a, b = homes.alias("a"), near.alias("b")
    pairs = a.join(b, (F.col("a.block") == F.col("b.block"))
                   & (F.abs(F.col("a.order_id") - F.col("b.order_id")) <= radius)
                   & (F.col("a.order_id") != F.col("b.order_id")))
    neighbour_days = pairs.select(F.col("a.order_id").alias("order_id"),
                                  F.col("a.day").alias("order_day"),
                                  F.unix_date(F.col("b.day")).alias("neighbour"))
    summary = neighbour_days.groupBy("order_id", "order_day").agg(
        F.percentile_approx("neighbour", 0.5, 10_000).alias("median"))
    listed = summary.select(
        "order_id", "order_day",
        F.date_from_unix_date(F.col("median")).alias("neighbour_day"),
        (F.col("median") - F.unix_date(F.col("order_day"))).alias("days_early"))
    return listed.filter(F.col("days_early") >= min_days_early)
