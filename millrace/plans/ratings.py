"""Product ratings from tab-separated ``posted, cust_id, prod_id, rating, message`` lines.

Lines are parsed leniently (bad fields become NULL, see
:mod:`millrace.sources.delimited`); the quarantine job reports which field
of a line failed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators.catalog import append_rows, create_table
from millrace.session import job_database, run_dir
from millrace.sources.delimited import RATINGS_SCHEMA, parse_ratings, rating_failure
from millrace.sources.sinks import write_quarantine
from millrace.sources.tables import read_table

RATING_FILES = ("ratings_2012.txt", "ratings_2013.txt")

# DuckDB reference: the typed columns of a rating line.
_FIELD_SQL = "nullif(f[{i}], '\\N')"
_RATINGS_SQL = f"""
SELECT line_id, source_file,
  CASE WHEN regexp_full_match({_FIELD_SQL.format(i=1)},
                              '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN TRY_CAST(try_strptime({_FIELD_SQL.format(i=1)}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
  END AS posted,
  CASE WHEN regexp_full_match({_FIELD_SQL.format(i=2)}, '[+-]?[0-9]+')
       THEN TRY_CAST({_FIELD_SQL.format(i=2)} AS BIGINT) END AS cust_id,
  CASE WHEN regexp_full_match({_FIELD_SQL.format(i=3)}, '[+-]?[0-9]+')
       THEN TRY_CAST({_FIELD_SQL.format(i=3)} AS BIGINT) END AS prod_id,
  CASE WHEN regexp_full_match({_FIELD_SQL.format(i=4)}, '[+-]?[0-9]+')
       THEN TRY_CAST({_FIELD_SQL.format(i=4)} AS TINYINT) END AS rating,
  {_FIELD_SQL.format(i=5)} AS message
FROM (SELECT line_id, source_file, string_split(value, chr(9)) AS f FROM rating_lines)
"""


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rating lines with their id and source file."""
    return read_table(spark, data_dir, "rating_lines", ["line_id", "source_file", "value"])


def ratings(spark: SparkSession, data_dir: str,
            keep: tuple[str, ...] = ("line_id", "source_file")) -> DataFrame:
    """Typed rating rows with the ``keep`` columns of their lines."""
    return parse_ratings(rating_lines(spark, data_dir), keep=keep)


def ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per rating line; malformed fields are NULL, the job never fails."""
    return ratings(spark, data_dir, keep=("line_id",))


RATINGS_TABLE_SQL = f"""
SELECT line_id, posted, cust_id, prod_id, rating, message FROM ({_RATINGS_SQL})
"""


def rating_quarantine(spark: SparkSession, data_dir: str,
                      quarantine: str | None = None) -> DataFrame:
    """Lines with a field that fails to parse, and the first such field, written
    to a quarantine folder; the good lines still load through :func:`ratings_table`."""
    lines = rating_lines(spark, data_dir)
    failed = (lines.withColumn("field", rating_failure(F.col("value")))
              .filter(F.col("field").isNotNull()))
    path = quarantine or f"{run_dir(spark, 'rating_quarantine')}/quarantine"
    write_quarantine(failed, path)
    return spark.read.parquet(path)


def ratings_per_month_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per posted month (``yyyy-MM``, NULL when unknown) and source file."""
    parsed = ratings(spark, data_dir)
    month = F.date_format(F.col("posted"), "yyyy-MM")
    return (parsed.groupBy(month.alias("month"), "source_file")
            .agg(F.count("*").alias("n")))


RATINGS_PER_MONTH_BY_FILE_SQL = f"""
SELECT strftime(posted, '%Y-%m') AS month, source_file, count(*) AS n
FROM ({_RATINGS_SQL}) GROUP BY 1, 2
"""


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings (1-5) per catalogue product: how many and their mean."""
    parsed = ratings(spark, data_dir).filter(
        F.col("prod_id").isNotNull() & F.col("rating").between(1, 5))
    summary = parsed.groupBy("prod_id").agg(F.count("*").alias("n_ratings"),
                                            F.avg("rating").alias("avg_rating"))
    products = read_table(spark, data_dir, "store_products", ["product_id", "product_name"])
    return (summary.join(products, summary.prod_id == products.product_id)
            .select("product_id", "product_name", "n_ratings", "avg_rating"))


PRODUCT_RATING_SUMMARY_SQL = f"""
SELECT p.product_id, p.product_name, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM ({_RATINGS_SQL}) r JOIN store_products p ON p.product_id = r.prod_id
WHERE r.rating BETWEEN 1 AND 5 GROUP BY 1, 2
"""


LOAD_RESULT_SCHEMA = T.StructType([
    T.StructField("batch", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("rows_after", T.LongType()),
    T.StructField("rating_sum_after", T.LongType()),
])


def load_ratings_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Create the empty ``ratings`` table, append each rating file as a batch and
    report the row count and rating sum the table holds after each batch.

    The source lines are only read, never moved. Each report reads the table
    itself, so it sees exactly what the append committed.
    """
    create_table(spark, table, RATINGS_SCHEMA)
    parsed = ratings(spark, data_dir, keep=("source_file",))
    reports = []
    for batch, source_file in enumerate(RATING_FILES, start=1):
        append_rows(spark, table, parsed.filter(F.col("source_file") == F.lit(source_file)))
        stats = spark.table(table).agg(F.count("*").alias("rows"),
                                       F.sum("rating").alias("total")).first()
        reports.append((batch, source_file, stats["rows"], stats["total"]))
    return spark.createDataFrame(reports, LOAD_RESULT_SCHEMA)


def ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the two rating files into a new ``ratings`` table in a database of its own."""
    database = job_database(spark, "ratings_load")
    return load_ratings_table(spark, data_dir, f"{database}.ratings")


RATINGS_LOAD_SQL = f"""
SELECT 1 AS batch, 'ratings_2012.txt' AS source_file,
       count(*) AS rows_after, CAST(sum(rating) AS BIGINT) AS rating_sum_after
FROM ({_RATINGS_SQL}) WHERE source_file = 'ratings_2012.txt'
UNION ALL
SELECT 2, 'ratings_2013.txt', count(*), CAST(sum(rating) AS BIGINT) FROM ({_RATINGS_SQL})
WHERE source_file IN ('ratings_2012.txt', 'ratings_2013.txt')
"""


def customer_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and posted month (``yyyy-MM``): ratings given (1-5 stars), their mean,
    and the share that are positive (4 or 5 stars), to follow how a customer's
    ratings change over time. Lines without a customer, a posted time or a valid
    rating are left out."""
    parsed = ratings(spark, data_dir).filter(
        F.col("cust_id").isNotNull() & F.col("posted").isNotNull()
        & F.col("rating").between(1, 5))
    return (parsed.groupBy("cust_id", F.date_format("posted", "yyyy-MM").alias("month"))
            .agg(F.count("*").alias("n_ratings"),
                 F.avg("rating").alias("avg_rating"),
                 F.avg((F.col("rating") >= 4).cast("int")).alias("positive_share")))


CUSTOMER_RATING_ACTIVITY_SQL = f"""
SELECT cust_id, strftime(posted, '%Y-%m') AS month, count(*) AS n_ratings,
       avg(rating) AS avg_rating, avg(CASE WHEN rating >= 4 THEN 1 ELSE 0 END) AS positive_share
FROM ({_RATINGS_SQL})
WHERE cust_id IS NOT NULL AND posted IS NOT NULL AND rating BETWEEN 1 AND 5
GROUP BY 1, 2
"""
