"""Web access-log jobs: the parsed table, quarantine, export and traffic reports.

Lines are parsed by the anchored pattern of :mod:`millrace.sources.weblog`;
only lines that match in full are used by the reports. Times carry their
own offset and are turned into instants, so days and hours are UTC
whatever the session time zone. One address sends a large share of the
lines; every per-address count is partially aggregated before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.catalog import register_external_text
from millrace.operators.rows import top_k
from millrace.operators.sessions import sessionize
from millrace.operators.sketch import approx_distinct
from millrace.session import run_dir
from millrace.sources.sinks import write_formatted, write_quarantine
from millrace.sources.tables import read_table
from millrace.sources.weblog import (
    ACCESS_LOG_COLUMNS,
    log_epoch_seconds,
    log_line_matches,
    matching_log_lines,
    parse_access_log,
    utc_day,
)

LOG_TEMPLATE = "%1$s %2$s %3$s %4$s %5$s"
PRODUCT_VIEW = r"^GET /product/([0-9]+) HTTP/1\.1\z"


def access_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw access-log lines with their id and source file."""
    return read_table(spark, data_dir, "access_log_lines", ["line_id", "source_file", "value"])


def access_log_table(spark: SparkSession, data_dir: str, view: str = "access_log") -> DataFrame:
    """Every log line as ``line_id`` and five text columns (NULLs when the line does
    not match), registered under ``view`` for SQL use."""
    parsed = parse_access_log(access_log_lines(spark, data_dir))
    parsed.createOrReplaceTempView(view)
    return parsed


def register_access_log(spark: SparkSession, folder: str, name: str = "access_log") -> DataFrame:
    """Expose log files (gzip or plain) under ``folder`` as a parsed view ``name``.

    The files are named in place by an external text table ``<name>_raw``
    (never copied or moved); the view parses its lines on every read, so
    files added to the folder show up after a refresh of ``<name>_raw``.
    """
    raw = f"{name}_raw"
    register_external_text(spark, raw, folder)
    parsed = parse_access_log(
        spark.table(raw).select(F.col("_metadata.file_path").alias("source_file"), "value"),
        keep=("source_file",))
    parsed.createOrReplaceTempView(name)
    return spark.table(name)


# DuckDB reference: the parsed columns of a log line.
_PATTERN_SQL = ("'^([^ ]+) ([^ ]+) ([^ ]+) \\[([^\\]]*)\\] \"([^\"]*)\" ([0-9]{3}|-) "
                "([0-9]+|-)( \"([^\"]*)\" \"([^\"]*)\")?$'")
_GROUPS_SQL = ", ".join(
    f"CASE WHEN regexp_matches(value, {_PATTERN_SQL}) "
    f"THEN regexp_extract(value, {_PATTERN_SQL}, {g}) END AS {name}"
    for name, g in (("ip_address", 1), ("date_and_time", 4), ("request", 5),
                    ("response", 6), ("byte_read", 7)))
_PARSED_SQL = f"SELECT line_id, source_file, value, {_GROUPS_SQL} FROM access_log_lines"
_MATCHED_SQL = f"SELECT * FROM ({_PARSED_SQL}) WHERE ip_address IS NOT NULL"
_TIMED_SQL = f"""
SELECT *, epoch(strptime(date_and_time, '%d/%b/%Y:%H:%M:%S %z')) AS secs FROM ({_MATCHED_SQL})
WHERE regexp_matches(date_and_time,
  '^[0-9]{{2}}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}$')
  AND try_strptime(date_and_time, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
"""

ACCESS_LOG_TABLE_SQL = (f"SELECT line_id, ip_address, date_and_time, request, response, "
                        f"byte_read FROM ({_PARSED_SQL})")


def access_log_quarantine(spark: SparkSession, data_dir: str,
                          quarantine: str | None = None) -> DataFrame:
    """Lines that do not match the log pattern, unchanged, written to a quarantine."""
    lines = access_log_lines(spark, data_dir)
    bad = lines.filter(~log_line_matches(F.col("value")))
    path = quarantine or f"{run_dir(spark, 'access_log_quarantine')}/quarantine"
    write_quarantine(bad, path)
    return spark.read.parquet(path)


ACCESS_LOG_QUARANTINE_SQL = (f"SELECT line_id, source_file, value FROM ({_PARSED_SQL}) "
                             f"WHERE ip_address IS NULL")


def formatted_log_export(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Matching lines rendered through ``'%1$s %2$s %3$s %4$s %5$s'`` and written as
    plain text; returns ``line_id, line``."""
    parsed = matching_log_lines(access_log_lines(spark, data_dir))
    rendered = parsed.select(
        "line_id", F.format_string(LOG_TEMPLATE, *[F.col(c) for c in ACCESS_LOG_COLUMNS])
        .alias("line"))
    path = out_dir or f"{run_dir(spark, 'formatted_log_export')}/out"
    write_formatted(parsed, LOG_TEMPLATE, ACCESS_LOG_COLUMNS, path)
    return rendered


FORMATTED_LOG_EXPORT_SQL = (f"SELECT line_id, concat_ws(' ', ip_address, date_and_time, request, "
                            f"response, byte_read) AS line FROM ({_MATCHED_SQL})")


def access_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching lines per response status text."""
    parsed = matching_log_lines(access_log_lines(spark, data_dir))
    return parsed.groupBy("response").agg(F.count("*").alias("n"))


ACCESS_STATUS_COUNTS_SQL = f"SELECT response, count(*) AS n FROM ({_MATCHED_SQL}) GROUP BY 1"


def access_top_addresses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` client addresses with the most matching lines (ties by address)."""
    parsed = matching_log_lines(access_log_lines(spark, data_dir))
    counts = parsed.groupBy("ip_address").agg(F.count("*").alias("n"))
    return top_k(counts, k, [F.desc("n"), F.asc("ip_address")])


ACCESS_TOP_ADDRESSES_SQL = (f"SELECT ip_address, count(*) AS n FROM ({_MATCHED_SQL}) "
                            f"GROUP BY 1 ORDER BY n DESC, ip_address LIMIT 10")


def timed_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching lines whose time parses, with ``secs`` (epoch seconds of the instant)."""
    parsed = matching_log_lines(access_log_lines(spark, data_dir))
    timed = parsed.withColumn("secs", log_epoch_seconds(F.col("date_and_time")))
    return timed.filter(F.col("secs").isNotNull())


def access_traffic_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes served per UTC day (``-`` bytes count as 0)."""
    timed = timed_log_lines(spark, data_dir)
    size = F.when(F.col("byte_read") == F.lit("-"), F.lit(0)).otherwise(
        F.col("byte_read").try_cast("bigint"))
    return (timed.groupBy(utc_day(F.col("secs")).alias("day"))
            .agg(F.count("*").alias("requests"), F.sum(size).alias("bytes")))


ACCESS_TRAFFIC_PER_DAY_SQL = f"""
SELECT CAST(to_timestamp(secs) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       CAST(sum(CASE WHEN byte_read = '-' THEN 0 ELSE TRY_CAST(byte_read AS BIGINT) END)
            AS BIGINT) AS bytes
FROM ({_TIMED_SQL}) GROUP BY 1
"""


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client addresses per UTC day (HyperLogLog sketch)."""
    timed = timed_log_lines(spark, data_dir)
    return (timed.groupBy(utc_day(F.col("secs")).alias("day"))
            .agg(approx_distinct(F.col("ip_address")).alias("visitors")))


def access_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views of each catalogue product page (``GET /product/<id> HTTP/1.1`` exactly)."""
    parsed = matching_log_lines(access_log_lines(spark, data_dir))
    views = (parsed.filter(F.col("request").rlike(PRODUCT_VIEW))
             .select(F.regexp_extract("request", PRODUCT_VIEW, 1).try_cast("bigint")
                     .alias("product_id")))
    counts = views.groupBy("product_id").agg(F.count("*").alias("views"))
    products = read_table(spark, data_dir, "store_products", ["product_id", "product_name"])
    return counts.join(products, "product_id").select("product_id", "product_name", "views")


ACCESS_PRODUCT_VIEWS_SQL = f"""
SELECT p.product_id, p.product_name, count(*) AS views
FROM ({_MATCHED_SQL}) l
JOIN store_products p
  ON regexp_matches(l.request, '^GET /product/[0-9]+ HTTP/1\\.1$')
 AND TRY_CAST(regexp_extract(l.request, '^GET /product/([0-9]+) HTTP/1\\.1$', 1) AS BIGINT)
     = p.product_id
GROUP BY 1, 2
"""


SESSION_GAP_SECONDS = 1800


def access_sessions(spark: SparkSession, data_dir: str,
                    gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits per client address: runs of its requests (matching lines with a parsed
    time, in time order) with no pause longer than ``gap_seconds``.

    One row per session: ``ip_address``, ``session_start`` and ``session_end``
    (UTC instants of its first and last request), ``requests`` and
    ``duration_seconds``. Lines that arrive out of time order are placed by
    their own time. See :mod:`millrace.operators.sessions` for how a busy
    address is spread over many tasks.
    """
    timed = timed_log_lines(spark, data_dir)
    sessions = sessionize(timed, "ip_address", "secs", gap=gap_seconds)
    return sessions.select(
        "ip_address",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds("session_end").alias("session_end"),
        F.col("events").alias("requests"),
        (F.col("session_end") - F.col("session_start")).alias("duration_seconds"))


ACCESS_SESSIONS_SQL = f"""
WITH t AS (SELECT ip_address, line_id, CAST(secs AS BIGINT) AS secs FROM ({_TIMED_SQL})),
     f AS (SELECT *, CASE WHEN secs - lag(secs) OVER (PARTITION BY ip_address
                                                     ORDER BY secs, line_id) <= 1800
                          THEN 0 ELSE 1 END AS brk FROM t),
     s AS (SELECT *, sum(brk) OVER (PARTITION BY ip_address ORDER BY secs, line_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
           FROM f)
SELECT ip_address, to_timestamp(min(secs)) AS session_start, to_timestamp(max(secs)) AS session_end,
       count(*) AS requests, max(secs) - min(secs) AS duration_seconds
FROM s GROUP BY ip_address, sid
"""
