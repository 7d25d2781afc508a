"""Web server access logs (common or combined log format) parsed by one anchored pattern.

A line matches only if the whole line fits the pattern; a line that does
not match (cut short, empty, junk) gives NULL in every parsed column rather
than empty strings. The pattern's groups map to columns explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.text import read_lines

# address ident user [time] "request" status bytes, optionally "referer" "agent".
ACCESS_LOG_PATTERN = (
    r'^([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "([^"]*)" ([0-9]{3}|-) ([0-9]+|-)'
    r'( "([^"]*)" "([^"]*)")?\z'
)

# Output column -> capture group of ACCESS_LOG_PATTERN.
ACCESS_LOG_GROUPS = {
    "ip_address": 1,
    "date_and_time": 4,
    "request": 5,
    "response": 6,
    "byte_read": 7,
}

ACCESS_LOG_COLUMNS = tuple(ACCESS_LOG_GROUPS)

# dd/Mon/yyyy:HH:mm:ss and a +hhmm or -hhmm offset, English month abbreviations.
LOG_TIME_TEXT = (r"^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
                 r":[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z")
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def log_line_matches(value: Column) -> Column:
    """True where the whole line fits the access-log pattern."""
    return value.rlike(ACCESS_LOG_PATTERN)


def _log_fields(value: Column) -> list[Column]:
    return [F.regexp_extract(value, ACCESS_LOG_PATTERN, group).alias(name)
            for name, group in ACCESS_LOG_GROUPS.items()]


def parse_access_log(lines: DataFrame, value_col: str = "value",
                     keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per line with the five text columns; NULLs for lines that do not match."""
    value = F.col(value_col)
    matched = log_line_matches(value)
    parsed = [F.when(matched, F.regexp_extract(value, ACCESS_LOG_PATTERN, group)).alias(name)
              for name, group in ACCESS_LOG_GROUPS.items()]
    return lines.select(*keep, *parsed)


def matching_log_lines(lines: DataFrame, value_col: str = "value",
                       keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parsed rows of the matching lines only (the pattern is checked once per line)."""
    matching = lines.filter(log_line_matches(F.col(value_col)))
    return matching.select(*keep, *_log_fields(F.col(value_col)))


def log_epoch_seconds(date_and_time: Column) -> Column:
    """Epoch seconds of a log time ``dd/Mon/yyyy:HH:mm:ss +hhmm``, NULL if it does not parse.

    The offset is applied, so the result is the instant, whatever the session zone.
    """
    parsed = F.try_to_timestamp(date_and_time, F.lit(LOG_TIME_FORMAT))
    return F.when(date_and_time.rlike(LOG_TIME_TEXT), F.unix_seconds(parsed))


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))


def utc_hour(epoch_seconds: Column) -> Column:
    """Epoch seconds truncated to the UTC hour, as a timestamp."""
    return F.timestamp_seconds(F.floor(epoch_seconds / 3600) * 3600)


def read_access_log_files(spark: SparkSession, paths, recursive: bool = False) -> DataFrame:
    """Parse compressed or plain log files in place, with the source file of each line."""
    lines = read_lines(spark, paths, recursive).select(
        F.col("_metadata.file_path").alias("source_file"), "value")
    return parse_access_log(lines, keep=("source_file",))
