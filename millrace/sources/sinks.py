"""Writers: unquoted tab-separated text, alphabetic buckets, templated lines, quarantines.

Text is written with ``concat_ws`` and the text writer, never the CSV
writer, which would add quotes and trim a trailing space. Files are
written through Spark's commit protocol, so a failed job leaves no partial
output in the target folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import letter_bucket

NULL_TEXT = "\\N"


def tsv_line(columns: Sequence[str | Column]) -> Column:
    """Fields joined by tabs; NULL fields become ``\\N`` so later fields keep their place."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.concat_ws("\t", *[F.coalesce(c.cast("string"), F.lit(NULL_TEXT)) for c in cols])


def write_tsv(df: DataFrame, columns: Sequence[str], path: str, mode: str = "errorifexists",
              sort_by: Sequence[str | Column] | None = None) -> None:
    """Write ``col1<TAB>col2...`` lines with no header.

    ``mode`` follows Spark: the default fails on an existing folder, ``overwrite``
    replaces it. ``sort_by`` produces one global order across the part files
    (range-partitioned, each part sorted, parts in order).
    """
    out = df
    if sort_by:
        out = out.orderBy(*sort_by)
    out.select(tsv_line(columns).alias("value")).write.mode(mode).text(path)


def read_tsv_pairs(spark: SparkSession, path: str, key: str, value: str,
                   value_type: str = "bigint") -> DataFrame:
    """Read ``key<TAB>value`` lines, splitting each line at its last tab."""
    lines = spark.read.text(path, lineSep="\n")  # a name may hold a carriage return
    split_at = F.length("value") - F.locate("\t", F.reverse(F.col("value")))
    return lines.select(
        F.substring(F.col("value"), F.lit(1), split_at).alias(key),
        F.substring_index(F.col("value"), "\t", -1).try_cast(value_type).alias(value))


def write_alphabetic(df: DataFrame, key: str, value_columns: Sequence[str], path: str,
                     mode: str = "overwrite") -> None:
    """Split ``key<TAB>values`` lines into folders ``bucket=0..26`` by the key's first letter.

    Only non-empty buckets get a folder. Within a bucket, lines are in
    ascending binary order of the key: the data is range-partitioned on
    (bucket, key), so one large bucket spreads over several ordered part
    files instead of one task.
    """
    staged = (df.withColumn("bucket", letter_bucket(F.col(key)))
              .repartitionByRange("bucket", key)
              .sortWithinPartitions("bucket", key)
              .select("bucket", tsv_line([key, *value_columns]).alias("value")))
    staged.write.mode(mode).partitionBy("bucket").text(path)


def read_alphabetic(spark: SparkSession, path: str, key: str, value: str,
                    value_type: str = "bigint") -> DataFrame:
    """Read folders written by :func:`write_alphabetic` back as ``bucket, key, value``."""
    lines = spark.read.text(path, lineSep="\n")
    if "bucket" not in lines.columns:  # nothing was written, so there is no folder to tell it
        lines = lines.withColumn("bucket", F.lit(None))
    split_at = F.length("value") - F.locate("\t", F.reverse(F.col("value")))
    return lines.select(
        F.col("bucket").cast("int").alias("bucket"),
        F.substring(F.col("value"), F.lit(1), split_at).alias(key),
        F.substring_index(F.col("value"), "\t", -1).try_cast(value_type).alias(value))


def write_formatted(df: DataFrame, template: str, columns: Sequence[str], path: str,
                    mode: str = "errorifexists") -> None:
    """Render each row through a positional ``format_string`` template and write plain text."""
    df.select(F.format_string(template, *[F.col(c) for c in columns]).alias("value")) \
        .write.mode(mode).text(path)


def write_quarantine(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Set rejected rows aside as Parquet (keeps every column and NULLs exactly)."""
    df.write.mode(mode).parquet(path)
