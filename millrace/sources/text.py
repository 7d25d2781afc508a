"""Plain and compressed text files as one row per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, paths: str | Sequence[str],
               recursive: bool = False) -> DataFrame:
    """One ``value`` row per line of the files under ``paths``.

    ``recursive`` also reads files in subfolders at any depth. Compressed
    files (``.gz`` and Spark's other codecs) are decoded by extension and
    read in place; a gzip file cannot be split, so it is one task.
    """
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if isinstance(paths, str):
        paths = [paths]
    return reader.load(list(paths))
