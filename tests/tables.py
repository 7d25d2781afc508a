"""Small tables built by tests."""

from __future__ import annotations

import os


def write_table(spark, folder: str, name: str, rows, schema: str) -> None:
    """Write a small Parquet table ``<folder>/<name>.parquet`` built by a test."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(folder, f"{name}.parquet"))
