"""Keyed upserts: keep the latest version of each key.

Without a transactional table format, an upsert is done copy-on-write:
the current table and the updates are reduced to the latest row per key in
one aggregation (partial per task, so a hot key costs one row per task),
written to a staging table, and swapped in by name. Re-applying the same
updates yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.catalog import finish_swap, save_table


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the largest ``order_col``, all columns together."""
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def upsert_latest(spark: SparkSession, table: str, updates: DataFrame, key: str,
                  order_col: str) -> None:
    """Merge ``updates`` into ``table`` keeping the latest row per ``key``.

    If an earlier merge stopped while it exchanged the tables, that is completed first.
    """
    staging = f"{table}__merging"
    finish_swap(spark, table, staging)
    if not spark.catalog.tableExists(table):
        save_table(latest_per_key(updates, key, order_col), table)
        return
    current = spark.table(table)
    merged = latest_per_key(current.unionByName(updates.select(*current.columns)),
                            key, order_col)
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    save_table(merged, staging, mode="errorifexists")
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {table}")
