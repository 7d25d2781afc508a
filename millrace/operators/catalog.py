"""Catalog changes: create, load, rename, describe, list and drop tables.

Tables are Parquet tables in the session catalog. Renaming a column is not
supported on such tables in place, so it is done by writing a renamed copy
and swapping names; the column keeps its position, type and data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 replace: bool = True) -> None:
    """An empty table with the given (flat or nested) schema."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet")


def save_table(df: DataFrame, name: str, mode: str = "overwrite") -> None:
    """Store a query result as a table; ``overwrite`` makes a rerun replace it."""
    df.write.format("parquet").mode(mode).saveAsTable(name)


def append_rows(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append rows to a table by column name, keeping its existing rows.

    The table's cached file listing is refreshed so later reads see the new files.
    """
    target = spark.table(name)
    df.select(*target.columns).write.format("parquet").mode("append").saveAsTable(name)
    spark.catalog.refreshTable(name)


def register_external_text(spark: SparkSession, name: str, path: str) -> None:
    """Name text files in place (plain or compressed) as a table of ``value`` lines.

    The table does not own the files: dropping it leaves them alone, and
    files added to the folder become rows after :func:`refresh`.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} (value STRING) USING text LOCATION '{path}'")


def refresh(spark: SparkSession, name: str) -> None:
    """Forget cached file listings so files added to the table's folder are read."""
    spark.catalog.refreshTable(name)


def finish_swap(spark: SparkSession, table: str, staging: str) -> None:
    """Complete an exchange of tables that stopped after the old table was dropped."""
    if not spark.catalog.tableExists(table) and spark.catalog.tableExists(staging):
        spark.sql(f"ALTER TABLE {staging} RENAME TO {table}")


def rename_column(spark: SparkSession, table: str, old: str, new: str) -> None:
    """Rename a column in place: write a renamed copy, drop the old, rename the copy.

    A run that was interrupted between the last two steps can be repeated.
    """
    staging = f"{table}__renamed"
    finish_swap(spark, table, staging)
    current = spark.table(table)
    if old not in current.columns and new in current.columns:
        return
    if old not in current.columns:
        raise ValueError(f"{table} has no column {old}")
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    renamed = current.select(*[F.col(c).alias(new) if c == old else F.col(c)
                               for c in current.columns])
    renamed.write.format("parquet").saveAsTable(staging)
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {table}")


def rename_table(spark: SparkSession, old: str, new: str) -> None:
    """Rename a table; the data stays where the catalog keeps it."""
    spark.sql(f"ALTER TABLE {old} RENAME TO {new}")


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """``position, col_name, data_type`` of the table's columns, in order."""
    described = spark.sql(f"DESCRIBE TABLE {table}")
    columns = described.filter((F.col("col_name") != "") & ~F.col("col_name").startswith("#"))
    order = Window.orderBy(F.monotonically_increasing_id())
    return (columns.select(F.row_number().over(order).cast("int").alias("position"),
                           "col_name", "data_type"))


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Names of the tables in ``database``, temporary views left out, sorted."""
    shown = spark.sql(f"SHOW TABLES IN {database}")
    return (shown.filter(~F.col("isTemporary"))
            .select(F.col("tableName").alias("table_name"))
            .orderBy("table_name"))


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a table if it exists; dropping a missing table is not an error."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
