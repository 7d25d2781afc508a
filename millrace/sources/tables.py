"""Reading the raw line tables and warehouse tables from a data folder.

Each table is a Parquet dataset named ``<name>.parquet`` inside the data
folder. Callers pass the columns they need so the scan reads only those
(the plan shows them in ``ReadSchema``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one table; ``columns`` prunes the read to those columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
