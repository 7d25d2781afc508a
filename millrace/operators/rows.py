"""Row-level operators: keyed de-duplication, top-k and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import materialise


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are exact copies
    (re-delivered rows). Partial de-duplication runs before the shuffle."""
    return df.dropDuplicates(list(keys))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k
    (``TakeOrderedAndProject``), never a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int,
                    order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    ``order`` must end in a unique key so ranks are deterministic. Spark keeps
    only the top ``k`` per group before the shuffle (window group limit).
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window))
            .filter(F.col(rank_col) <= k))


def numbered(df: DataFrame, order: Sequence[Column], column: str) -> DataFrame:
    """``df`` with each row's position in ``order``, gapless from 0, in ``column``.

    The rows are sorted into ranges that are numbered side by side; each range then
    starts after the rows of the ranges before it. No task sees all rows. ``order``
    must be unique for the numbering to be reproducible.
    """
    ranged = materialise(df.orderBy(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    # One row per range, so the broadcast is bounded by the number of shuffle partitions.
    return (ranged.withColumn(column, within - 1).join(F.broadcast(starts), "_range")
            .withColumn(column, F.col(column) + F.col("_start")).drop("_range", "_start"))


def broadcast_if_small(df: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Mark ``df`` for broadcast when its written size is at most ``max_bytes``.

    Used for join sides that are small in practice but not bounded by any promise
    (one day's orders, a filtered key set). The side is written once to the shared
    work folder, which tells its size; past the limit Spark plans a shuffle join.
    """
    written = materialise(df, "join-side")
    size = written._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(written) if int(size) <= max_bytes else written
