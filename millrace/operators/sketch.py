"""Bounded-memory summaries: heavy hitters, distinct counts and quantiles.

- Heavy hitters use Spark's ``approx_top_k``, which keeps a fixed number of counters.
- Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``),
  which are exact for small sets and mergeable across partitions.
- Quantiles use ``percentile_approx`` (Greenwald-Khanna), which returns an
  actual value whose rank is within ``n / accuracy`` of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, k: int, counters: int = 10_000) -> DataFrame:
    """``key, n_est``: the ``k`` most frequent values, each count off by at most
    about ``3 / counters`` of the rows."""
    top = F.expr(f"approx_top_k(`{key}`, {k}, {counters})")
    return df.agg(top.alias("top")).select(F.inline("top").alias(key, "n_est"))


def approx_distinct(col: Column, lg_config_k: int = 16) -> Column:
    """Estimated number of distinct non-NULL values (HLL, relative error ~1.04/sqrt(2^k))."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))


def approx_quantiles(col: Column, quantiles: list[float], accuracy: int = 10_000) -> Column:
    """Array of values at the given quantiles, each a value of the input."""
    return F.percentile_approx(col, quantiles, accuracy)
