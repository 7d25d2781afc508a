"""Grouped string lists, such as the cast of a film."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_lists(df: DataFrame, key: str, item: str, out: str, sep: str = "; ",
                 trailing: bool = True) -> DataFrame:
    """One row per ``key`` with every non-NULL ``item`` of the group, in ascending
    binary (code point) order, joined by ``sep``; with ``trailing`` each item is
    followed by ``sep``. Duplicates are kept.

    The list of a group is one value, so the largest group must fit in one
    task's memory; the partial lists are built before the shuffle.
    """
    items = F.sort_array(F.collect_list(F.col(item)))
    joined = F.array_join(items, sep)
    if trailing:
        joined = F.concat(joined, F.when(F.size(items) > 0, F.lit(sep)).otherwise(F.lit("")))
    return df.groupBy(key).agg(joined.alias(out))
