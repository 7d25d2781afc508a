"""Join events to the latest earlier change of the same key, without one task per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, changes: DataFrame, key: str, at: str, order: str, value: str,
                  days: int = 32) -> DataFrame:
    """``events`` with the ``value`` of the latest change of the same key at or before ``at``.

    ``changes`` has ``key``, ``at`` (epoch milliseconds), ``order`` (decides between equal
    times) and a non-null ``value``. Each key's time is cut into periods of ``days`` days.
    A period starts with the value carried over from the ones before, so a busy key is
    searched period by period and not in one task.
    """
    period = F.floor(F.col(at) / (days * 86_400_000))
    newest = F.max_by(value, F.struct(at, order))
    last = changes.withColumn("_period", period).groupBy(key, "_period").agg(newest.alias("_last"))
    needed = events.select(key, period.alias("_period")).distinct().filter("_period IS NOT NULL")
    by_period = Window.partitionBy(key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = (needed.join(last, [key, "_period"], "full")
               .withColumn("_carried", F.last("_last", ignorenulls=True).over(by_period))
               .select(key, "_period", "_carried"))
    columns = events.columns
    both = events.withColumns({"_period": period, "_change": F.lit(None).cast(changes.schema[value].dataType),
                               "_order": F.lit(None).cast(changes.schema[order].dataType)}).unionByName(
        changes.select(key, at, F.col(order).alias("_order"), F.col(value).alias("_change"), period.alias("_period")),
        allowMissingColumns=True)
    # Changes come before events of the same time, in their own order.
    within = Window.partitionBy(key, "_period").orderBy(at, F.col("_change").isNull(), "_order") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn("_own", F.last("_change", ignorenulls=True).over(within)).filter("_change IS NULL")
            .join(carried, [key, "_period"], "left")
            .select(*columns, F.coalesce("_own", "_carried").alias(value)))
