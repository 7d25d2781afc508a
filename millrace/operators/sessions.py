"""Sessionization by inactivity gap, without one task per user.

A session of a key (a client address) is a maximal run of its events, in
time order, with no gap longer than ``gap`` seconds. The obvious plan, a
window over each key ordered by time, puts a hot key (one address sending a
tenth of all requests) in one task. Here events are first split into
(key, time bucket) groups:

1. within a bucket, a window finds the breaks (gaps longer than ``gap``)
   and, for every event, the last break at or before it;
2. each bucket is summarised in one row (first, last and last-break time);
3. a window over the summaries of a key, one row per bucket, decides
   whether a bucket's first event continues the previous bucket's session
   and carries the start of the open session across buckets;
4. every event gets its session start (its own bucket's last break, or the
   start carried into the bucket) and sessions are aggregated by
   (key, start), a plain partially aggregated group-by.

Events of one key at the same time are one row before that, so the largest window is the
number of distinct times in one bucket, and the per-key window holds one row per bucket.
Neither grows with the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_starts(moments: DataFrame, key: str, at: str, gap: int, bucket: int) -> DataFrame:
    """``moments`` with ``session_start``, the first time of the session that each belongs to.

    ``moments`` has one row per key and time; ``at``, ``gap`` and ``bucket`` are in one unit.
    """
    bucketed = moments.withColumn("_bucket", F.floor(F.col(at) / bucket))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(at)
    prev = F.lag(at).over(in_bucket)
    marked = bucketed.withColumn(
        "_break", F.when((F.col(at) - prev) > gap, F.col(at)))
    marked = marked.withColumn(
        "_last_break", F.max("_break").over(
            in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    summary = marked.groupBy(key, "_bucket").agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"),
        F.max("_break").alias("_bucket_break"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(by_bucket)
    summary = summary.withColumn(
        "_starts_new", prev_last.isNull() | ((F.col("_first") - prev_last) > gap))
    # Start of the session still open at the end of each bucket.
    own_open = F.coalesce(F.col("_bucket_break"),
                          F.when(F.col("_starts_new"), F.col("_first")))
    summary = summary.withColumn("_own_open", own_open).withColumn(
        "_open", F.last("_own_open", ignorenulls=True).over(
            by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = summary.withColumn(
        "_lead_start", F.when(F.col("_starts_new"), F.col("_first"))
        .otherwise(F.lag("_open").over(by_bucket)))

    located = marked.join(summary.select(key, "_bucket", "_lead_start"), [key, "_bucket"])
    return located.select(*moments.columns, F.coalesce("_last_break", "_lead_start").alias("session_start"))


def sessionize(events: DataFrame, key: str, secs: str, gap: int = 1800,
               bucket_seconds: int = 3600) -> DataFrame:
    """``key, session_start, session_end, events`` (times in epoch seconds)."""
    moments = events.groupBy(key, secs).agg(F.count("*").alias("_events"))
    return session_starts(moments, key, secs, gap, bucket_seconds).groupBy(key, "session_start").agg(
        F.max(secs).alias("session_end"), F.sum("_events").alias("events"))
