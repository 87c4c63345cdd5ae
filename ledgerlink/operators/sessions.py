"""Gap-based activity sessions per key over event time, without hot partitions.

A session starts at a key's first event and after every gap of more than ``gap``
between consecutive event times.  Computing it with one window per key would put
a hot key's whole history in one task, so it runs in two levels:

1. rows are aggregated per ``(key, time bucket)``; a bucket is no longer than ``gap``, so
   the events in it belong to one session;
2. a window over the much smaller bucket table (per key, ordered by start) joins buckets
   whose gap is at most ``gap`` into sessions.

Rows are combined before the shuffle, also those of a hot key.  Late rows simply land in
the bucket of their own event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, key: str = "iban", ts: str = "event_ts", value: str = "amount",
             gap_seconds: int = 1800, bucket_seconds: int = 900) -> DataFrame:
    """``key, session_start, session_end, cards, total_amount`` per session.

    Rows with a null key are ignored; ``total_amount`` sums non-null ``value`` and
    is null when all are null.
    """
    gap_us = int(gap_seconds) * 1_000_000
    bucket_us = max(1, min(int(bucket_seconds) * 1_000_000, gap_us))
    rows = (events.where(F.col(key).isNotNull())
            .select(key, F.unix_micros(F.col(ts)).alias("_us"), F.col(value).alias("_v"))
            .withColumn("_b", F.expr(f"(_us - pmod(_us, {bucket_us})) div {bucket_us}")))
    fragments = rows.groupBy(key, "_b").agg(
        F.min("_us").alias("_s"), F.max("_us").alias("_e"),
        F.count(F.lit(1)).alias("_n"), F.sum("_v").alias("_t"))
    by_key = Window.partitionBy(key).orderBy("_s")
    prev_end = F.lag("_e").over(by_key)
    new_session = F.when(prev_end.isNull() | ((F.col("_s") - prev_end) > gap_us), 1).otherwise(0)
    return (fragments.withColumn("_new", new_session)
            .withColumn("_sid", F.sum("_new").over(
                by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(key, "_sid")
            .agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"),
                 F.sum("_n").cast("long").alias("cards"),
                 F.sum("_t").cast("long").alias("total_amount"))
            .select(key, F.timestamp_micros("_s").alias("session_start"),
                    F.timestamp_micros("_e").alias("session_end"), "cards", "total_amount"))
