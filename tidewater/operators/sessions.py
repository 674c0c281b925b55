"""Gap-based sessions per device, safe for devices that hold a large share of the data.

Events are first reduced to time buckets no wider than the gap G.  Two events in one bucket
are less than G apart, so a bucket never contains a session break and can be summarised by
``(min, max, count)`` with an ordinary aggregation, combined map-side.  Sessions are then
islands of consecutive buckets whose distance is at most G, found with a window over the
buckets of each device.  A device contributes at most (time span / G) buckets however many
events it has, so no task ever holds a hot device's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(rows: DataFrame, key: str = "device_id", ts: str = "event_ts", gap_seconds: int = 1800) -> DataFrame:
    """One row per session: ``key``, ``start_ts``, ``end_ts`` and ``events``.

    A session breaks wherever two consecutive events of a key are more than ``gap_seconds``
    apart; events at the same instant share a session.
    """
    gap_us = gap_seconds * 1_000_000
    micros = F.unix_micros(F.col(ts))
    buckets = rows.groupBy(F.col(key).alias(key), F.floor(micros / F.lit(gap_us)).alias("_b")).agg(
        F.min(ts).alias("lo"), F.max(ts).alias("hi"), F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy(key).orderBy("_b")
    prev_hi = F.lag("hi").over(order)
    starts = F.when(
        prev_hi.isNull() | ((F.unix_micros("lo") - F.unix_micros(prev_hi)) > F.lit(gap_us)), 1
    ).otherwise(0)
    flagged = buckets.withColumn("_new", starts)
    numbered = flagged.withColumn(
        "_sid", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(key, "_sid").agg(
        F.min("lo").alias("start_ts"), F.max("hi").alias("end_ts"), F.sum("n").cast("long").alias("events")
    ).drop("_sid")
