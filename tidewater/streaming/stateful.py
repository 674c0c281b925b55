"""Stateful stream reports: windows, deduplication, device state, sessions and late rows.

Built-in stateful operators (watermarked windows and session windows) are used where their
semantics fit.  Where a report needs an exact, order-independent answer per micro-batch
(first arrival wins, latest state wins), each batch is reduced with ordinary aggregations and
merged into a Parquet table; every batch writes only its own partition or merges with ``max``,
so replays after a failure change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.normalize import norm_country, norm_device
from tidewater.operators import devices, records
from tidewater.schemas import DEVICE_EVENTS, RECORD_COLUMNS
from tidewater.streaming.io import (
    BATCH_COLUMN,
    append_parquet,
    for_each_batch,
    read_batches,
    write_batch_partition,
)


def windowed_country_counts(stream: DataFrame, window: str = "1 hour", delay: str = "2 hours") -> DataFrame:
    """Events per event-time window and normalised country, emitted once the watermark
    (largest event time seen minus ``delay``) closes the window; rows behind it are dropped."""
    rows = stream.where(F.col("event_ts").isNotNull()).withWatermark("event_ts", delay)
    counts = rows.groupBy(F.window("event_ts", window).alias("w"), norm_country("country").alias("country")).agg(
        F.count(F.lit(1)).cast("long").alias("events")
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "country", "events"
    )


def stream_windowed_counts(stream: DataFrame, sink_path: str, checkpoint: str,
                           timeout_s: float | None = None) -> StreamingQuery:
    return append_parquet(windowed_country_counts(stream), sink_path, checkpoint, timeout_s=timeout_s)


def device_sessions_stream(stream: DataFrame, gap_seconds: int = 1800, delay: str = "30 minutes") -> DataFrame:
    """Per-device sessions emitted once the watermark passes them.  As in the batch sessions, a
    session breaks only where consecutive events are *more* than ``gap_seconds`` apart (the
    session window's gap is one microsecond longer)."""
    gap = f"{gap_seconds * 1_000_000 + 1} microseconds"
    rows = stream.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull()).withWatermark("event_ts", delay)
    sessions = rows.groupBy(norm_device("device_id").alias("device_id"), F.session_window("event_ts", gap).alias("s")).agg(
        F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"), F.count(F.lit(1)).cast("long").alias("events")
    )
    return sessions.select("device_id", "start_ts", "end_ts", "events")


def stream_device_sessions(stream: DataFrame, sink_path: str, checkpoint: str,
                           timeout_s: float | None = None) -> StreamingQuery:
    return append_parquet(device_sessions_stream(stream), sink_path, checkpoint, timeout_s=timeout_s)


def _null_safe_match(left: DataFrame, right: DataFrame, cols: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


BATCH_SPAN = T.StructType(
    [T.StructField("min_arrival", T.TimestampType()), T.StructField("max_arrival", T.TimestampType())]
)


def stream_dedupe(stream: DataFrame, sink_path: str, checkpoint: str, bound_seconds: int = 3 * 3600,
                  timeout_s: float | None = None) -> StreamingQuery:
    """Append the first arrival of each record, dropping copies that arrive within
    ``bound_seconds`` of it.

    Per batch: copies are collapsed to their earliest arrival (an aggregation), then records
    already written with an arrival no older than the bound before this batch are removed with a
    null-safe anti-join.  A small index of each written batch's arrival span (beside the sink)
    selects the batch partitions that can hold such records, so a batch reads only the output of
    the last ``bound_seconds``, never the whole table.
    """
    spark = stream.sparkSession
    spans_path = sink_path.rstrip("/") + "__spans"

    def handle(batch: DataFrame, batch_id: int) -> None:
        span = batch.agg(F.min("arrival_ts").alias("min_arrival"), F.max("arrival_ts").alias("max_arrival"))
        earliest = span.collect()[0]["min_arrival"]
        if earliest is None:
            return
        firsts = records.first_arrivals(batch)
        fresh = firsts
        spans = read_batches(spark, spans_path, BATCH_SPAN)
        if spans is not None:
            lower = F.lit(earliest) - F.expr(f"INTERVAL {bound_seconds} SECONDS")
            recent_ids = [
                r[0]
                for r in spans.where((F.col(BATCH_COLUMN) < batch_id) & (F.col("max_arrival") >= lower))
                .select(BATCH_COLUMN)
                .collect()
            ]
            written = read_batches(spark, sink_path, DEVICE_EVENTS)
            if recent_ids and written is not None:
                recent = written.where(F.col(BATCH_COLUMN).isin(recent_ids) & (F.col("arrival_ts") >= lower))
                recent = recent.select(*RECORD_COLUMNS)
                fresh = firsts.join(recent, _null_safe_match(firsts, recent, RECORD_COLUMNS), "left_anti")
        write_batch_partition(fresh.select(*DEVICE_EVENTS.names), sink_path, batch_id)
        write_batch_partition(span, spans_path, batch_id)

    return for_each_batch(stream, handle, checkpoint, timeout_s)


STATE_ORDER = ["event_ts", "id", "is_deactivation"]


def stream_latest_state(stream: DataFrame, state_path: str, checkpoint: str,
                        timeout_s: float | None = None) -> StreamingQuery:
    """Upsert each device's latest activation state from every batch.  The merge keeps the
    later event (ties: larger id, then deactivation), so a late, older row never overrides the
    state and a replayed batch changes nothing."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = devices.state_events(batch)
        best = records.latest_per_key(rows, "device_id", STATE_ORDER)
        records.merge_latest(spark, state_path, best, "device_id", STATE_ORDER)

    return for_each_batch(stream, handle, checkpoint, timeout_s)


def read_latest_state(spark: SparkSession, state_path: str) -> DataFrame:
    state = records.read_merged(spark, state_path)
    return state.select(
        "device_id",
        F.when(F.col("is_deactivation"), F.lit("inactive")).otherwise(F.lit("active")).alias("state"),
        F.col("event_ts").alias("since_ts"),
    )


PROGRESS = T.StructType([T.StructField("max_event_ts", T.TimestampType())])


def stream_late_row_quarantine(stream: DataFrame, on_time_path: str, quarantine_path: str, progress_path: str,
                               checkpoint: str, delay_seconds: int = 2 * 3600,
                               timeout_s: float | None = None) -> StreamingQuery:
    """Split a stream at the event-time watermark instead of silently dropping late rows.

    The watermark of a batch is the largest event time of all earlier batches minus
    ``delay_seconds`` (Spark's own definition).  Rows behind it go to ``quarantine_path`` with
    the watermark they missed; the rest go to ``on_time_path``.  Rows without an event time are
    quarantined too.  Every output is written per batch, so replays are exact.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        progress = read_batches(spark, progress_path, PROGRESS)
        prior = None
        if progress is not None:
            prior = progress.where(F.col(BATCH_COLUMN) < batch_id).agg(F.max("max_event_ts")).collect()[0][0]
        if prior is None:
            watermark = F.lit(None).cast("timestamp")
        else:
            watermark = F.lit(prior) - F.expr(f"INTERVAL {delay_seconds} SECONDS")
        marked = batch.withColumn("watermark", watermark)
        late = F.col("event_ts").isNull() | F.coalesce(F.col("event_ts") < F.col("watermark"), F.lit(False))
        write_batch_partition(marked.where(~late).drop("watermark"), on_time_path, batch_id)
        write_batch_partition(marked.where(late), quarantine_path, batch_id)
        write_batch_partition(batch.agg(F.max("event_ts").alias("max_event_ts")), progress_path, batch_id)

    return for_each_batch(stream, handle, checkpoint, timeout_s)
