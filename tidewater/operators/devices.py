"""Device-level analytics over landed device events.

Devices are keyed by the normalised device id.  One device may hold a large share of all
rows, so every report here is an aggregation that Spark combines map-side (partial
aggregation) before the shuffle; no step collects a device's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.normalize import (
    norm_country,
    norm_device,
    norm_event_type,
    norm_manufacturer,
    strip_ws,
)
from tidewater.functions.timeutil import MICROS_PER_SECOND, utc_date, utc_hour
from tidewater.session import materialize

HEX_DEVICE = "^0x[0-9a-f]{13}$"


def decode_device_ids(events: DataFrame) -> DataFrame:
    """Per normalised device id: format validity, 64-bit device number, events and the number
    of raw spellings mapping to it."""
    norm = norm_device("device_id")
    rows = events.where(F.col("device_id").isNotNull()).select(norm.alias("device_id"), F.col("device_id").alias("raw"))
    # Count per (norm, raw) first: repeated spellings collapse map-side.
    spellings = rows.groupBy("device_id", "raw").agg(F.count(F.lit(1)).alias("n"))
    per_device = spellings.groupBy("device_id").agg(
        F.sum("n").cast("long").alias("events"), F.count(F.lit(1)).cast("long").alias("raw_variants")
    )
    valid = F.col("device_id").rlike(HEX_DEVICE)
    number = F.when(valid, F.conv(F.substring(F.col("device_id"), 3, 13), 16, 10).cast("long"))
    return per_device.select(
        "device_id", valid.alias("valid"), number.alias("device_number"), "events", "raw_variants"
    )


def format_device_number(c) -> F.Column:
    """Inverse of the decode: ``'0x'`` and 13 lower-case, zero-padded hex digits."""
    return F.format_string("0x%013x", c)


def subfield2_histogram(events: DataFrame) -> DataFrame:
    """Events per tenth of ``nestedColumn.subfield2``; NULL and NaN values form bucket NULL."""
    v = F.col("nestedColumn.subfield2")
    bucket = F.when(v.isNotNull() & ~F.isnan(v), F.floor(v * F.lit(10)).cast("long"))
    return events.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).cast("long").alias("rows"))


MODEL_LINE = "^([A-Za-z]+)#([0-9]+)$"


def model_line_parts(c="model_line"):
    col = F.col(c) if isinstance(c, str) else c
    ok = col.rlike(MODEL_LINE)
    line = F.when(ok, F.regexp_extract(col, MODEL_LINE, 1))
    serial = F.when(ok, F.regexp_extract(col, MODEL_LINE, 2).try_cast("int"))
    return line, serial


def model_line_split(events: DataFrame) -> DataFrame:
    """Events and distinct devices per (product line, serial) parsed from ``model_line``."""
    line, serial = model_line_parts()
    return events.groupBy(line.alias("line"), serial.alias("serial")).agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct(norm_device("device_id")).cast("long").alias("devices"),
    )


def device_dimension(deduped: DataFrame) -> DataFrame:
    """One row per device from deduplicated events: most frequent normalised country,
    manufacturer and model line, activity span, events, and rows conflicting with the choice.

    Rows are first reduced to attribute combinations per device (an aggregation), so the
    modes and the conflict count work on combinations, never on a device's raw rows.
    """
    country = norm_country("country")
    manu_raw = F.lower(strip_ws("manufacturer"))
    manufacturer = F.when(manu_raw != "", F.initcap(manu_raw))
    model = F.when(F.col("model_line") != "", F.col("model_line"))
    combos = (
        deduped.where(F.col("device_id").isNotNull())
        .select(
            norm_device("device_id").alias("device_id"),
            country.alias("country"),
            manufacturer.alias("manufacturer"),
            model.alias("model_line"),
            "event_ts",
        )
        .groupBy("device_id", "country", "manufacturer", "model_line")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("event_ts").alias("lo"),
            F.max("event_ts").alias("hi"),
        )
    )
    # Read twice below; written once, so that the deduplication upstream is not repeated.
    combos = materialize(combos, "device-combinations")
    names = ("country", "manufacturer", "model_line")
    value = F.explode(F.array(*[F.struct(F.lit(a).alias("name"), F.col(a).alias("value")) for a in names]))
    votes = combos.select("device_id", "n", value.alias("v")).where("v.value is not null")
    votes = votes.groupBy("device_id", "v.name", "v.value").agg(F.sum("n").alias("votes"))
    rank = F.struct((-F.col("votes")).alias("k"), "value")  # ties: smallest value
    chosen = votes.groupBy("device_id").agg(*[F.min(F.when(F.col("name") == a, rank))["value"].alias(f"top_{a}") for a in names])
    differs = [F.col(a).isNotNull() & (F.col(a) != F.col(f"top_{a}")) for a in names]
    conflicts = F.sum(F.when(differs[0] | differs[1] | differs[2], F.col("n")).otherwise(0))
    stats = combos.join(chosen, "device_id", "left").groupBy("device_id", *[f"top_{a}" for a in names]).agg(
        F.min("lo").alias("first_event_ts"),
        F.max("hi").alias("last_event_ts"),
        F.sum("n").cast("long").alias("events"),
        conflicts.cast("long").alias("conflicts"),
    )
    return stats.withColumnsRenamed({f"top_{a}": a for a in names})


def events_by_country_type_day(deduped: DataFrame) -> DataFrame:
    """Daily events and distinct devices per normalised country and event type."""
    return deduped.groupBy(
        utc_date("event_ts").alias("event_date"),
        norm_country("country").alias("country"),
        norm_event_type("event_type").alias("event_type"),
    ).agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct(norm_device("device_id")).cast("long").alias("devices"),
    )


def device_daily_activity(deduped: DataFrame) -> DataFrame:
    """Per device and UTC day: events, distinct event types, first and last event time."""
    rows = deduped.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())
    return rows.groupBy(
        norm_device("device_id").alias("device_id"), utc_date("event_ts").alias("event_date")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct(norm_event_type("event_type")).cast("long").alias("event_types"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def error_rate_by_model_line(deduped: DataFrame, error_type: str = "device error") -> DataFrame:
    """Share of device-error events per model line as stored."""
    rows = deduped.where(F.col("model_line").isNotNull() & F.col("event_type").isNotNull())
    return rows.groupBy("model_line").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_if(norm_event_type("event_type") == F.lit(error_type)).cast("long").alias("errors"),
        F.count_distinct(norm_device("device_id")).cast("long").alias("devices"),
    ).select("model_line", "events", "errors", (F.col("errors") / F.col("events")).alias("error_rate"), "devices")


def top_devices(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with most events (ties: smaller id) and their share of all rows with a
    device.  Counting is one aggregation; only the top ``k`` rows are ranked."""
    per_device = (
        events.where(F.col("device_id").isNotNull())
        .groupBy(norm_device("device_id").alias("device_id"))
        .agg(F.count(F.lit(1)).cast("long").alias("events"))
    )
    total = per_device.agg(F.sum("events")).scalar()
    top = per_device.orderBy(F.col("events").desc(), F.col("device_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("device_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "device_id", "events", (F.col("events") / total).alias("share")
    )


ACTIVATION, DEACTIVATION = "activation", "deactivation"


def state_events(events: DataFrame) -> DataFrame:
    """Activation and deactivation events with a device and a time, normalised."""
    t = norm_event_type("event_type")
    return events.where(
        F.col("device_id").isNotNull() & F.col("event_ts").isNotNull() & t.isin(ACTIVATION, DEACTIVATION)
    ).select(
        norm_device("device_id").alias("device_id"),
        "event_ts",
        "id",
        (t == F.lit(DEACTIVATION)).alias("is_deactivation"),
    )


def latest_state(state_rows: DataFrame) -> DataFrame:
    """Per device, the latest state event by ``event_ts``; ties go to the larger id (NULL
    lowest), then to a deactivation.  A ``max`` over a struct, combined map-side."""
    best = F.max(F.struct("event_ts", "id", "is_deactivation")).alias("b")
    return state_rows.groupBy("device_id").agg(best).select(
        "device_id",
        F.when(F.col("b.is_deactivation"), F.lit("inactive")).otherwise(F.lit("active")).alias("state"),
        F.col("b.event_ts").alias("since_ts"),
    )


def manufacturer_country_rollup(events: DataFrame) -> DataFrame:
    """Events per (manufacturer, country), per manufacturer and in total (ROLLUP)."""
    rolled = events.rollup(
        norm_manufacturer("manufacturer").alias("manufacturer"), norm_country("country").alias("country")
    ).agg(F.count(F.lit(1)).cast("long").alias("events"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int")
    return rolled.select("manufacturer", "country", level.alias("level"), "events")


def arrival_throughput_hourly(events: DataFrame, retry_marker: str = "/retry/") -> DataFrame:
    """Rows, files, devices and redelivered rows per UTC arrival hour."""
    return events.groupBy(utc_hour("arrival_ts").alias("arrival_hour")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("source_file").cast("long").alias("files"),
        F.count_distinct(norm_device("device_id")).cast("long").alias("devices"),
        F.count_if(F.col("source_file").contains(retry_marker)).cast("long").alias("retry_rows"),
    )


def late_arrival_report(events: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """Per UTC arrival day: rows, rows landing more than ``threshold_s`` after their event, and
    the worst lateness in whole seconds (truncated toward zero)."""
    diff = F.unix_micros("arrival_ts") - F.unix_micros("event_ts")
    lateness = ((diff - diff % F.lit(MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)).cast("long")
    return events.groupBy(utc_date("arrival_ts").alias("arrival_date")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(lateness > F.lit(threshold_s)).cast("long").alias("late_rows"),
        F.max(lateness).alias("max_lateness_s"),
    )
