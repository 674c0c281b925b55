"""Jobs over landed device events: deduplication, merges, audits and device analytics.

Each job takes a Spark session and the folder holding the raw input tables and returns its
result as a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.normalize import norm_device
from tidewater.functions.text import remove_extra_spaces
from tidewater.operators import devices, id_gaps, profile, records, sessions
from tidewater.plans.workspace import Workspace, input_table

log = logging.getLogger(__name__)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_table(spark, data_dir, "device_events")


def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.first_arrivals(_events(spark, data_dir))


def dedupe_redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record once, as its first arrival."""
    return _deduped(spark, data_dir)


UPSERT_ORDER = ["arrival_ts", "source_file", "event_ts"]


def upsert_events_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge device events into a table keyed by id, newest arrival winning, then merge the
    same batch again (a no-op).  A warning in the log tells how many rows had no id."""
    ws = Workspace.fresh(spark, "upsert")
    path = ws.path("events_by_id")
    batch = _events(spark, data_dir)
    for _ in range(2):
        merged = records.merge_latest(spark, path, batch, "id", UPSERT_ORDER)
    if merged["null_keys"]:
        log.warning("%d events without id were not merged", merged["null_keys"])
    return records.read_merged(spark, path).select(*batch.columns)


def late_arrival_report(spark: SparkSession, data_dir: str, threshold_s: int = 3600) -> DataFrame:
    """Rows, late rows (more than ``threshold_s`` behind their event) and worst lateness per UTC arrival day."""
    return devices.late_arrival_report(_events(spark, data_dir), threshold_s)


def clean_name_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse white-space runs in ``name_records.name``."""
    names = input_table(spark, data_dir, "name_records")
    return remove_extra_spaces(names, "name").select("record_id", "age", "name")


def flatten_nested_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Struct fields and the first three array slots of device events as plain columns."""
    return profile.flatten_events(_events(spark, data_dir))


def array_slot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL elements, min, max and mean per 1-based position of ``arrayColumn``."""
    return profile.array_slot_stats(_events(spark, data_dir))


def power_of_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``subfield1`` raised to the first array element, as a double and as an exact sentence."""
    return profile.power_of_columns(_events(spark, data_dir))


def device_id_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised device ids, their validity, 64-bit number, events and raw spellings."""
    return devices.decode_device_ids(_events(spark, data_dir))


def subfield2_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per tenth of ``nestedColumn.subfield2`` (NULL and NaN in bucket NULL)."""
    return devices.subfield2_histogram(_events(spark, data_dir))


def model_line_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct devices per (product line, serial) parsed from ``model_line``."""
    return devices.model_line_split(_events(spark, data_dir))


def device_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device: modal normalised attributes, activity span, events and conflicts."""
    return devices.device_dimension(_deduped(spark, data_dir))


def events_by_country_type_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events and distinct devices per country and event type, after deduplication."""
    return devices.events_by_country_type_day(_deduped(spark, data_dir))


def device_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and UTC day: events, event types, first and last event time."""
    return devices.device_daily_activity(_deduped(spark, data_dir))


def error_rate_by_model_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of device-error events per model line, after deduplication."""
    return devices.error_rate_by_model_line(_deduped(spark, data_dir))


def top_devices_by_events(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` devices with most events and their share of all rows with a device."""
    return devices.top_devices(_events(spark, data_dir), k)


def device_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's current activation state from its latest state event."""
    return devices.latest_state(devices.state_events(_events(spark, data_dir)))


def device_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of deduplicated events per device, split at gaps above ``gap_seconds``."""
    rows = _deduped(spark, data_dir).where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())
    keyed = rows.select(norm_device("device_id").alias("device_id"), "event_ts")
    return sessions.sessionize(keyed, "device_id", "event_ts", gap_seconds)


def manufacturer_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (manufacturer, country), per manufacturer and in total."""
    return devices.manufacturer_country_rollup(_events(spark, data_dir))


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: rows, repeats, distinct and NULL ids, arrival span, redelivery."""
    return records.source_file_audit(_events(spark, data_dir))


def id_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids carried by two or more distinct records."""
    return records.id_collisions(_events(spark, data_dir))


def missing_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of event ids that never arrived, and when their neighbours did, to ask for them again."""
    return id_gaps.missing_ids(_events(spark, data_dir))


def column_profile_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values and value range of every top-level column."""
    return profile.column_profile(_events(spark, data_dir))


def arrival_throughput_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files, devices and redelivered rows per UTC arrival hour."""
    return devices.arrival_throughput_hourly(_events(spark, data_dir))
