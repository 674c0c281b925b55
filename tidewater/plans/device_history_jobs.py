"""Jobs on what devices did over time: activation periods, deactivations after errors, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import device_history, records
from tidewater.plans.workspace import input_table


def device_activation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's active and inactive periods, to look up its state at any time."""
    return device_history.activation_periods(input_table(spark, data_dir, "device_events"))


def deactivation_after_error(spark: SparkSession, data_dir: str, within_days: float = 7) -> DataFrame:
    """Per model, how often a device is deactivated within ``within_days`` of an error, and of other events."""
    deduped = records.first_arrivals(input_table(spark, data_dir, "device_events"))
    return device_history.deactivations_after(deduped, int(within_days * 86_400))


def activity_while_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that go on using telecoms or internet after their deactivation: a failed block, or misuse."""
    events = input_table(spark, data_dir, "device_events")
    return device_history.use_while_inactive(events, records.first_arrivals(events))


def device_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the devices first seen in a month that still send events in each later month."""
    return device_history.retention(input_table(spark, data_dir, "device_events"))
