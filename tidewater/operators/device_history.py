"""What happened to a device before and after an event, however many events it has.

Events of one device can be a large share of all.  Their order is therefore never looked at in one task:
a device's time is cut into slices, neighbours are found inside each, and what a slice can't see is
carried over from a table with one row for each slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.normalize import norm_device, norm_event_type
from tidewater.functions.timeutil import MICROS_PER_DAY, MICROS_PER_SECOND, utc_date
from tidewater.operators.devices import DEACTIVATION, state_events

TELECOMS, INTERNET = "telecoms activity", "internet activity"


def with_neighbour(rows: DataFrame, key: str, ts: str, value: Column, name: str, ahead: bool, slice_micros: int = MICROS_PER_DAY) -> DataFrame:
    """``rows`` with ``name``: the nearest non-NULL ``value`` of the same key at a later time, or at an earlier
    one unless ``ahead``.  Rows at the same time don't see each other."""
    sign = -1 if ahead else 1  # a frame that only grows is cheap, so later rows are read backwards
    at = F.lit(sign) * F.unix_micros(ts)
    cut = rows.withColumns({"_at": at, "_value": value}).withColumn("_slice", F.floor(F.col("_at") / slice_micros))
    inside = Window.partitionBy(key, "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    edges = cut.groupBy(key, "_slice").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_at"))).alias("_edge"))
    slices = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = edges.select(key, "_slice", F.last("_edge", ignorenulls=True).over(slices).alias("_carried"))
    found = cut.withColumn("_near", F.last("_value", ignorenulls=True).over(inside)).join(carried, [key, "_slice"])
    return found.withColumn(name, F.coalesce("_near", "_carried")).select(*rows.columns, name)


def activation_periods(events: DataFrame) -> DataFrame:
    """Active and inactive periods of each device, without gaps; an event that repeats a state starts none.

    Of a device's events at the same time the one with the largest id counts, then a deactivation."""
    states = state_events(events).groupBy("device_id", "event_ts").agg(F.max(F.struct("id", "is_deactivation"))["is_deactivation"].alias("inactive"))
    before = with_neighbour(states, "device_id", "event_ts", F.col("inactive"), "before", ahead=False)
    changes = before.where(~F.col("inactive").eqNullSafe(F.col("before"))).select("device_id", F.col("event_ts").alias("valid_from"), "inactive")
    periods = with_neighbour(changes, "device_id", "valid_from", F.col("valid_from"), "valid_to", ahead=True)
    return periods.select("device_id", "valid_from", "valid_to", F.when(F.col("inactive"), "inactive").otherwise("active").alias("state"))


def use_while_inactive(events: DataFrame, deduped: DataFrame) -> DataFrame:
    """Inactive periods in which the device went on using telecoms or internet, with the events of each type.

    Periods come from ``events``, uses from ``deduped``.  A use at the very start or end of a period is not in it."""
    kind = norm_event_type("event_type")
    uses = deduped.where(kind.isin(TELECOMS, INTERNET) & F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())
    counted = uses.groupBy(norm_device("device_id").alias("device_id"), "event_ts").agg(
        F.count_if(kind == TELECOMS).alias("telecoms"), F.count_if(kind == INTERNET).alias("internet")
    )
    starts = activation_periods(events).select("device_id", F.col("valid_from").alias("event_ts"), F.struct("valid_from", "valid_to", "state").alias("period"))
    placed = with_neighbour(starts.unionByName(counted, allowMissingColumns=True), "device_id", "event_ts", F.col("period"), "within", ahead=False)
    open_still = F.col("within.valid_to").isNull() | (F.col("event_ts") < F.col("within.valid_to"))
    found = placed.where(F.col("period").isNull() & (F.col("within.state") == "inactive") & open_still)
    return found.groupBy("device_id", F.col("within.valid_from").alias("inactive_from"), F.col("within.valid_to").alias("inactive_to")).agg(
        F.sum("telecoms").alias("telecoms_events"), F.sum("internet").alias("internet_events"),
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
    )


def deactivations_after(deduped: DataFrame, within_seconds: int, error_type: str = "device error") -> DataFrame:
    """Per model line, and for errors and other events apart: events, and those that a deactivation of the same
    device followed within the given time."""
    kind = norm_event_type("event_type")
    rows = deduped.where(F.col("device_id").isNotNull() & F.col("event_type").isNotNull() & F.col("event_ts").isNotNull())
    # Equal events at one time share their fate, so they are counted before devices are put in order.
    counted = rows.groupBy(
        norm_device("device_id").alias("device_id"), "event_ts", (kind == DEACTIVATION).alias("off"),
        F.when(kind != DEACTIVATION, F.col("model_line")).alias("model_line"), (kind == error_type).alias("after_error"),
    ).agg(F.count("*").alias("n"))
    following = with_neighbour(counted, "device_id", "event_ts", F.when(F.col("off"), F.col("event_ts")), "next_off", ahead=True)
    soon = F.coalesce(F.unix_micros("next_off") - F.unix_micros("event_ts") <= within_seconds * MICROS_PER_SECOND, F.lit(False))
    return following.where(~F.col("off") & F.col("model_line").isNotNull()).groupBy("model_line", "after_error").agg(
        F.sum("n").alias("events"), F.sum(F.when(soon, F.col("n")).otherwise(0)).alias("followed")
    ).withColumn("share", F.col("followed") / F.col("events"))


def retention(events: DataFrame) -> DataFrame:
    """How many devices of each month's newcomers sent events in each later month (UTC).

    A device is a set of months, which Spark merges before and after the one shuffle of events."""
    day = utc_date("event_ts")
    month = F.year(day) * 12 + F.month(day) - 1
    rows = events.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())
    months = rows.groupBy(norm_device("device_id").alias("device_id")).agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count("*").alias("active_devices"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_devices"))).over(Window.partitionBy("first"))
    return counts.withColumn("cohort_devices", size).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_since", "cohort_devices", "active_devices", (F.col("active_devices") / F.col("cohort_devices")).alias("retention"),
    )
