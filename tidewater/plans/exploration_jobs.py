"""Approximate, sampled and clustered views of device events, and synthetic twins of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import clusters, sketches
from tidewater.plans.workspace import input_table
from tidewater.sources.generator import device_event_spec


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_table(spark, data_dir, "device_events")


def approx_distinct_devices_by_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per UTC day and country (HyperLogLog++)."""
    return sketches.approx_distinct_devices(_events(spark, data_dir))


def approx_subfield2_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``subfield2`` per event type."""
    return sketches.approx_quantiles(_events(spark, data_dir))


def approx_heavy_devices(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Devices holding at least ``support`` of all rows, found in one bounded-memory pass."""
    return sketches.heavy_hitters(_events(spark, data_dir), support)


def sample_events_by_country(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Repeatable sample of a fixed fraction of device events per country."""
    return sketches.stratified_sample(_events(spark, data_dir), fraction, seed)


def device_mix_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Devices grouped by their mix of event types (k-means)."""
    return clusters.cluster_devices(_events(spark, data_dir), k)


def generate_device_events(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A synthetic twin of the landed events: as many rows and as large a device population as
    the real table, generated with the device-event spec (no real values are copied)."""
    size = _events(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("device_id").alias("devices")
    ).collect()[0]
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    spec = device_event_spec(rows=int(size["rows"]), devices=max(int(size["devices"]), 1), partitions=partitions, seed=seed)
    return spec.build(spark)
