"""Behaviour groups of devices by their mix of event types (k-means with Spark MLlib)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.normalize import norm_device, norm_event_type

EVENT_TYPES = ["activation", "deactivation", "plan change", "telecoms activity", "internet activity", "device error"]


def event_mix(events: DataFrame, types: list[str] = EVENT_TYPES) -> DataFrame:
    """Per device: events and the share of each listed event type and of all others, NULL among them
    (one pivoted aggregation)."""
    rows = events.where(F.col("device_id").isNotNull()).select(
        norm_device("device_id").alias("device_id"), norm_event_type("event_type").alias("t")
    )
    counts = rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"), *[F.count_if(F.col("t") == F.lit(t)).alias(f"n{i}") for i, t in enumerate(types)]
    )
    return counts.select(
        "device_id",
        F.col("events").cast("long").alias("events"),
        *[(F.col(f"n{i}") / F.col("events")).alias(f"share_{t.replace(' ', '_')}") for i, t in enumerate(types)],
        (1 - sum(F.col(f"n{i}") for i in range(len(types))) / F.col("events")).alias("share_other"),
    )


def cluster_devices(events: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign every device to one of ``k`` groups by its event-type mix.  Lloyd iterations run
    distributed until no centre moves (``tol=0``); each device row carries its mix, so groups can be
    described afterwards."""
    mix = event_mix(events)
    share_cols = [c for c in mix.columns if c.startswith("share_")]
    features = VectorAssembler(inputCols=share_cols, outputCol="features").transform(mix)
    model = KMeans(k=k, seed=seed, maxIter=2**31 - 1, tol=0.0, featuresCol="features", predictionCol="cluster").fit(
        features
    )
    assigned = model.transform(features)
    return assigned.select("device_id", F.col("cluster").cast("int").alias("cluster"), "events", *share_cols)
