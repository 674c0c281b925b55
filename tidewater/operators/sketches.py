"""Approximate and sampled views of device events, for exploration at scale.

* distinct devices: HyperLogLog++ (``approx_count_distinct``), a fixed-size register per group;
* quantiles: Greenwald-Khanna style summaries (``percentile_approx``);
* heavy hitters: a frequent-items sketch (``approx_top_k``);
* sampling: a seeded hash of each copy of a row decides, so partitioning does not matter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.normalize import norm_country, norm_device, norm_event_type
from tidewater.functions.timeutil import utc_date
from tidewater.session import materialize


def approx_distinct_devices(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per UTC event date and normalised country (HLL++, relative
    standard deviation ``rsd``)."""
    rows = events.where(F.col("event_ts").isNotNull())
    return rows.groupBy(utc_date("event_ts").alias("event_date"), norm_country("country").alias("country")).agg(
        F.approx_count_distinct(norm_device("device_id"), rsd).cast("long").alias("devices")
    )


def approx_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of ``nestedColumn.subfield2`` per normalised event
    type; each is a value of the group whose rank is within ``1/accuracy`` of the exact rank."""
    v = F.col("nestedColumn.subfield2")
    rows = events.where(v.isNotNull() & ~F.isnan(v)).select(norm_event_type("event_type").alias("event_type"), v.alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("event_type").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q")).select(
        "event_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitters(events: DataFrame, support: float = 0.01) -> DataFrame:
    """Devices holding at least ``support`` of the rows with a device, in one pass.

    Spark's frequent-items sketch tracks so many devices that each estimate is off by less than a
    twentieth of ``support`` and by less than 0.05% of the rows.  Devices are reported from three
    quarters of ``support``: every one with a true share of ``support`` is, none below half of it."""
    tracked = max(8192, 1 << math.ceil(math.log2(80 / support)))
    keys = events.where(F.col("device_id").isNotNull()).select(norm_device("device_id").alias("key"))
    top = keys.agg(F.count("*").alias("total"), F.expr(f"approx_top_k(key, {math.ceil(2 / support)}, {tracked})").alias("top"))
    found = top.select("total", F.explode("top").alias("one")).select("total", F.col("one.item").alias("device_id"), F.col("one.count").alias("events_estimate"))
    return found.where(F.col("events_estimate") >= 0.75 * support * F.col("total")).select("device_id", F.col("events_estimate").cast("long").alias("events_estimate"))


def stratified_sample(events: DataFrame, fraction: float | dict[str, float] = 0.01, seed: int = 0,
                      default_fraction: float | None = None) -> DataFrame:
    """Keep each row with the probability of its stratum (normalised country; empty and NULL
    form one stratum).  The decision is a seeded hash of the row's values and of its number among equal
    rows, so each is drawn for itself, and the same seed and input give the same rows however the
    data is partitioned; rows are returned unchanged."""
    stratum = F.coalesce(norm_country("country"), F.lit(""))
    if isinstance(fraction, dict):
        p = F.lit(default_fraction if default_fraction is not None else 0.0)
        for key, f in fraction.items():
            p = F.when(stratum == F.lit(key), F.lit(f)).otherwise(p)
    else:
        p = F.lit(float(fraction))
    cols = events.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])

    def drawn(row_hash: Column, share: Column) -> Column:
        """The numbers of the copies that are kept, of ``_copies`` equal rows."""
        draw = lambda copy: F.pmod(F.xxhash64(row_hash, copy), F.lit(1 << 53)) / F.lit(float(1 << 53))
        return F.filter(F.sequence(F.lit(1), F.col("_copies")), lambda copy: draw(copy) < share)

    # Hashes tell which rows may have a copy in the sample.  Only those, few as a rule, are grouped whole.
    hashes = events.groupBy(h.alias("_drawn"), p.alias("_share")).agg(F.count("*").alias("_copies"))
    # They are stored, so that Spark knows their size and broadcasts them when they are few.
    some = materialize(hashes.where(F.size(drawn(F.col("_drawn"), F.col("_share"))) > 0).select("_drawn"), "drawn")
    rows = events.withColumn("_hash", h).join(some, F.col("_hash") == F.col("_drawn"), "left_semi")
    counted = rows.groupBy(*cols).agg(F.count("*").alias("_copies"))
    return counted.select(*cols, F.explode(drawn(h, p)).alias("_copy")).select(*cols)
