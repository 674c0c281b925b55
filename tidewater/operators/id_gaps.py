"""Gaps in a sequence of ids, which tell that records were lost on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LARGEST_ID = 2**31 - 1
SLICE = 2**20


def missing_ids(events: DataFrame, largest: int = LARGEST_ID, slice_ids: int = SLICE) -> DataFrame:
    """One row for each unbroken run of ids that never arrived, between the smallest and the largest id from 0
    to ``largest`` that did, with the earliest arrival of the ids on both sides.

    Ids are put in order slice by slice.  Only the last id of each slice is looked at by the next one, so the
    one window over all slices holds ``largest / slice_ids`` rows at most."""
    ids = events.where(F.col("id").between(0, largest)).groupBy("id").agg(F.min("arrival_ts").alias("arrival"))
    cut = ids.select(F.floor(F.col("id") / slice_ids).alias("slice"), F.struct("id", "arrival").alias("here"))
    ends = cut.groupBy("slice").agg(F.max_by("here", "here.id").alias("end"))
    before = ends.select("slice", F.lag("end").over(Window.partitionBy(F.lit(0)).orderBy("slice")).alias("end_before"))
    nearest = F.lag("here").over(Window.partitionBy("slice").orderBy("here.id"))
    pairs = cut.withColumn("near", nearest).join(before, "slice").withColumn("before", F.coalesce("near", "end_before"))
    return pairs.where(F.col("here.id") - F.col("before.id") > 1).select(
        (F.col("before.id") + 1).alias("first_id"),
        (F.col("here.id") - 1).alias("last_id"),
        (F.col("here.id") - F.col("before.id") - 1).alias("missing"),
        F.col("before.arrival").alias("previous_arrival"),
        F.col("here.arrival").alias("next_arrival"),
    )
