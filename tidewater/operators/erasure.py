"""Erasing devices from all layers.

Bronze, silver and gold are kept in folders that are partitioned alike, by a hash of the device.  Erasing
rewrites only the partitions of the given devices, in each layer, and no old file of them is left.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.normalize import norm_device
from tidewater.operators.refine import GOLD_STAGE, SILVER_STAGE
from tidewater.session import materialize
from tidewater.sources.replace import finish_partitions, replace_partitions

PART = "device_part"


def _part(device: Column | str, parts: int) -> Column:
    """The partition of a device; events without one share a partition."""
    return F.pmod(F.xxhash64(norm_device(device)), F.lit(parts)).cast("int")


def _refined(bronze: DataFrame) -> dict[str, DataFrame]:
    """Rows of all layers that follow from ``bronze``."""
    silver = SILVER_STAGE.apply(bronze, carry=(PART,))
    return {"bronze": bronze, "silver": silver, "gold": GOLD_STAGE.apply(silver, carry=(PART,))}


@dataclass(frozen=True)
class LayerFolders:
    """Folders of the three layers below ``root``; ``parts`` must stay the same for their life."""

    spark: SparkSession
    root: str
    parts: int = 64

    def path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def build(self, events: DataFrame) -> None:
        """Write all layers anew from device events."""
        for layer, rows in _refined(events.withColumn(PART, _part("device_id", self.parts))).items():
            rows.hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).parquet(self.path(layer))

    def _rows(self, layer: str) -> DataFrame:
        finish_partitions(self.spark, self.path(layer))
        return self.spark.read.parquet(self.path(layer))

    def read(self, layer: str) -> DataFrame:
        return self._rows(layer).drop(PART)


def erase(layers: LayerFolders, device_ids: Iterable[str]) -> DataFrame:
    """Erase all events of ``device_ids`` from the layers; returns (device_id, rows) with the bronze rows erased.

    Ids count as equal when they are so trimmed and in lower case.  Bronze comes last: a run that breaks
    off before leaves the rows there, so the next one finds them and starts again."""
    spark = layers.spark
    ids = spark.createDataFrame([(d,) for d in device_ids], "device_id string").distinct()
    wanted = ids.select("device_id", norm_device("device_id").alias("_device"), _part("device_id", layers.parts).alias(PART))
    parts = [r[0] for r in wanted.select(PART).distinct().collect()]  # at most one for each id
    bronze = layers._rows("bronze").where(F.col(PART).isin(parts))
    held = bronze.groupBy(norm_device("device_id").alias("_device"), PART).agg(F.count("*").alias("rows"))
    report = materialize(wanted.join(held, ["_device", PART], "left").select("device_id", F.coalesce("rows", F.lit(0)).alias("rows"), PART), "erased-rows")
    touched = [r[0] for r in report.where("rows > 0").select(PART).distinct().collect()]
    if touched:
        devices = wanted.select("_device").distinct()
        left = bronze.where(F.col(PART).isin(touched)).join(devices, norm_device(bronze["device_id"]) == devices["_device"], "left_anti")
        for layer, rows in reversed(_refined(left).items()):
            finish_partitions(spark, layers.path(layer))
            replace_partitions(rows, layers.path(layer), PART, touched)
    return report.drop(PART)
