"""Jobs that tend tables and folders after rows have landed: repair, new fields, erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.bronze_upkeep import add_fields, repair_corrupt
from tidewater.operators.erasure import LayerFolders, erase
from tidewater.plans.workspace import Workspace, input_table
from tidewater.schemas import CORRUPT_COLUMN, EVENT_RECORD
from tidewater.sources.bronze import LANDED_ON, BronzeFolder

#: Fields that devices began to send later.
LATER_FIELDS = {"firmware": "string", "nestedColumn.subfield4": "boolean"}


def _landed(spark: SparkSession, data_dir: str, label: str) -> tuple[BronzeFolder, DataFrame]:
    lines = input_table(spark, data_dir, "landing_lines")
    bronze = BronzeFolder(spark, Workspace.fresh(spark, label).path("bronze"))
    bronze.ingest(lines, EVENT_RECORD)
    return bronze, lines


def repair_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze lines marked as corrupt, with wrongly typed values put right where all of them can be."""
    bronze, _ = _landed(spark, data_dir, "repair")
    return repair_corrupt(bronze).select("file_path", "line_no", "repaired", *EVENT_RECORD.names, CORRUPT_COLUMN)


def backfill_new_fields(spark: SparkSession, data_dir: str, fields: dict[str, str] | None = None) -> DataFrame:
    """Bronze with fields added that it was not ingested with, filled in for all records."""
    bronze, lines = _landed(spark, data_dir, "backfill")
    return add_fields(bronze, lines, LATER_FIELDS if fields is None else fields).drop(LANDED_ON)


def erase_devices(spark: SparkSession, data_dir: str, device_ids: tuple[str, ...] = ("0x1ff3a5c0d7e11",)) -> DataFrame:
    """Gold after all events of the given devices have left bronze, silver and gold."""
    layers = LayerFolders(spark, Workspace.fresh(spark, "erase").path("layers"))
    layers.build(input_table(spark, data_dir, "device_events"))
    erase(layers, device_ids)
    return layers.read("gold")
