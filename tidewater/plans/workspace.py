"""A workspace is where one job run keeps its tables and files: a database in the session
catalog plus a folder under the work root (see :mod:`tidewater.session`)."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import fresh_path
from tidewater.sources.tables import create_database


@dataclass(frozen=True)
class Workspace:
    spark: SparkSession
    root: str
    database: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Workspace":
        root = fresh_path(spark, label)
        database = f"tw_{label}_{uuid.uuid4().hex[:10]}"
        create_database(spark, database, f"{root}/db")
        return cls(spark, root, database)

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))


def destination(spark: SparkSession, label: str, name: str, table: str | None) -> tuple[str, str | None]:
    """Name and folder of a job's result: the ``table`` that the caller names, which lasts between
    runs and lies in the catalog's own storage, or else ``name`` in a fresh workspace."""
    if table is not None:
        return table, None
    ws = Workspace.fresh(spark, label)
    return ws.table(name), ws.table_path(name)


def input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
