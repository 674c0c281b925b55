"""Named tables stored as Parquet in the session catalog.

Tables are created with an explicit location so that their files live under a folder the caller
chooses (for example the cluster's shared storage), or without one in the catalog's own storage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class TableExistsError(RuntimeError):
    """Raised when a create-only write finds its target already present."""


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _stored_at(writer: DataFrameWriter, path: str | None) -> DataFrameWriter:
    """The writer with its files under ``path``, or in the catalog's own storage when that is None."""
    return writer if path is None else writer.option("path", path)


def overwrite_table(df: DataFrame, name: str, path: str | None = None, comment: str | None = None,
                    partition_by: list[str] | None = None) -> None:
    """Create or replace ``name`` with ``df`` and (re)apply its comment.

    Replacing a table drops its comment, so the comment is set again after every replace.  The
    caller must not pass a plan that reads ``name`` itself: Parquet overwrite is not atomic.
    """
    writer = _stored_at(df.write.format("parquet").mode("overwrite"), path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    if comment is not None:
        set_comment(df.sparkSession, name, comment)


def set_comment(spark: SparkSession, name: str, comment: str) -> None:
    escaped = comment.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ('comment' = '{escaped}')")


def table_comment(spark: SparkSession, name: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect():
        if row["col_name"] == "Comment":
            return row["data_type"]
    return None


def create_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Create ``name`` holding exactly ``df``; fail, touching nothing, if it exists."""
    spark = df.sparkSession
    if table_exists(spark, name):
        raise TableExistsError(f"table {name} already exists; refusing to touch it")
    try:
        _stored_at(df.write.format("parquet").mode("errorifexists"), path).saveAsTable(name)
    except AnalysisException as exc:
        if "already exists" in str(exc).lower() or "TABLE_OR_VIEW_ALREADY_EXISTS" in str(exc):
            raise TableExistsError(f"table {name} already exists; refusing to touch it") from exc
        raise


def create_table_if_absent(df: DataFrame, name: str, path: str | None = None) -> bool:
    """Seed ``name`` with ``df`` once.  Returns True when it was created, False when an existing
    table was left untouched."""
    spark = df.sparkSession
    if table_exists(spark, name):
        return False
    _stored_at(df.write.format("parquet").mode("ignore"), path).saveAsTable(name)
    return True


def register_parquet_table(spark: SparkSession, name: str, path: str) -> None:
    """Name an existing Parquet folder as a table, replacing an older registration."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.catalog.createTable(name, path=path, source="parquet")


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
