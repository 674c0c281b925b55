"""Incremental ingest of a landing folder into an append-only bronze table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.sources.json_schema import infer_and_store, load_schema, store_schema
from tidewater.sources.landing import is_blank, parse_records
from tidewater.sources.large_files import read_landing_folder
from tidewater.streaming.io import append_parquet, landing_stream


def bronze_schema(spark: SparkSession, landing_folder: str, schema_path: str,
                  schema: T.StructType | None = None, reinfer: bool = False,
                  root: str | None = None) -> T.StructType:
    """The record schema to ingest with: the given one, else the one stored at
    ``schema_path``, else one inferred from the files landed so far.  A given or inferred schema
    is stored for later runs.  With ``reinfer`` a new inference replaces the stored schema,
    picking up fields first seen later.
    """
    stored = None if reinfer and schema is None else load_schema(spark, schema_path)
    if schema is not None:
        if schema != stored:
            store_schema(spark, schema, schema_path)
        return schema
    if stored is not None:
        return stored
    lines = read_landing_folder(spark, landing_folder, root)
    return infer_and_store(lines, schema_path, reinfer=True)


def ingest_landing_incremental(
    spark: SparkSession,
    landing_folder: str,
    bronze_path: str,
    checkpoint: str,
    schema_path: str,
    schema: T.StructType | None = None,
    root: str | None = None,
    reinfer: bool = False,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
) -> StreamingQuery:
    """Take every landed file not taken before into bronze, then stop.

    Each non-blank line becomes one bronze row with its file and line number; a line that is not
    a JSON object, or whose fields fail to convert, keeps its text in ``corrupt_record``.  The
    checkpoint remembers taken files, so a rerun without new files appends nothing.
    """
    record_schema = bronze_schema(spark, landing_folder, schema_path, schema, reinfer, root)
    lines = landing_stream(spark, landing_folder, root, max_files_per_trigger)
    bronze = parse_records(lines.where(~is_blank("line")), record_schema)
    return append_parquet(bronze, bronze_path, checkpoint, timeout_s=timeout_s)
