"""JSON-lines folders: export and read-back without loss.

The default JSON writer keeps only milliseconds and omits NULL fields; these helpers write
microsecond timestamps in UTC and always read back with an explicit schema, so NULLs, NaN,
Infinity and Unicode text survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def write_json(df: DataFrame, path: str, max_records_per_file: int | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as JSON lines to ``path`` (replacing it by default).  With
    ``max_records_per_file`` no output file holds more than that many rows."""
    writer = df.write.mode(mode).options(**JSON_OPTIONS)
    if max_records_per_file is not None:
        if max_records_per_file < 1:
            raise ValueError("max_records_per_file must be at least 1")
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON-lines folder with an explicit schema (no inference, no type drift)."""
    return spark.read.options(**JSON_OPTIONS).schema(schema).json(path)


def file_row_counts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows per written file of a JSON-lines folder."""
    return (
        read_json(spark, path, schema)
        .groupBy(F.col("_metadata.file_path").alias("file"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )
