"""Streaming sources and sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.session import read_parquet_if_any
from tidewater.sources.landing import lines_of_files


def landing_stream(spark: SparkSession, folder: str, root: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Numbered lines of files as they land in ``folder``.

    The file source lists new files in modification-time order and records every file it has
    taken in its checkpointed log, so each file is read exactly once across runs.
    """
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_ts"),
        "value",
    )
    return lines_of_files(files, root)


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """An append-only Parquet table folder read as a stream of its new files."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def run_available(writer, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it has drained its input."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def append_parquet(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                   timeout_s: float | None = None) -> StreamingQuery:
    """Checkpointed append of a stream to a Parquet folder (exactly once via the sink log)."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_available(writer.option("path", path), timeout_s)


def append_json(df: DataFrame, path: str, checkpoint: str, max_records_per_file: int | None = None,
                timeout_s: float | None = None, compression: str = "gzip") -> StreamingQuery:
    """Checkpointed append of a stream to a JSON-lines folder; readers of the folder see only
    files committed in the sink's log, so a restart adds no duplicates.

    As text, events take many times the room of their table, so files are compressed; Spark's readers
    tell by their names.  ``compression="none"`` writes plain text."""
    from tidewater.sources.json_files import JSON_OPTIONS

    writer = (
        df.writeStream.format("json")
        .outputMode("append")
        .options(**JSON_OPTIONS)
        .option("compression", compression)
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    return run_available(writer, timeout_s)


BATCH_COLUMN = "_batch_id"


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``_batch_id=<id>`` of ``path``, replacing that
    partition only.  A replayed batch overwrites its own earlier output, so results stay exact
    across failures and restarts."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Rows written by :func:`write_batch_partition`, or None when nothing is written yet.
    With ``schema`` the data columns are put in that order and type."""
    df = read_parquet_if_any(spark, path)
    if df is None:
        return None
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], F.col(BATCH_COLUMN).cast("long"))
    return df


def for_each_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   timeout_s: float | None = None) -> StreamingQuery:
    """Call ``fn`` with every micro-batch and its id.  The batch is kept until ``fn`` returns, so
    several actions on it read its source once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    writer = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return run_available(writer, timeout_s)
