"""Replacing stored files so that a run which breaks off at any point loses and repeats nothing.

The new content is first written in full next to the old.  Only then is it recorded as complete and put in
place of the old; a later run that finds the record does this again from the start.  What breaks off
earlier has changed nothing.  Once done, the copy is emptied, so no rows outlive their table in it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import path_exists

COMPLETE, DONE = "complete", "done"


def _beside(path: str, what: str) -> str:
    return f"{path.rstrip('/')}__{what}"


def _record(spark: SparkSession, path: str, state: str, details: list) -> None:
    text = json.dumps({"state": state, "details": details})
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(_beside(path, "replacement"))


def _recorded(spark: SparkSession, path: str) -> dict:
    folder = _beside(path, "replacement")
    rows = spark.read.text(folder).collect() if path_exists(spark, folder) else []
    return json.loads(rows[0][0]) if rows else {"state": DONE}


def _finish(spark: SparkSession, path: str, put: Callable[[str, list], None]) -> None:
    """Put complete new content in place, if there is any that is not known to be."""
    record = _recorded(spark, path)
    if record["state"] == COMPLETE:
        put(_beside(path, "new"), record["details"])
        _record(spark, path, DONE, [])


# ------------------------------------------------------------------ partitions of a Parquet folder

def _put_partitions(spark: SparkSession, path: str, copy: str, details: list) -> None:
    column, emptied = details
    new = spark.read.parquet(copy)
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    # An overwrite leaves partitions alone that it has no rows for.
    for value in emptied:
        new.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def finish_partitions(spark: SparkSession, path: str) -> None:
    """Complete an interrupted :func:`replace_partitions`.  Call it before reading what is to be changed."""
    _finish(spark, path, lambda copy, details: _put_partitions(spark, path, copy, details))


def replace_partitions(rows: DataFrame, path: str, column: str, values: list) -> None:
    """Let ``rows`` be all that the partitions ``values`` of the Parquet folder at ``path`` hold; others stay.

    ``rows`` may be read from the folder itself.  Spark deals them to files of even size, so neither a large
    partition lands in one task nor a small one in many files."""
    spark, copy = rows.sparkSession, _beside(path, "new")
    rows.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(copy)
    if (filled := rows.sparkSession.read.schema(rows.schema).parquet(copy)).isEmpty():
        present = set()
    else:
        present = {str(r[0]) for r in filled.select(column).distinct().collect()}  # at most ``values``
    emptied = [str(v) for v in values if str(v) not in present]
    if not present:  # the copy has no partition to learn the layout from
        rows.limit(0).drop(column).write.mode("overwrite").parquet(copy)
        for value in emptied:
            rows.limit(0).drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")
        return
    _record(spark, path, COMPLETE, [column, emptied])
    finish_partitions(spark, path)
    rows.drop(column).limit(0).write.mode("overwrite").parquet(copy)


# ------------------------------------------------------------------ lines of a text folder

def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all text files below ``folder``, unchanged to the byte; only a line feed ends a line."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)


def _put_lines(spark: SparkSession, folder: str, copy: str, details: list) -> None:
    files, most = details
    lines = read_lines(spark, copy)
    lines.coalesce(files).write.mode("overwrite").option("lineSep", "\n").option("maxRecordsPerFile", most).text(folder)


def compact_lines(spark: SparkSession, folder: str, most_lines: int = 100_000) -> DataFrame:
    """Merge the text files below ``folder`` into few, none with more than ``most_lines``; returns its lines.

    Whole files are read side by side, without a shuffle, by as many tasks as files are needed; a task
    that gets more than ``most_lines`` begins another file.  So there are at most twice as many files as
    the lines need.  Don't compact a folder that a stream still writes to: the stream's list of its files
    goes with them."""
    _finish(spark, folder, lambda copy, details: _put_lines(spark, folder, copy, details))
    lines = read_lines(spark, folder)
    sizes = lines.groupBy(F.input_file_name().alias("file")).agg(F.count("*").alias("n")).agg(F.count("*"), F.sum("n"), F.max("n")).first()
    files, total, longest = sizes[0], sizes[1] or 0, sizes[2] or 0
    needed = max(1, -(-total // most_lines))
    if files > needed or longest > most_lines:
        copy = _beside(folder, "new")
        lines.write.mode("overwrite").option("lineSep", "\n").text(copy)
        _record(spark, folder, COMPLETE, [needed, most_lines])
        _finish(spark, folder, lambda copy, details: _put_lines(spark, folder, copy, details))
        lines.limit(0).write.mode("overwrite").text(copy)
    return read_lines(spark, folder)
