"""Lines of files of any size, each with its exact place in its file.

Spark splits a large text file into blocks and reads them in separate tasks, none of which knows how many
lines come before its block.  Here every line is first stored with its block and its order of reading.
The lines of each block are then counted, and the counts of the blocks before it give its first number.
Blocks are counted in parts, so that no task ever has to gather the lines of a whole block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import materialize
from tidewater.sources.landing import is_blank, parse_records, plain_path
from tidewater.sources.tables import overwrite_table

#: Lines of a block that are numbered together, as a power of two.
PART_BITS = 16


def number_lines(read: DataFrame) -> DataFrame:
    """``file_path``, 0-based ``line_no``, ``line`` and ``modified_ts`` from lines with their ``block`` (where it
    starts in the file) and ``position`` (rising, without gaps, within a block).

    ``read`` is used twice, so positions must be stored with it.  Only one row for each part of a block is grouped by
    file.  These rows are stored: their size is then known, and where they are few, lines are numbered in place."""
    keys = ["file_path", "block", "part"]
    read = read.withColumn("part", F.shiftright("position", PART_BITS))
    parts = read.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.min("position").alias("first"))
    earlier = Window.partitionBy("file_path").orderBy("block", "part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")
    return read.join(materialize(parts.select(*keys, shift.alias("shift")), "line-starts"), keys).select(
        "file_path", (F.col("position") + F.col("shift")).alias("line_no"), "line", "modified_ts"
    )


def read_numbered_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Numbered lines of the file, or of every file below the folder, at ``path``.

    Only a line feed ends a line; one at the end of a file starts no further line.  Empty lines count.  A task
    reads one block (``spark.sql.files.maxPartitionBytes``), so a file may exceed the memory of all workers.
    The lines are stored once under the work root: a second reading could split the files in another way,
    as the size of blocks follows the number of cores that the cluster has at that time."""
    read = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        plain_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_ts"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    return number_lines(materialize(read, "lines"))


def read_landing_folder(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Numbered lines of landed files, where a carriage return before the line feed belongs to the line end.

    ``file_path`` starts below ``root`` when given."""
    return read_numbered_lines(spark, folder, root).withColumn("line", F.regexp_replace("line", "\\r\\z", ""))


def ingest_large_file(spark: SparkSession, path: str, table: str, table_path: str | None = None) -> DataFrame:
    """Replace the bronze ``table`` with the records of one JSON-lines file, each with its line number.

    Blank lines give no row; a line that is no JSON object, or has fields of a wrong type, is kept in
    ``corrupt_record``.  Equal lines are all kept."""
    records = parse_records(read_numbered_lines(spark, path).where(~is_blank("line"))).drop("file_path")
    overwrite_table(records, table, table_path, "raw landed events by line number")
    return spark.table(table)
