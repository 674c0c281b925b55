"""Record identity: deduplication of redeliveries, id collisions, per-file audits and merges.

A *record* is an event's content: every column except the delivery metadata ``source_file``
and ``arrival_ts``.  Grouping on the record compares NULL equal to NULL and NaN equal to NaN,
which is exactly Spark's grouping semantics, so no hashing or string encoding is needed.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schemas import RECORD_COLUMNS
from tidewater.session import materialize, path_exists, read_parquet_if_any


def first_arrivals(events: DataFrame, record_columns: list[str] | None = None) -> DataFrame:
    """One row per record: the copy with the earliest ``arrival_ts``, ties broken by the
    smallest ``source_file``.  Values are unchanged.

    A ``min`` over ``(arrival_ts, source_file)`` is an ordinary aggregate, so Spark combines
    copies map-side (partial aggregation) before the shuffle; being a struct, it runs as a
    sort-based aggregate, which spills gracefully when a partition is large.
    """
    cols = record_columns or RECORD_COLUMNS
    first = F.min(F.struct("arrival_ts", "source_file")).alias("_first")
    return events.groupBy(*cols).agg(first).select(
        *cols, F.col("_first.source_file").alias("source_file"), F.col("_first.arrival_ts").alias("arrival_ts")
    )


def repeated(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows whose values in ``columns`` stand in more than one row, and at most a few others.

    Only a hash of the values is counted, which takes little memory however wide the rows are.  Equal
    values have equal hashes, so no repeat is missed; a row that only shares a hash comes along.  The
    repeated hashes are stored, so that Spark knows their size and broadcasts them when they are few."""
    values = F.xxhash64(*columns)
    often = rows.groupBy(values.alias("_values")).agg(F.count(F.lit(1)).alias("_times")).where(F.col("_times") > 1)
    stored = materialize(often.select("_values"), "repeated")
    return rows.withColumn("_hash", values).join(stored, F.col("_hash") == F.col("_values"), "left_semi").drop("_hash")


def id_collisions(events: DataFrame) -> DataFrame:
    """Non-NULL ids carried by two or more distinct records (as after an emitter restart).

    Whole records are compared only where an id is repeated."""
    per_record = (
        repeated(events.where(F.col("id").isNotNull()), "id")
        .groupBy(*RECORD_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("arrival_ts").alias("lo"),
            F.max("arrival_ts").alias("hi"),
        )
    )
    return (
        per_record.groupBy("id")
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("records"),
            F.min("lo").alias("first_arrival"),
            F.max("hi").alias("last_arrival"),
        )
        .where(F.col("records") >= 2)
    )


def source_file_audit(events: DataFrame, retry_marker: str = "/retry/") -> DataFrame:
    """Per landing file: rows, exact repeats within the file, distinct and NULL ids, arrival
    span, and whether the file is a redelivery."""
    per_id = events.groupBy("source_file", "id").agg(
        F.count(F.lit(1)).alias("n"), F.min("arrival_ts").alias("lo"), F.max("arrival_ts").alias("hi")
    )
    files = per_id.groupBy("source_file").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count("id").cast("long").alias("distinct_ids"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_ids"),
        F.min("lo").alias("first_arrival"),
        F.max("hi").alias("last_arrival"),
    )
    # Whole rows are compared only where one may be repeated.
    per_row = repeated(events, *events.columns).groupBy(*events.columns).agg(F.count(F.lit(1)).alias("n"))
    repeats = per_row.groupBy(F.col("source_file").alias("_file")).agg(F.sum(F.col("n") - 1).alias("_repeats"))
    return files.join(repeats, F.col("source_file").eqNullSafe(F.col("_file")), "left").select(
        "source_file",
        "rows",
        F.coalesce("_repeats", F.lit(0)).cast("long").alias("repeated_rows"),
        "distinct_ids",
        "null_ids",
        "first_arrival",
        "last_arrival",
        F.col("source_file").contains(retry_marker).alias("redelivery"),
    )


# ------------------------------------------------------------------------- keyed merge

BUCKET = "_key_bucket"
STORED = "_stored"


def latest_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the row that is largest by ``order``, then by its whole value
    (NULL sorts lowest).  A ``max`` aggregate, so rows are combined map-side."""
    # Rows that are compared agree in the key, and in ``order`` where the rest decides, so each column goes in once.
    ranked = [*dict.fromkeys(c for c in order if c != key), *[c for c in rows.columns if c != key and c not in order]]
    best = rows.groupBy(key).agg(F.max(F.struct(*ranked)).alias("_best"))
    return best.select(*[F.col(c) if c == key else F.col("_best")[c].alias(c) for c in rows.columns])


def merge_latest(spark: SparkSession, table_path: str, batch: DataFrame, key: str,
                 order: list[str], buckets: int | None = None) -> dict[str, int]:
    """Merge ``batch`` into the Parquet table at ``table_path`` keyed by ``key``.

    The table is partitioned by a hash bucket of the key.  A merge reads only the buckets the
    batch touches, keeps per key the row that is largest by ``order`` (then by whole value),
    stages the result and overwrites just those bucket partitions in which a row changed (dynamic
    partition overwrite), so the cost follows the batch, not the table.  A merge that is interrupted
    while it overwrites is finished by the next one, and a table whose first merge was interrupted is
    begun anew.  Rows with a NULL key are not
    merged and are counted in the returned stats.  Merging the same batch again changes nothing.

    ``buckets`` defaults to the session's shuffle partition count when the table is created;
    later merges keep the table's recorded bucket count, so a key always maps to one bucket.
    """
    recorded = _existing_layout(spark, table_path)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets, hashed = recorded or (buckets or partitions, "hash")
    bucket = F.pmod(getattr(F, hashed)(F.col(key)), F.lit(buckets)).cast("int")
    # A pass that reads only the key column: at most ``buckets`` numbers, and NULL for rows without a key.
    sizes = dict(batch.groupBy(F.when(F.col(key).isNotNull(), bucket)).count().collect())
    null_keys = sizes.pop(None, 0)
    if recorded is None:  # before any row is written, so that no later merge can use another count
        _record_layout(spark, table_path, buckets, hashed)
    staging = f"{table_path.rstrip('/')}__staging"
    state = _stage_state(spark, table_path)
    if state == STAGED:  # an earlier merge was interrupted while it was applied
        _apply_stage(spark, table_path, staging)
    rows = batch.where(F.col(key).isNotNull()).withColumn(STORED, F.lit(False))
    target = None if state == CREATING else read_parquet_if_any(spark, table_path)
    if target is not None:
        stored = target.where(F.col(BUCKET).isin(list(sizes))).drop(BUCKET)
        rows = stored.withColumn(STORED, F.lit(True)).unionByName(rows)
    # Of equal rows the stored one stays, as the mark is compared last.
    merged = latest_per_key(rows, key, order).withColumn(BUCKET, bucket)
    if hashed != "hash" or partitions % buckets:
        # Else the aggregation has already brought each bucket together, as Spark deals keys out by the same hash.
        merged = merged.repartition(buckets, BUCKET)
    if target is None:  # no stored row can be lost, so none needs to be staged
        _record_stage(spark, table_path, CREATING)
        mode = "overwrite" if state == CREATING else "append"
        merged.drop(STORED).write.mode(mode).partitionBy(BUCKET).parquet(table_path)
        _record_stage(spark, table_path, APPLIED)
        return {"null_keys": null_keys}
    _record_stage(spark, table_path, STAGING)
    merged.write.mode("overwrite").partitionBy(BUCKET).parquet(staging)
    _record_stage(spark, table_path, STAGED)
    _apply_stage(spark, table_path, staging)
    return {"null_keys": null_keys}


CREATING, STAGING, STAGED, APPLIED = "creating", "staging", "staged", "applied"


def _apply_stage(spark: SparkSession, table_path: str, staging: str) -> None:
    """Put the staged buckets in place of the table's.  Doing so again changes nothing, and until it is
    recorded as done the next merge does it again, so an interrupted merge loses no row."""
    staged = read_parquet_if_any(spark, staging)
    if staged is not None and STORED in staged.columns:
        changed = [r[0] for r in staged.where(~F.col(STORED)).select(BUCKET).distinct().collect()]  # at most all buckets
        staged = staged.where(F.col(BUCKET).isin(changed)).drop(STORED) if changed else None
    if staged is not None:
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(table_path)
    _record_stage(spark, table_path, APPLIED)


def _record_stage(spark: SparkSession, table_path: str, state: str) -> None:
    spark.createDataFrame([(state,)], "state string").coalesce(1).write.mode("overwrite").json(f"{table_path.rstrip('/')}__state")


def _stage_state(spark: SparkSession, table_path: str) -> str | None:
    path = f"{table_path.rstrip('/')}__state"
    rows = spark.read.schema("state string").json(path).collect() if path_exists(spark, path) else []
    return rows[0]["state"] if rows else None


def _layout_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}__layout"


def _record_layout(spark: SparkSession, table_path: str, buckets: int, hashed: str) -> None:
    layout = spark.createDataFrame([(buckets, hashed)], "buckets int, hashed string")
    layout.coalesce(1).write.mode("overwrite").json(_layout_path(table_path))


def _existing_layout(spark: SparkSession, table_path: str) -> tuple[int, str] | None:
    """The number of buckets, and the function that deals keys to them (older tables don't name theirs)."""
    if not path_exists(spark, _layout_path(table_path)):
        return None
    buckets, hashed = spark.read.schema("buckets int, hashed string").json(_layout_path(table_path)).collect()[0]
    return buckets, hashed or "xxhash64"


def read_merged(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """The merged table without its bucket column (empty with ``schema`` when nothing merged)."""
    df = None if _stage_state(spark, table_path) == CREATING else read_parquet_if_any(spark, table_path)
    if df is None:
        if schema is None:
            raise FileNotFoundError(f"nothing merged at {table_path}")
        return spark.createDataFrame([], schema)
    return df.drop(BUCKET)
