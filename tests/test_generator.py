"""Synthetic device events: repeatable, partition-independent, consistent per device."""

from pyspark.sql import functions as F

from tidewater.sources.generator import (
    COUNTRY_CODES,
    EVENT_TYPES,
    MANUFACTURERS,
    GenerationSpec,
    device_event_spec,
)


def rows(df):
    return sorted(map(lambda r: tuple(r.asDict(recursive=True).items()), df.collect()), key=repr)


def test_same_rows_for_any_partition_count(spark):
    a = device_event_spec(rows=500, devices=50, partitions=1).build(spark)
    b = device_event_spec(rows=500, devices=50, partitions=7).build(spark)
    assert rows(a) == rows(b)


def test_columns_types_and_hidden_helpers(spark):
    df = device_event_spec(rows=50).build(spark)
    assert df.columns == ["id", "device_id", "country", "manufacturer", "nestedColumn", "arrayColumn", "model_line", "event_type", "event_ts"]
    assert df.schema["nestedColumn"].dataType.simpleString() == "struct<subfield1:int,subfield2:float,subfield3:string>"
    assert df.schema["arrayColumn"].dataType.simpleString() == "array<int>"


def test_value_domains(spark):
    df = device_event_spec(rows=3000, devices=400, partitions=4).build(spark)
    assert df.where(~F.col("device_id").rlike("^0x[0-9a-f]{13}$")).count() == 0
    assert {r[0] for r in df.select("country").distinct().collect()} <= set(COUNTRY_CODES)
    assert {r[0] for r in df.select("manufacturer").distinct().collect()} <= set(MANUFACTURERS)
    assert {r[0] for r in df.select("event_type").distinct().collect()} == set(EVENT_TYPES)
    bad = df.where(
        (F.col("nestedColumn.subfield1") < 0) | (F.col("nestedColumn.subfield1") > 9)
        | (F.col("nestedColumn.subfield2") < 0) | (F.col("nestedColumn.subfield2") >= 1)
        | (F.get("arrayColumn", 1) > 19) | (F.get("arrayColumn", 2) > 29)
        | (F.second("event_ts") != 0)
        | (F.col("event_ts") < F.lit("2020-01-01 01:00:00").cast("timestamp"))
        | (F.col("event_ts") > F.lit("2020-12-31 23:59:00").cast("timestamp"))
        | ~F.col("model_line").rlike("^[a-z]+#([1-9]|1[01])$")
    )
    assert bad.count() == 0
    assert df.select("device_id").distinct().count() <= 400


def test_device_attributes_are_constant_per_device(spark):
    df = device_event_spec(rows=4000, devices=100).build(spark)
    per_device = df.groupBy("device_id").agg(
        F.count_distinct("country").alias("c"), F.count_distinct("manufacturer").alias("m"), F.count_distinct("model_line").alias("l")
    )
    assert per_device.where((F.col("c") > 1) | (F.col("m") > 1) | (F.col("l") > 1)).count() == 0


def test_weights_hold_across_devices(spark):
    spec = GenerationSpec(rows=200_000, partitions=4).hashed_key("k", 0, 1 << 40).weighted_choice("c", ["a", "b"], [1, 3], "k")
    share = spec.build(spark).agg(F.avg((F.col("c") == "b").cast("double"))).collect()[0][0]
    assert abs(share - 0.75) < 0.01


def test_stream_uses_the_same_rules(spark):
    spec = device_event_spec(rows=10)
    stream = spec.build_stream(spark, rows_per_second=5, exact_batches=True)
    assert stream.isStreaming and stream.columns == spec.build(spark).columns


def test_generated_stream_runs_bounded_and_continues_ids(spark):
    import tempfile

    from tidewater.streaming.io import append_parquet

    spec = device_event_spec(rows=10, partitions=2)
    base = tempfile.mkdtemp(prefix="gen-stream-")
    for _ in range(2):
        append_parquet(spec.build_stream(spark, rows_per_second=25, exact_batches=True), base + "/out", base + "/ckpt")
    out = spark.read.parquet(base + "/out")
    ids = sorted(r["id"] for r in out.select("id").collect())
    assert ids == list(range(len(ids))) and len(ids) >= 50
    batch = spec.apply(spark.range(0, len(ids), 1, 3))
    assert out.exceptAll(batch.select(*out.columns)).count() == 0


def test_device_number_formats_back_to_the_id(spark):
    from tidewater.operators.devices import decode_device_ids, format_device_number
    from tidewater.schemas import DEVICE_EVENTS

    df = device_event_spec(rows=300, devices=40).build(spark)
    events = df.select(
        *[F.col(c) if c in df.columns else F.lit(None).cast(DEVICE_EVENTS[c].dataType).alias(c) for c in DEVICE_EVENTS.names]
    ).withColumn("device_id", F.when(F.col("id") % 7 == 0, F.upper(F.concat(F.lit(" "), "device_id"))).otherwise(F.col("device_id")))
    decoded = decode_device_ids(events.select(*[F.col(c).cast(DEVICE_EVENTS[c].dataType) for c in DEVICE_EVENTS.names]))
    assert decoded.where(~F.col("valid")).count() == 0
    assert decoded.where(format_device_number("device_number") != F.col("device_id")).count() == 0
    assert decoded.agg(F.sum("events")).collect()[0][0] == 300
