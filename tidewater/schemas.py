"""Declared schemas of the device-event data model at each layer."""

from __future__ import annotations

from pyspark.sql import types as T

NESTED = T.StructType(
    [
        T.StructField("subfield1", T.LongType()),
        T.StructField("subfield2", T.DoubleType()),
        T.StructField("subfield3", T.StringType()),
    ]
)

# The record an emitter writes: one JSON object per landed line.
EVENT_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("model_line", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("nestedColumn", NESTED),
        T.StructField("arrayColumn", T.ArrayType(T.LongType())),
    ]
)

# Landed device events as bronze holds them once the landing metadata is attached.
DEVICE_EVENTS = T.StructType(
    list(EVENT_RECORD.fields)
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

# Columns that identify a record's content; delivery metadata is excluded.
RECORD_COLUMNS = [f.name for f in EVENT_RECORD.fields]
DEVICE_EVENT_COLUMNS = [f.name for f in DEVICE_EVENTS.fields]

CORRUPT_COLUMN = "corrupt_record"

# Bronze as parsed from landed lines: position of the line, the declared fields, and the raw
# text of any line that did not convert cleanly.
BRONZE_FROM_LINES = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(EVENT_RECORD.fields)
    + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

SILVER = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("nestedColumn", NESTED),
        T.StructField("country", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
    ]
)

GOLD = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("exp_id", T.DoubleType()),
        T.StructField("nestedColumn", NESTED),
        T.StructField("country", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
    ]
)

QUALITY_RULES = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("constraint", T.StringType()),
    ]
)
