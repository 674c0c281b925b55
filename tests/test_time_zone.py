"""Reports give the same instants and dates whatever the session time zone is."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tidewater.plans import event_jobs


def instants(df):
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return sorted(map(repr, df.select(*cols).collect()))


def test_merge_warns_of_events_without_id(spark, sf_tiny, caplog):
    event_jobs.upsert_events_by_id(spark, sf_tiny)
    missing = spark.read.parquet(f"{sf_tiny}/device_events.parquet").where("id IS NULL").count()
    assert missing and f"{missing} events without id" in caplog.text
