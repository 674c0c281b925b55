"""Reconciliation: exact multiset differences, tolerant matching by key, schema checks."""

import math

import pytest
from pyspark.sql import functions as F

from tidewater.operators.compare import (
    SchemaMismatchError,
    daily_totals,
    diff_exact,
    reconcile_by_key,
    schema_differences,
    status_summary,
)


def test_equal_tables_have_no_differences(spark):
    a = spark.createDataFrame([("north", 12), ("south", 7), ("south", 7)], "id string, amount bigint")
    assert diff_exact(a, a).count() == 0


def test_duplicates_nulls_nan_and_negative_zero(spark):
    schema = "id string, amount double"
    e = spark.createDataFrame([("1", 1.0), ("1", 1.0), (None, float("nan")), ("z", -0.0), ("i", float("inf"))], schema)
    a = spark.createDataFrame([("1", 1.0), (None, float("nan")), ("z", 0.0), ("i", float("inf")), ("x", 2.0)], schema)
    rows = {(r["id"], r["expected_count"], r["actual_count"]) for r in diff_exact(e, a).collect()}
    assert rows == {("1", 2, 1), ("x", 0, 1)}


def test_tolerance_is_pyspark_formula(spark):
    schema = "id string, amount double"
    e = spark.createDataFrame([("near", 40.0), ("same", -6.5)], schema)
    a = spark.createDataFrame([("near", 42.0), ("same", -6.5)], schema)
    loose = reconcile_by_key(e, a, "id", "amount", rtol=0.1).where(F.col("status") != "equal")
    assert loose.count() == 0
    strict = reconcile_by_key(e, a, "id", "amount").where(F.col("status") != "equal").collect()
    assert [(r["id"], r["status"]) for r in strict] == [("near", "changed")]


def test_statuses(spark):
    schema = "id string, amount double, units bigint"
    e = spark.createDataFrame(
        [("k", 1.0, 1), ("m", 2.0, 1), ("d", 1.0, 1), ("d", 2.0, 1), (None, 5.0, 1), ("n", float("nan"), 1), ("u", 1.0, 1)],
        schema,
    )
    a = spark.createDataFrame(
        [("k", 1.0, 1), ("x", 2.0, 1), ("d", 1.0, 1), (None, 5.0, 1), ("n", float("nan"), 1), ("u", 1.0, 2)], schema
    )
    got = {r["id"]: r["status"] for r in reconcile_by_key(e, a, "id", "amount", exact=("units",)).collect()}
    assert got == {"k": "equal", "m": "missing", "x": "extra", "d": "duplicate_key", None: "equal", "n": "equal", "u": "changed"}
    summary = {r["status"]: r["ids"] for r in status_summary(reconcile_by_key(e, a, "id", "amount", exact=("units",))).collect()}
    assert summary == {"equal": 3, "changed": 1, "missing": 1, "extra": 1, "duplicate_key": 1}


def test_schema_precheck(spark):
    a = spark.createDataFrame([], "names array<double>")
    assert schema_differences(a.schema, a.schema) == []
    b = spark.createDataFrame([], "id string, s struct<x:int,y:string>")
    c = spark.createDataFrame([], "id string, s struct<x:bigint,y:string>")
    diffs = schema_differences(b.schema, c.schema)
    assert ("s.x", "int", "bigint", 1, 1) in diffs
    with pytest.raises(SchemaMismatchError):
        diff_exact(b, c)


def test_map_columns_are_compared(spark):
    schema = "id string, m map<string,int>"
    e = spark.createDataFrame([("1", {"a": 1})], schema)
    a = spark.createDataFrame([("1", {"a": 1})], schema)
    assert reconcile_by_key(e.select("id", F.lit(1.0).alias("v"), "m"), a.select("id", F.lit(1.0).alias("v"), "m"),
                            "id", "v").count() == 1


def test_daily_totals_skip_non_finite(spark):
    import datetime as dt

    schema = "id string, amount double, units bigint, booked_ts timestamp"
    t = dt.datetime(2020, 1, 1, 23, 0)
    e = spark.createDataFrame([("1", 1.5, 2, t), ("2", float("nan"), 3, t), ("3", None, 1, t)], schema)
    a = spark.createDataFrame([("1", float("inf"), 2, t)], schema)
    row = daily_totals(e, a).collect()[0]
    assert (row["expected_rows"], row["actual_rows"], row["expected_units"], row["actual_units"]) == (3, 1, 6, 2)
    assert row["expected_amount"] == 1.5 and row["actual_amount"] == 0.0
    assert not math.isnan(row["actual_amount"])


def test_table_compared_with_itself_has_no_differences(spark, sf_small):
    import os

    events = spark.read.parquet(os.path.join(sf_small, "device_events.parquet"))
    assert diff_exact(events, events).count() == 0
    shuffled = events.repartition(5).sortWithinPartitions("arrival_ts")
    assert diff_exact(events, shuffled).count() == 0
