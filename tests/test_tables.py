"""Named tables: comments survive replaces, create-only refuses, seeding happens once."""

import pytest

from tidewater.operators.refine import SILVER_STAGE
from tidewater.plans.pipeline import materialize_stage
from tidewater.plans.workspace import Workspace
from tidewater.sources.tables import (
    TableExistsError,
    create_table,
    create_table_if_absent,
    register_parquet_table,
    table_comment,
)


def test_comment_kept_after_every_replace(spark, sf_tiny):
    ws = Workspace.fresh(spark, "t_comment")
    register_parquet_table(spark, ws.table("iot_events_bronze"), f"{sf_tiny}/device_events.parquet")
    for _ in range(2):
        result = materialize_stage(ws, SILVER_STAGE, ws.read("iot_events_bronze"))
        assert table_comment(spark, result.table) == "data cleaned"
    assert ws.read(SILVER_STAGE.name).count() == spark.read.parquet(f"{sf_tiny}/device_events.parquet").where(
        "try_cast(id as int) > 5"
    ).count()


def test_create_refuses_existing_table(spark):
    ws = Workspace.fresh(spark, "t_create")
    first = spark.createDataFrame([(1, "a")], "id bigint, v string")
    create_table(first, ws.table("t"), ws.table_path("t"))
    with pytest.raises(TableExistsError):
        create_table(spark.createDataFrame([(2, "b")], "id bigint, v string"), ws.table("t"), ws.table_path("t2"))
    assert [tuple(r) for r in ws.read("t").collect()] == [(1, "a")]


def test_seed_only_once(spark):
    ws = Workspace.fresh(spark, "t_seed")
    rows = [("t", "a", "x > 0"), ("t", "a", "x > 0"), ("t", None, None)]
    assert create_table_if_absent(spark.createDataFrame(rows, "tag string, name string, constraint string"), ws.table("r"), ws.table_path("r"))
    other = spark.createDataFrame([("u", "b", "y > 0")], "tag string, name string, constraint string")
    assert not create_table_if_absent(other, ws.table("r"), ws.table_path("r2"))
    assert sorted(map(tuple, ws.read("r").collect()), key=repr) == sorted(rows, key=repr)
