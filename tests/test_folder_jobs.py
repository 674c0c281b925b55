"""Folders of real files loaded into named tables, on small made-up files."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.rules_table import ConflictingEditsError, save_rule_edits
from tidewater.plans.refinement_jobs import seed_quality_rules
from tidewater.sources.landing import plain_path

RULES = "tag string, name string, constraint string"


@pytest.fixture
def table(spark, tmp_path):
    """A table name of its own for one test."""
    name = f"named_{abs(hash(str(tmp_path))):x}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/db'")
    yield f"{name}.kept"
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_seeding_again_keeps_the_first_rules(spark, tmp_path, table):
    for name in ("first", "second"):
        spark.createDataFrame([("t", name, "id > 0")], RULES).write.parquet(f"{tmp_path}/{name}/quality_rules.parquet")
        seeded = seed_quality_rules(spark, f"{tmp_path}/{name}", table)
        assert [r["name"] for r in seeded.collect()] == ["first"]


def test_rule_edits_are_saved_unless_they_conflict(spark, table):
    spark.createDataFrame([("t", "a", "id > 0"), ("t", "b", "id > 1")], RULES).write.saveAsTable(table)
    edits = lambda rows: spark.createDataFrame(rows, RULES + ", op string")
    with pytest.raises(ConflictingEditsError):
        save_rule_edits(spark, table, edits([("t", "a", "x", "upsert"), ("t", "a", None, "delete")]))
    assert spark.table(table).count() == 2
    for _ in range(2):
        save_rule_edits(spark, table, edits([("t", "a", "id > 9", "upsert"), ("t", "b", None, "delete")]))
        assert [tuple(r) for r in spark.table(table).collect()] == [("t", "a", "id > 9")]


def test_paths_read_as_written(spark):
    paths = spark.createDataFrame([("file:///in/a%20b/c+d%25.json",)], "path string")
    found = paths.select(plain_path(F.col("path"), "file:/in"), plain_path(F.col("path"), "/in/a b/"), plain_path(F.col("path"), "/i")).first()
    assert tuple(found) == ("/a b/c+d%.json", "/c+d%.json", "file:///in/a b/c+d%.json")
