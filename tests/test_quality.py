"""Quality rules: inline and stored presets on boundary rows, spellings, reports and rule rows."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators import layers
from tidewater.operators.quality import (
    apply_rules,
    apply_rules_compound,
    apply_rules_mapped,
    check_rule,
    load_rules,
    resolve_rules,
    rule_report,
    rules_for_tag,
)
from tidewater.operators.refine import GOLD_RULES_INLINE, SILVER_RULES_INLINE, refine_gold, refine_silver
from tidewater.schemas import DEVICE_EVENTS, QUALITY_RULES

TS = dt.datetime(2020, 5, 1, 12, 0)

# (id, country, last layer with inline rules, last layer with stored rules)
BOUNDARY = [
    (None, "FR", "bronze", "bronze"),
    (0, "FR", "bronze", "bronze"),
    (5, "FR", "bronze", "gold"),
    (6, "FR", "gold", "gold"),
    (7, "MX", "silver", "gold"),
    (8, None, "silver", "silver"),
    (9, "mx", "gold", "gold"),
    (709, "FR", "gold", "gold"),
    (710, "FR", "gold", "gold"),
    (3_000_000_000, "FR", "bronze", "bronze"),
]
STORED_SILVER = {"valid_id": "id IS NOT NULL AND id > 0"}
STORED_GOLD = {"valid_country": "country IS NOT NULL"}


def events(spark, rows):
    data = [
        (i, "0x1000000000001", c, "Acme", "delta#1", "activation", TS, (1, 0.5, "prefix_1"), [1, 2, 3], "/f.json", TS)
        for i, c in rows
    ]
    return spark.createDataFrame(data, DEVICE_EVENTS)


def reached(df_bronze, silver_rules, gold_rules):
    silver = refine_silver(df_bronze, silver_rules)
    gold = refine_gold(silver, gold_rules)
    ids_s = {r["id"] for r in silver.collect()}
    ids_g = {r["id"] for r in gold.collect()}
    return ids_s, ids_g


@pytest.mark.parametrize("preset", ["inline", "stored"])
def test_boundary_rows_reach_expected_layer(spark, preset):
    bronze = events(spark, [(i, c) for i, c, _, _ in BOUNDARY])
    rules = (SILVER_RULES_INLINE, GOLD_RULES_INLINE) if preset == "inline" else (STORED_SILVER, STORED_GOLD)
    ids_s, ids_g = reached(bronze, *rules)
    for i, c, inline, stored in BOUNDARY:
        want = inline if preset == "inline" else stored
        got = "gold" if i in ids_g else "silver" if i in ids_s else "bronze"
        assert got == want, (i, c, preset)


def test_gold_keeps_infinity(spark):
    gold = refine_gold(refine_silver(events(spark, [(709, "FR"), (710, "FR")])))
    values = {r["id"]: r["exp_id"] for r in gold.collect()}
    assert values[709] < float("inf") and values[710] == float("inf")


def test_out_of_range_id_becomes_null_not_an_error(spark):
    silver = refine_silver(events(spark, [(3_000_000_000, "FR")]), {})
    assert silver.collect()[0]["id"] is None


def test_strict_cast_raises(spark):
    from tidewater.operators.refine import project_silver

    with pytest.raises(Exception):
        project_silver(events(spark, [(3_000_000_000, "FR")]), strict=True).collect()


def test_empty_input_and_empty_rule_set(spark):
    empty = events(spark, [])
    assert refine_gold(refine_silver(empty)).count() == 0
    one = events(spark, [(1, None)])
    assert apply_rules(one, {}).count() == 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-10, 20)), st.sampled_from([None, "MX", "mx", "FR", " MX "])), max_size=12))
def test_three_spellings_agree(spark, rows):
    df = events(spark, rows)
    rules = {**SILVER_RULES_INLINE, **GOLD_RULES_INLINE}
    a = sorted(map(tuple, apply_rules(df, rules).select("id", "country").collect()), key=repr)
    b = sorted(map(tuple, apply_rules_compound(df, rules).select("id", "country").collect()), key=repr)
    c = sorted(map(tuple, apply_rules_mapped(df, rules).select("id", "country").collect()), key=repr)
    assert a == b == c
    kept = len(a)
    dropped = df.where(~F.coalesce(F.expr("id IS NOT NULL AND id > 5 AND country IS NOT NULL AND country != 'MX'"), F.lit(False))).count()
    assert kept + dropped == len(rows)


def test_rule_report_counts_null_as_failed(spark):
    df = events(spark, [(None, "FR"), (6, None), (7, "MX"), (8, "FR")])
    rows = {r["rule"]: r for r in rule_report(df, GOLD_RULES_INLINE, "gold").collect()}
    assert rows["valid_country"]["passed"] == 3 and rows["valid_country"]["failed"] == 1
    assert rows["drop_if_mexico"]["passed"] == 2 and rows["drop_if_mexico"]["failed"] == 2
    for r in rows.values():
        assert r["passed"] + r["failed"] == r["evaluated"] == 4


def test_quarantine_plus_gold_is_bronze(spark):
    bronze = events(spark, [(i, c) for i, c, _, _ in BOUNDARY] * 2)
    q = layers.quarantine(bronze, SILVER_RULES_INLINE, GOLD_RULES_INLINE)
    gold = refine_gold(refine_silver(bronze))
    assert q.count() + gold.count() == bronze.count()
    by_id = {(r["id"], r["country"]): (r["dropped_at"], r["failed_rules"]) for r in q.collect()}
    assert by_id[(8, None)] == ("gold", ["drop_if_mexico", "valid_country"])
    assert by_id[(7, "MX")] == ("gold", ["drop_if_mexico"])
    assert by_id[(0, "FR")] == ("silver", ["valid_id"])


# Rule rows made up for the test: a quoted tag, a repeated name, invalid SQL, a missing column.
RULES = [
    ("t1", "a", "id > 0"),
    ("t1", "a", "id < 100"),
    ("t1", "b", "id >"),
    ("t1", "c", "firmware IS NOT NULL"),
    ("t1", None, "id <> 50"),
    ("t1", "d", None),
    ("o'brien", "q", "id > 0"),
    ("T1", "e", "id > 1000"),
    ("t1 ", "f", "id > 1000"),
]


def test_rules_for_tag_compares_tag_as_value(spark):
    table = spark.createDataFrame(RULES, QUALITY_RULES)
    rows = rules_for_tag(table, "t1").collect()
    assert len(rows) == 6
    dup = {(r["name"], r["constraint"]): r["duplicate_name"] for r in rows}
    assert dup[("a", "id > 0")] and dup[("a", "id < 100")] and not dup[(None, "id <> 50")]
    assert [r["name"] for r in rules_for_tag(table, "o'brien").collect()] == ["q"]
    assert rules_for_tag(table, "unknown").count() == 0


def test_stored_rules_resolution_skips_unusable_rows(spark):
    table = spark.createDataFrame(RULES, QUALITY_RULES)
    target = events(spark, [(1, "FR"), (50, "FR"), (60, "FR")]).select("id", "country")
    applicable, checks = resolve_rules(target, load_rules(table, ["t1"])["t1"], "t1")
    assert [(r.name, r.constraint) for r in applicable] == [("a", "id > 0"), ("a", "id < 100"), (None, "id <> 50")]
    reasons = {c.name: c.reason for c in checks if not c.applicable}
    assert set(reasons) == {"b", "c", "d"}
    kept = [r["id"] for r in apply_rules(target, applicable).collect()]
    assert sorted(kept) == [1, 60]


def test_check_rule_rejects_non_boolean(spark):
    df = events(spark, [(1, "FR")])
    assert check_rule(df, "id + 1") is not None
    assert check_rule(df, "id > 0") is None


@pytest.mark.parametrize(("constraint", "fits"), [("id > 1 AS x", False), ("id > 1 -- not the first", True), ("id > 1 /* all */", True), ("id > 1) OR (true", False), ("max(id) > 1", False)])
def test_rules_that_can_stand_among_others(spark, constraint, fits):
    df = spark.range(4)
    assert (check_rule(df, constraint) is None) == fits
    applicable, _ = resolve_rules(df, [("first", constraint), ("second", "id < 3")])
    assert apply_rules(df, applicable).count() == apply_rules_compound(df, applicable).count() == (1 if fits else 3)
