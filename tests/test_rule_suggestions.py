"""Suggested rules against counts in plain Python."""

import random
from collections import Counter

import pytest

from tidewater.operators.rule_suggestions import suggest_rules
from tidewater.plans.refinement_jobs import suggest_quality_rules

SPACE = " \t\n\x0b\f\r"


def plain_rules(rows, kinds, share):
    found = {}
    for i, (name, kind) in enumerate(kinds.items()):
        values = [r[i] for r in rows if r[i] is not None]
        found[f"{name}_filled"] = len(values)
        if kind in ("string", "array") and values:
            found[f"{name}_size"] = max(Counter(map(len, values)).values())
        if kind == "string":
            known = [n for n in Counter(v.strip(SPACE).lower() for v in values).values() if n * 1000 >= len(rows)]
            if 1 <= len(known) <= 100:
                found[f"{name}_known"] = sum(known)
    return {k: n for k, n in found.items() if n / len(rows) >= share}


def check(df, found, share):
    """The counts are right, and each rule, applied as SQL, keeps as many rows as it says."""
    kinds = {f.name: f.dataType.typeName() for f in df.schema.fields}
    rows = df.collect()
    rules = found.collect()
    assert {r["name"]: r["passed"] for r in rules} == plain_rules(rows, kinds, share)
    for r in rules:
        assert df.where(r["constraint"]).count() == r["passed"] == len(rows) - r["failed"], r


@pytest.mark.parametrize("share", [0.01, 0.6, 0.95])
def test_rules_of_odd_values(spark, share):
    draw = random.Random(4)
    texts = [None, "", " ", "it's", "IT'S\t", "a\\b", 'q"', "é\n", "É", "\\'"]
    rows = [(draw.choice(texts), str(i), None, draw.choice([None, [], [1], [None, 2]]), i if i % 20 else None) for i in range(1500)]
    df = spark.createDataFrame(rows, "`odd ``name` string, many string, none string, items array<int>, n long")
    check(df, suggest_rules(df, "t", share), share)


def test_rules_of_landed_events(spark, sf_tiny):
    df = spark.read.parquet(f"{sf_tiny}/device_events.parquet")
    check(df, suggest_quality_rules(spark, sf_tiny), 0.95)
    assert suggest_rules(df.limit(0), "t").isEmpty()
