"""Physical plans: row-wise stages stay shuffle-free and JVM-only; rule filters reach the scan."""

import os
import re

from tidewater.operators.refine import refine_gold, refine_silver
from tidewater.operators.quality import apply_rules
from tidewater.sources.generator import device_event_spec
from tidewater.sources.landing import parse_records


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas")


def test_silver_and_gold_need_no_shuffle_and_no_python(spark, sf_small):
    events = spark.read.parquet(os.path.join(sf_small, "device_events.parquet"))
    p = plan(refine_gold(refine_silver(events)))
    assert "Exchange" not in p and not PYTHON.search(p)
    assert "ReadSchema: struct<id:bigint,country:string,event_ts:timestamp,nestedColumn" in p


def test_rules_are_pushed_into_the_scan(spark, sf_small):
    events = spark.read.parquet(os.path.join(sf_small, "device_events.parquet"))
    p = plan(apply_rules(events, {"valid_id": "id IS NOT NULL AND id > 5", "drop_if_mexico": "country != 'MX'"}))
    assert "GreaterThan(id,5)" in p and "Not(EqualTo(country,MX))" in p


def test_generation_is_a_single_projection(spark):
    p = plan(device_event_spec(rows=1000, partitions=4).build(spark))
    assert "Exchange" not in p and not PYTHON.search(p)


def test_landing_parse_is_jvm_only(spark, sf_small):
    lines = spark.read.parquet(os.path.join(sf_small, "landing_lines.parquet"))
    p = plan(parse_records(lines))
    assert "Exchange" not in p and not PYTHON.search(p)
