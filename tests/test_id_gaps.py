"""Runs of missing ids against a plain walk over sorted ids."""

import datetime as dt
import random
from collections import Counter

import pytest

from tests.compare import canon, spark_rows
from tidewater.operators.id_gaps import LARGEST_ID, missing_ids
from tidewater.plans import event_jobs

START = dt.datetime(2021, 3, 1)


def plain_gaps(rows):
    earliest = {}
    for i, ts in rows:
        if i is not None and 0 <= i <= LARGEST_ID:
            known = [t for t in (earliest.get(i), ts) if t is not None]
            earliest[i] = min(known) if known else None
    ids = sorted(earliest)
    gaps = [(a + 1, b - 1, b - a - 1, earliest[a], earliest[b]) for a, b in zip(ids, ids[1:]) if b - a > 1]
    return Counter(tuple(map(canon, g)) for g in gaps)


@pytest.mark.parametrize("slice_ids", [1, 7, 2**20])
def test_gaps_within_and_between_slices(spark, slice_ids):
    draw = random.Random(slice_ids)
    ids = [None, -5, 0, LARGEST_ID, LARGEST_ID + 1, *[draw.randrange(40, 400) for _ in range(300)]]
    rows = [(draw.choice(ids), draw.choice([None, START + dt.timedelta(hours=draw.randrange(99))])) for _ in range(600)]
    found = missing_ids(spark.createDataFrame(rows, "id long, arrival_ts timestamp"), slice_ids=slice_ids)
    assert spark_rows(found) == plain_gaps(rows)


@pytest.mark.parametrize("ids", [[], [None], [3, 3], [3, 4], [-1, 3]])
def test_no_gap(spark, ids):
    assert missing_ids(spark.createDataFrame([(i, START) for i in ids], "id long, arrival_ts timestamp")).isEmpty()


def test_gaps_of_landed_events(spark, sf_small):
    events = spark.read.parquet(f"{sf_small}/device_events.parquet").select("id", "arrival_ts")
    assert spark_rows(event_jobs.missing_event_ids(spark, sf_small)) == plain_gaps([tuple(r) for r in events.collect()])
