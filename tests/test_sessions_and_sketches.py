"""Sessions against a brute-force definition; sketches within their stated error."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators import sketches
from tidewater.operators.sessions import sessionize
from tidewater.schemas import DEVICE_EVENTS

T0 = dt.datetime(2020, 3, 1)


def brute_sessions(events, gap_s):
    out = set()
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap_s:
                out.add((k, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.add((k, start, prev, n))
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 400)), min_size=1, max_size=40))
def test_sessions_match_brute_force(spark, raw):
    events = [(k, T0 + dt.timedelta(minutes=m)) for k, m in raw]
    df = spark.createDataFrame(events, "device_id string, event_ts timestamp")
    got = {(r["device_id"], r["start_ts"], r["end_ts"], r["events"]) for r in sessionize(df, gap_seconds=1800).collect()}
    assert got == brute_sessions(events, 1800)


def test_gap_of_exactly_g_stays_in_one_session(spark):
    df = spark.createDataFrame([("a", T0), ("a", T0 + dt.timedelta(minutes=30)), ("a", T0 + dt.timedelta(minutes=61))], "device_id string, event_ts timestamp")
    got = sorted((r["start_ts"], r["events"]) for r in sessionize(df, gap_seconds=1800).collect())
    assert got == [(T0, 2), (T0 + dt.timedelta(minutes=61), 1)]


def skewed_events(spark, n=20000):
    rng = random.Random(3)
    rows = []
    for i in range(n):
        dev = "0x1ff3a5c0d7e11" if rng.random() < 0.3 else f"0x{rng.randrange(1 << 20, 1 << 22):013x}"
        if rng.random() < 0.05:
            dev = "0x1000000000042"
        rows.append((i, dev, rng.choice(["FR", "cn ", None]), "m", "x#1", rng.choice(["activation", " Device error"]),
                     T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 30)), (1, rng.random(), "p"), [1], "/f", T0))
    return spark.createDataFrame(rows, DEVICE_EVENTS)


def test_heavy_hitters_bounds(spark):
    df = skewed_events(spark)
    exact = {r[0]: r[1] for r in df.groupBy("device_id").count().collect()}
    total = sum(exact.values())
    got = {r["device_id"]: r["events_estimate"] for r in sketches.heavy_hitters(df.repartition(7), 0.01).collect()}
    for dev, n in exact.items():
        if n >= 0.01 * total:
            assert dev in got
        if n < 0.005 * total:
            assert dev not in got
    for dev, est in got.items():
        assert abs(est - exact[dev]) <= 0.001 * total
    assert "0x1ff3a5c0d7e11" in got


def test_approx_distinct_and_quantiles(spark):
    df = skewed_events(spark)
    from tidewater.functions.normalize import norm_country, norm_device
    from tidewater.functions.timeutil import utc_date

    got = sketches.approx_distinct_devices(df).alias("g")
    exact = (
        df.where(F.col("event_ts").isNotNull())
        .groupBy(utc_date("event_ts").alias("event_date"), norm_country("country").alias("country"))
        .agg(F.count_distinct(norm_device("device_id")).alias("n"))
        .alias("e")
    )
    cond = (F.col("g.event_date") == F.col("e.event_date")) & F.col("g.country").eqNullSafe(F.col("e.country"))
    pairs = [(r["devices"], r["n"]) for r in got.join(exact, cond, "full").collect()]
    assert pairs and all(a is not None and n is not None for a, n in pairs)
    errors = [abs(a - n) / max(n, 1) for a, n in pairs]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15
    q = {r["event_type"]: r for r in sketches.approx_quantiles(df).collect()}
    values = sorted(r[0] for r in df.where(F.trim(F.lower("event_type")) == "activation").select("nestedColumn.subfield2").collect())
    n = len(values)
    assert q["activation"]["n"] == n
    for frac, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        rank = values.index(q["activation"][col])
        assert abs(rank - frac * n) <= 0.01 * n + 1


def test_sample_is_repeatable_across_partitionings(spark):
    df = skewed_events(spark)
    a = sketches.stratified_sample(df.repartition(3), 0.1, seed=5)
    b = sketches.stratified_sample(df.repartition(11), 0.1, seed=5)
    ra = sorted(r["id"] for r in a.collect())
    assert ra == sorted(r["id"] for r in b.collect())
    n = df.count()
    assert abs(len(ra) - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5 + 1
    other = sorted(r["id"] for r in sketches.stratified_sample(df, 0.1, seed=6).collect())
    assert other != ra


def test_sample_groups_only_rows_that_may_be_drawn(spark, capsys):
    df = skewed_events(spark)
    sketches.stratified_sample(df, 0.1, seed=5).explain()
    plan = capsys.readouterr().out
    whole = [line for line in plan.splitlines() if "Aggregate(keys=[" in line and "country#" in line.split("functions=")[0]]
    assert whole and plan.index(whole[-1]) < plan.index("LeftSemi")
