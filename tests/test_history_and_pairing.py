"""Device histories, retention and content pairing against plain Python, with one device holding a third of all rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from tests.compare import canon, spark_rows
from tidewater.operators import device_history, records
from tidewater.operators.pairing import pair_by_content
from tidewater.plans import event_jobs, reconcile_jobs
from tidewater.plans.workspace import input_table

START = dt.datetime(2020, 1, 30, 20)
SCHEMA = "id long, device_id string, model_line string, event_type string, event_ts timestamp, source_file string, arrival_ts timestamp"


@pytest.fixture(scope="module")
def rows():
    """Made-up events of few devices, one of them with a third of all rows, on few distinct times."""
    rng, kinds = random.Random(5), ["activation", " Deactivation", "deactivation", "device error", "plan change", None]
    found = []
    for i in range(1500):
        device = "0xHOT " if i % 3 == 0 else rng.choice(["0xa", "0xb", "0xc", None])
        ts = None if rng.random() < 0.02 else START + dt.timedelta(hours=rng.randrange(24 * 70) if i % 2 else rng.randrange(40))
        found.append((rng.choice([None, i, i]), device, rng.choice([None, "A#1", "B#2"]), rng.choice(kinds), ts, "f", START))
    return found


def clean(text):
    return text and text.strip().lower()


def test_activation_periods(spark, rows):
    best = {}
    for i, device, _, kind, ts, *_ in rows:
        if device and ts and clean(kind) in ("activation", "deactivation"):
            best[clean(device), ts] = max(best.get((clean(device), ts), (-1, False)), (-1 if i is None else i, clean(kind) == "deactivation"))
    wanted = []
    for device in {d for d, _ in best}:
        periods = []
        for ts in sorted(t for d, t in best if d == device):
            state = "inactive" if best[device, ts][1] else "active"
            if not periods or periods[-1][1] != state:
                periods.append((ts, state))
        ends = [p[0] for p in periods[1:]] + [None]
        wanted += [(device, start, end, state) for (start, state), end in zip(periods, ends, strict=True)]
    found = device_history.activation_periods(spark.createDataFrame(rows, SCHEMA))
    assert spark_rows(found) == Counter(tuple(canon(x) for x in r) for r in wanted)


def test_last_period_is_the_latest_state(spark, sf_tiny):
    last = device_history.activation_periods(input_table(spark, sf_tiny, "device_events")).where("valid_to is null")
    assert spark_rows(last.select("device_id", "state")) == spark_rows(event_jobs.device_latest_state(spark, sf_tiny).select("device_id", "state"))


def test_use_while_inactive(spark, rows):
    uses = [(i, d, m, random.Random(i or 0).choice(["Internet activity ", "telecoms activity", k]), *rest) for i, d, m, k, *rest in rows]
    events = spark.createDataFrame(uses + rows[::3] + uses[:50], SCHEMA)
    periods = [r for r in device_history.activation_periods(events).collect() if r["state"] == "inactive"]
    wanted = Counter()
    for period in periods:
        inside = [
            (clean(r[3]), r[4]) for r in set(uses + rows[::3])
            if r[4] and clean(r[1]) == period["device_id"] and clean(r[3]) in ("internet activity", "telecoms activity")
            and period["valid_from"] < r[4] and (period["valid_to"] is None or r[4] < period["valid_to"])
        ]
        if inside:
            kinds, times = [k for k, _ in inside], [t for _, t in inside]
            row = (*period[:3], kinds.count("telecoms activity"), kinds.count("internet activity"), min(times), max(times))
            wanted[tuple(map(canon, row))] += 1
    deduped = records.first_arrivals(events, ["id", "device_id", "model_line", "event_type", "event_ts"])
    assert len(wanted) > 20 and spark_rows(device_history.use_while_inactive(events, deduped)) == wanted


@pytest.mark.parametrize("days", [0.5, 7, 400])
def test_deactivations_after_events(spark, rows, days):
    good = [(clean(d), m, clean(k), ts) for i, d, m, k, ts, *_ in {r[:5] for r in rows} if d and k and ts]
    off = defaultdict(list)
    for device, _, kind, ts in good:
        if kind == "deactivation":
            off[device].append(ts)
    counts = defaultdict(lambda: [0, 0])
    for device, model, kind, ts in good:
        if model and kind != "deactivation":
            count = counts[model, kind == "device error"]
            count[0] += 1
            count[1] += any(dt.timedelta(0) < t - ts <= dt.timedelta(days=days) for t in off[device])
    events = spark.createDataFrame(rows, SCHEMA)
    deduped = records.first_arrivals(events, ["id", "device_id", "model_line", "event_type", "event_ts"])
    found = device_history.deactivations_after(deduped, int(days * 86_400))
    assert {(r["model_line"], r["after_error"]): [r["events"], r["followed"]] for r in found.collect()} == counts


def test_retention(spark, rows):
    months = defaultdict(set)
    for _, device, _, _, ts, *_ in rows:
        if device and ts:
            months[clean(device)].add(ts.year * 12 + ts.month - 1)
    wanted = Counter((min(m), x - min(m)) for m in months.values() for x in m)
    found = device_history.retention(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["cohort_month"].year * 12 + r["cohort_month"].month - 1, r["months_since"]): r["active_devices"] for r in found} == wanted
    assert all(r["cohort_month"].day == 1 and r["retention"] == r["active_devices"] / r["cohort_devices"] for r in found)
    assert sum(r["cohort_devices"] for r in found if r["months_since"] == 0) == len(months)


def agree(a, e):
    if a is None or e is None:
        return a is e
    if math.isnan(a) or math.isnan(e):
        return math.isnan(a) and math.isnan(e)
    return a == e or math.isfinite(a) and math.isfinite(e) and abs(a - e) <= 1e-8 + 1e-5 * abs(e)


def plain_pairs(expected, actual):
    key = lambda r: (r[0], "nan" if isinstance(r[1], float) and math.isnan(r[1]) else r[1], *r[2:])
    sides = [list({key(r): r for r in side}.values()) for side in (expected, actual)]
    e, a = ([r for r in one if r[0] is None or r[0] not in {x[0] for x in other}] for one, other in (sides, sides[::-1]))
    near = [[j for j, y in enumerate(a) if x[2:] == y[2:] and agree(y[1], x[1])] for x in e]
    back = [[i for i, js in enumerate(near) if j in js] for j in range(len(a))]
    found = Counter()
    for i, x in enumerate(e):
        if len(near[i]) == 1 and len(back[near[i][0]]) == 1:
            y = a[near[i][0]]
            found[tuple(map(canon, ("paired", x[3], x[0], y[0], x[1], y[1], x[2], y[2])))] += 1
        else:
            found[tuple(map(canon, ("ambiguous" if near[i] else "unpaired", x[3], x[0], None, x[1], None, x[2], None)))] += 1
    for j, y in enumerate(a):
        if not (len(back[j]) == 1 and len(near[back[j][0]]) == 1):
            found[tuple(map(canon, ("ambiguous" if back[j] else "unpaired", y[3], None, y[0], None, y[1], None, y[2])))] += 1
    return found


def test_pairs_by_content(spark):
    rng = random.Random(3)
    amounts = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 5e-9, 1e-8, -9e-9, 100.0, 100.0009, 100.0011, 100.002, -100.0, -100.0005, 1e300, 1e300 * (1 + 9e-6)]

    def side(tag):
        ids = [None, *[f"{tag}{i}" for i in range(300)], *[f"both{i}" for i in range(5)]]
        times = [START] * 3 + [START + dt.timedelta(minutes=i) for i in range(30)]
        return [(rng.choice(ids), rng.choice(amounts), rng.randrange(2), rng.choice(times)) for _ in range(400)]

    expected, actual = side("e"), side("a")
    schema = "id string, amount double, units long, booked_ts timestamp"
    found = pair_by_content(spark.createDataFrame(expected, schema), spark.createDataFrame(actual, schema))
    assert spark_rows(found) == plain_pairs(expected, actual)
    assert {r[0] for r in spark_rows(found)} == {"paired", "unpaired", "ambiguous"}


def test_pairs_of_booking_tables(spark, sf_tiny):
    sides = [[(r["id"], r["amount"], r["units"], r["booked_ts"]) for r in input_table(spark, sf_tiny, f"amounts_{s}").collect()] for s in ("expected", "actual")]
    assert spark_rows(reconcile_jobs.pair_unmatched_bookings(spark, sf_tiny)) == plain_pairs(*sides)
