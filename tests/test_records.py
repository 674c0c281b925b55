"""Record identity: first arrivals, keyed merges and id collisions."""

import datetime as dt
import tempfile


from tidewater.operators import records
from tidewater.schemas import DEVICE_EVENTS

T = dt.datetime(2020, 2, 1)


def ev(i, dev, arrival_min, source, country="FR", sub2=0.5, ts=T):
    return (i, dev, country, "m", "x#1", "activation", ts, (1, sub2, "p"), [1, 2], source, T + dt.timedelta(minutes=arrival_min))


def test_first_arrival_wins_and_variants_stay(spark):
    rows = [
        ev(1, "d", 5, "/b"), ev(1, "d", 5, "/a"), ev(1, "d", 9, "/retry/c"),
        ev(2, "d", 1, "/a", sub2=float("nan")), ev(2, "d", 2, "/b", sub2=float("nan")),
        ev(3, "d", 1, "/a", country="fr"), ev(3, "d", 1, "/a", country="FR"),
        ev(None, None, 1, "/a", country=None), ev(None, None, 3, "/b", country=None),
    ]
    got = records.first_arrivals(spark.createDataFrame(rows, DEVICE_EVENTS)).collect()
    assert len(got) == 5
    by = {(r["id"], r["country"]): (r["source_file"], r["arrival_ts"]) for r in got}
    assert by[(1, "FR")] == ("/a", T + dt.timedelta(minutes=5))
    assert by[(2, "FR")] == ("/a", T + dt.timedelta(minutes=1))
    assert by[(None, None)] == ("/a", T + dt.timedelta(minutes=1))


def test_merge_is_order_free_and_idempotent(spark):
    rows = [ev(1, "d", 1, "/a"), ev(1, "e", 3, "/b"), ev(2, "d", 2, "/a"), ev(1, "f", 3, "/a"), ev(None, "d", 9, "/z"), ev(3, "g", 0, "/a")]
    df = spark.createDataFrame(rows, DEVICE_EVENTS)
    order = ["arrival_ts", "source_file", "event_ts"]

    def run(batches):
        path = tempfile.mkdtemp(prefix="merge-") + "/t"
        stats = [records.merge_latest(spark, path, b, "id", order, buckets=4) for b in batches]
        out = records.read_merged(spark, path).select(*df.columns)
        return sorted(map(str, out.collect())), stats

    whole, stats = run([df])
    assert stats[0]["null_keys"] == 1
    late_first, _ = run([df.where("arrival_ts > '2020-02-01 00:02:00'"), df.where("arrival_ts <= '2020-02-01 00:02:00'")])
    again, _ = run([df, df, df.where("id = 2")])
    assert whole == late_first == again
    kept = {r.split("device_id='")[1][0] for r in whole if "id=1," in r}
    assert kept == {"e"}


def test_id_collisions(spark):
    rows = [ev(1, "d", 1, "/a"), ev(1, "d", 2, "/retry/a"), ev(2, "d", 1, "/a"), ev(2, "e", 5, "/b"), ev(None, "x", 1, "/a"), ev(None, "y", 1, "/a")]
    got = records.id_collisions(spark.createDataFrame(rows, DEVICE_EVENTS)).collect()
    assert [(r["id"], r["rows"], r["records"]) for r in got] == [(2, 2, 2)]


def test_only_repeated_rows_are_compared_whole(spark):
    rows = [ev(i, "d", 1, "/a") for i in range(100)] + [ev(7, "d", 1, "/a"), ev(8, "d", 1, "/b"), ev(None, "d", 1, "/a"), ev(None, "d", 1, "/a")]
    df = spark.createDataFrame(rows, DEVICE_EVENTS)
    assert sorted(str(r["id"]) for r in records.repeated(df, *df.columns).collect()) == ["7", "7", "None", "None"]
    assert sorted(r["id"] for r in records.repeated(df.where("id is not null"), "id").collect()) == [7, 7, 8, 8]


def test_source_file_audit(spark):
    rows = [ev(1, "d", 1, "/a"), ev(1, "d", 1, "/a"), ev(None, "d", 2, "/a"), ev(1, "d", 3, "/x/retry/a")]
    got = {r["source_file"]: r for r in records.source_file_audit(spark.createDataFrame(rows, DEVICE_EVENTS)).collect()}
    a = got["/a"]
    assert (a["rows"], a["repeated_rows"], a["distinct_ids"], a["null_ids"], a["redelivery"]) == (3, 1, 1, 1, False)
    assert got["/x/retry/a"]["redelivery"] is True
