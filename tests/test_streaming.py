"""Streaming jobs survive stops and restarts and agree with their batch forms."""

import datetime as dt
import os
import tempfile


from tidewater.operators.records import first_arrivals
from tidewater.operators.refine import SILVER_STAGE, refine_silver
from tidewater.schemas import BRONZE_FROM_LINES, DEVICE_EVENTS, EVENT_RECORD, SILVER
from tidewater.sources.json_files import read_json
from tidewater.sources.landing import ingest_lines
from tidewater.streaming import io, refine, stateful
from tidewater.streaming.ingest import ingest_landing_incremental

T = dt.datetime(2020, 6, 1)


LANDED_AT = [1_600_000_000]


def write_file(folder, rel, lines):
    """Land a complete file the way an emitter should: written aside, then moved into place
    atomically, with a modification time later than every earlier file."""
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    staged = os.path.join(os.path.dirname(folder.rstrip("/")), ".staging-" + rel.replace("/", "_"))
    with open(staged, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    LANDED_AT[0] += 60
    os.utime(staged, (LANDED_AT[0], LANDED_AT[0]))
    os.replace(staged, path)


def test_incremental_ingest_takes_each_file_once(spark):
    base = tempfile.mkdtemp(prefix="landing-")
    landing, bronze, ckpt, schema_path = (os.path.join(base, p) for p in ("in", "bronze", "ckpt", "schema"))
    write_file(landing, "p/a.json", ['{"id": 1, "country": "FR"}', "", '{"id": "2"}'])
    write_file(landing, "p/b.json", ['{"id": 3, "nestedColumn": {"subfield1": 1}}', "{broken"])

    def run():
        ingest_landing_incremental(spark, landing, bronze, ckpt, schema_path, schema=EVENT_RECORD, root=landing)
        return spark.read.schema(BRONZE_FROM_LINES).parquet(bronze)

    assert run().count() == 4
    write_file(landing, "p/c.json", ['{"id": 4, "event_ts": "2020-01-01 10:00:00"}'])
    assert run().count() == 5
    out = run()
    assert out.count() == 5
    assert {r["file_path"] for r in out.collect()} == {"/p/a.json", "/p/b.json", "/p/c.json"}
    from tidewater.sources.large_files import read_landing_folder

    lines = read_landing_folder(spark, landing, landing)
    batch = ingest_lines(lines)
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0
    assert lines.select("file_path").distinct().count() == 3


def events(n, copies_every=7):
    rows = []
    for i in range(n):
        row = (i, f"d{i % 5}", "FR" if i % 3 else "MX", "m", "x#1", "activation" if i % 2 else "deactivation",
               T + dt.timedelta(minutes=i), (1, 0.5, "p"), [1], f"/f{i}", T + dt.timedelta(minutes=i, seconds=30))
        rows.append(row)
        if i % copies_every == 0:
            rows.append(row[:9] + (f"/retry/f{i}", T + dt.timedelta(minutes=i + 20)))
    return rows


def drive(spark, rows, run, chunks=4):
    base = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(base, "source")
    df = spark.createDataFrame(rows, DEVICE_EVENTS)
    ordered = sorted(rows, key=lambda r: r[-1])
    size = len(ordered) // chunks + 1
    for k in range(chunks):
        part = ordered[k * size:(k + 1) * size]
        if part:
            spark.createDataFrame(part, DEVICE_EVENTS).coalesce(1).write.mode("append").parquet(source)
        if k in (chunks // 2, chunks - 1):
            run(base, io.table_stream(spark, source, DEVICE_EVENTS, max_files_per_trigger=1))
    return base, df


def test_stream_stage_restart_adds_no_duplicates(spark):
    def run(base, stream):
        refine.stream_stage(stream, SILVER_STAGE, base + "/silver", base + "/ckpt")

    base, df = drive(spark, events(60), run)
    run(base, io.table_stream(spark, base + "/source", DEVICE_EVENTS))
    got = spark.read.schema(SILVER).parquet(base + "/silver")
    want = refine_silver(df)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_dedupe_equals_batch(spark):
    def run(base, stream):
        stateful.stream_dedupe(stream, base + "/out", base + "/ckpt")

    base, df = drive(spark, events(80, copies_every=3), run)
    got = io.read_batches(spark, base + "/out", DEVICE_EVENTS).drop(io.BATCH_COLUMN)
    want = first_arrivals(df)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_latest_state_ignores_older_late_rows(spark):
    rows = events(30)
    late = (99, "d1", "FR", "m", "x#1", "activation", T - dt.timedelta(days=5), (1, 0.5, "p"), [1], "/late", T + dt.timedelta(days=3))
    rows.append(late)

    def run(base, stream):
        stateful.stream_latest_state(stream, base + "/state", base + "/ckpt")

    base, df = drive(spark, rows, run)
    from tidewater.operators.devices import latest_state, state_events

    got = stateful.read_latest_state(spark, base + "/state")
    want = latest_state(state_events(df))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_rows_are_quarantined_not_dropped(spark):
    rows = events(40)
    rows.append((500, "d1", "FR", "m", "x#1", "activation", T - dt.timedelta(days=2), (1, 0.5, "p"), [1], "/late", T + dt.timedelta(days=1)))

    def run(base, stream):
        stateful.stream_late_row_quarantine(stream, base + "/ok", base + "/late", base + "/progress", base + "/ckpt")

    base, df = drive(spark, rows, run)
    ok = io.read_batches(spark, base + "/ok").count()
    late = io.read_batches(spark, base + "/late")
    assert ok + late.count() == df.count()
    assert 500 in [r["id"] for r in late.collect()]


def test_rule_metrics_survive_restart(spark):
    def run(base, stream):
        refine.stream_rule_metrics(stream, base + "/metrics", base + "/ckpt")

    base, df = drive(spark, events(50), run)
    run(base, io.table_stream(spark, base + "/source", DEVICE_EVENTS))
    got = {(r["stage"], r["rule"]): (r["evaluated"], r["passed"]) for r in refine.read_rule_metrics(spark, base + "/metrics").collect()}
    n = df.count()
    silver = df.where("id > 5").count()
    assert got[("silver", "valid_id")] == (n, silver)
    assert got[("gold", "drop_if_mexico")][0] == silver


def test_stream_sessions_match_batch_sessions_on_time_ordered_input(spark):
    from tidewater.functions.normalize import norm_device
    from tidewater.operators.sessions import sessionize

    # Events in event-time order, gaps of exactly and just over 30 minutes, plus a final marker
    # an hour later that moves the watermark past every real session (made up for the test).
    minutes = [0, 10, 40, 70, 101, 130, 200, 230]
    rows = [
        (i, "d1", "FR", "m", "x#1", "activation", T + dt.timedelta(minutes=m), (1, 0.5, "p"), [1], f"/f{i}",
         T + dt.timedelta(minutes=m, seconds=5))
        for i, m in enumerate(minutes)
    ]
    rows.append((99, "marker", None, None, None, None, T + dt.timedelta(hours=10), None, None, "/m", T + dt.timedelta(hours=10)))

    def run(base, stream):
        stateful.stream_device_sessions(stream, base + "/sessions", base + "/ckpt")

    base, df = drive(spark, rows, run)
    got = {tuple(r) for r in spark.read.parquet(base + "/sessions").collect()}
    keyed = df.where("device_id = 'd1'").select(norm_device("device_id").alias("device_id"), "event_ts")
    want = {tuple(r) for r in sessionize(keyed).select("device_id", "start_ts", "end_ts", "events").collect()}
    assert got == want and len(want) == 3


def test_json_folders_are_compressed_and_read_back(spark, tmp_path):
    source, folder = f"{tmp_path}/source", tmp_path / "json"
    spark.range(1000).write.parquet(source)
    io.append_json(io.table_stream(spark, source, spark.range(1).schema), str(folder), f"{tmp_path}/checkpoint", max_records_per_file=100)
    files = list(folder.glob("part-*"))
    assert len(files) >= 10 and all(f.name.endswith(".json.gz") for f in files)
    assert sorted(r["id"] for r in read_json(spark, str(folder), spark.range(1).schema).collect()) == list(range(1000))
