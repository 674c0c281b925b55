"""Landed JSON lines and multi-line JSON documents."""

import datetime as dt
import json

from tidewater.sources import landing

TS = dt.datetime(2020, 1, 1)


def lines(spark, texts, path="/l/a.json"):
    return spark.createDataFrame([(path, i, t, TS) for i, t in enumerate(texts)], "file_path string, line_no bigint, line string, modified_ts timestamp")


def test_parse_records_keeps_partial_values_and_corrupt_text(spark):
    texts = [
        '{"id": 5, "event_ts": "2020-01-02 16:10:00", "country": "FR"}',
        '{"id": "8", "event_ts": "2020-01-02T16:10:00.123456Z"}',
        '{"id": 10, "arrayColumn":[1,2',
        "[1, 2]",
        "",
        "   ",
        '{"id": 12, "nestedColumn": null, "note": "\\u00e9x", "firmware": "1.0"}',
        '{"id": 13, "event_ts": "2020-01-02T18:10:00+02:00"}',
    ]
    rows = landing.ingest_lines(lines(spark, texts)).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [0, 1, 2, 3, 6, 7]
    r0, r1, r2, r3, r6, r7 = rows
    assert r0["id"] == 5 and r0["event_ts"] == dt.datetime(2020, 1, 2, 16, 10) and r0["corrupt_record"] is None
    assert r1["id"] is None and r1["event_ts"] == dt.datetime(2020, 1, 2, 16, 10, 0, 123456)
    assert r1["corrupt_record"] == texts[1]
    assert r2["id"] is None and r2["corrupt_record"] == texts[2]
    assert r3["corrupt_record"] == "[1, 2]"
    assert r6["id"] == 12 and r6["nestedColumn"] is None and r6["corrupt_record"] is None
    assert r7["event_ts"] == dt.datetime(2020, 1, 2, 16, 10)
    bad = landing.malformed_lines(lines(spark, texts)).collect()
    assert sorted(r["line_no"] for r in bad) == [2, 3]


def test_relisted_lines_count_once_and_inventory_bytes(spark):
    df = lines(spark, ["{}", "é", ""]).unionByName(lines(spark, ["{}"]))
    inv = landing.inventory(df).collect()[0]
    assert (inv["lines"], inv["records"], inv["bytes"]) == (3, 2, 3 + 3 + 1)


def test_field_paths_and_types(spark):
    texts = ['{"a": 1, "b": {"c": 1.5}}', '{"a": "x", "b": null, "d": [1]}', "not json"]
    rows = {r["field_path"]: r for r in landing.field_path_report(lines(spark, texts)).collect()}
    assert rows["a"]["types"] == ["integer", "string"] and rows["a"]["lines"] == 2
    assert rows["b"]["types"] == ["null", "object"]
    assert rows["b.c"]["types"] == ["number"] and rows["d"]["types"] == ["array"]


def quiz(**topics):
    """A quiz document; a topic is a list of (options, answer), numbered q1, q2, ..."""
    asked = lambda options, answer: {"question": "Pick one", "options": options} | ({} if answer is None else {"answer": answer})
    return {"quiz": {t: {f"q{i}": asked(*q) for i, q in enumerate(qs, 1)} for t, qs in topics.items()}}
