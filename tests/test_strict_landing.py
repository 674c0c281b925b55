"""Landed lines that are almost JSON, values of the wrong JSON type, and deep records."""

import datetime

import pytest

from tidewater.sources import landing

# Made up for the test.
BROKEN = ['{"id":1} x}', '{"id":1}{"id":2}', '{"id":1}}', "{'id':1}", '{"id":1', '[{"id":1}]', '"{"', "7", '{"id":1},{"id":2}']
WHOLE = ['{"id":1}', ' {"id": 2, "country": "DE"} ', "{}"]


def lines(spark, texts):
    rows = [("/landing/a file.json", i, x, datetime.datetime(2020, 1, 1)) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string, modified_ts timestamp")


def test_only_whole_objects_are_records(spark):
    bad = {r["line"] for r in landing.malformed_lines(lines(spark, BROKEN + WHOLE)).collect()}
    assert bad == set(BROKEN)


@pytest.mark.parametrize(
    ("text", "field"),
    [
        ('{"id":1,"country":5}', "country"),
        ('{"id":1,"event_ts":1577840400}', "event_ts"),
        ('{"id":"1","country":"DE"}', "id"),
        ('{"id":1,"country":{"code":"DE"}}', "country"),
    ],
)
def test_values_of_the_wrong_type_are_null_and_keep_the_line(spark, text, field):
    (row,) = landing.ingest_lines(lines(spark, [text])).collect()
    assert row[field] is None and row["corrupt_record"] == text


def test_nested_text_must_be_text(spark):
    text = '{"id":1,"nestedColumn":{"subfield1":3,"subfield2":0.5,"subfield3":9}}'
    (row,) = landing.ingest_lines(lines(spark, [text])).collect()
    assert row["nestedColumn"]["subfield1"] == 3 and row["nestedColumn"]["subfield3"] is None
    assert row["corrupt_record"] == text


def test_right_types_are_kept(spark):
    text = '{"id":1,"country":null,"event_ts":"2020-05-01T10:00:00Z","nestedColumn":null}'
    (row,) = landing.ingest_lines(lines(spark, [text])).collect()
    assert row["id"] == 1 and row["event_ts"] == datetime.datetime(2020, 5, 1, 10) and row["corrupt_record"] is None


def test_every_level_of_a_deep_record_has_a_path(spark):
    text = "".join('{"k":' for _ in range(40)) + "1" + "}" * 40
    found = landing.field_path_report(lines(spark, [text])).collect()
    assert {r["field_path"] for r in found} == {".".join("k" * n) for n in range(1, 41)}


@pytest.mark.parametrize(("text", "field"), [
    ('{"id":1,"event_ts":"T10:15"}', "event_ts"),
    ('{"id":1,"event_ts":"10:15"}', "event_ts"),
    ('{"id":"NaN"}', "id"),
])
def test_nothing_is_invented(spark, text, field):
    (row,) = landing.ingest_lines(lines(spark, [text])).collect()
    assert row[field] is None and row["corrupt_record"] == text


def test_no_number_is_no_number(spark):
    texts = ['{"id":1,"nestedColumn":{"subfield2":"NaN"}}', '{"id":1,"nestedColumn":{"subfield2":NaN}}', '{"id":Infinity}']
    rows = landing.ingest_lines(lines(spark, texts)).orderBy("line_no").collect()
    assert [r["corrupt_record"] for r in rows] == texts
    assert rows[0]["nestedColumn"]["subfield2"] is None and rows[1]["id"] is None
    assert {r["line"] for r in landing.malformed_lines(lines(spark, texts)).collect()} == set(texts[1:])
