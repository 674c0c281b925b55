"""Changes to stored rows: repaired lines, new fields, erased devices and merged files."""

import datetime as dt
import os
from collections import Counter

import pytest

from tests.compare import spark_rows
from tidewater.operators import bronze_upkeep, erasure
from tidewater.operators.refine import refine_gold, refine_silver
from tidewater.plans.workspace import input_table
from tidewater.schemas import EVENT_RECORD
from tidewater.sources import landing, replace
from tidewater.sources.bronze import BronzeFolder

FIELDS = {"firmware": "string", "nestedColumn.subfield4": "boolean"}


def lines(spark, texts, day=1):
    rows = [(f"/landing/{day}.json", i, x, dt.datetime(2020, 1, day, 12)) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string, modified_ts timestamp")


# Made-up lines with wrongly typed values, and what they hold once repaired (None: they can't be).
WRONG = [
    ('{"id":" 12 ","country":"DE"}', {"id": 12, "country": "DE"}),
    ('{"id":1,"country":5}', {"id": 1, "country": "5"}),
    ('{"id":1,"country":2.0,"manufacturer":true}', {"country": "2.0", "manufacturer": "true"}),
    ('{"id":1,"nestedColumn":{"subfield1":"7","subfield2":" 1e2","subfield3":null}}', {"nestedColumn": (7, 100.0, None)}),
    ('{"id":"1.0"}', None),
    ('{"id":"9223372036854775808"}', None),
    ('{"id":1.5}', None),
    ('{"id":"1","event_ts":"soon"}', None),
    ('{"id":"1","arrayColumn":[1,"2"]}', None),
    ('{"id":"1","nestedColumn":"x"}', None),
    ('{"id":1,"country":{"code":"DE"}}', None),
    ('{"id":"NaN"}', None),
    ('{"id":1', None),
    ("[1]", None),
]


def test_wrongly_typed_values_are_put_right(spark, tmp_path):
    bronze = BronzeFolder(spark, f"{tmp_path}/bronze")
    sound = ['{"id":3,"event_ts":"2020-05-01T10:00:00Z","arrayColumn":[1]}', "", '{"id":4}']
    bronze.ingest(lines(spark, [text for text, _ in WRONG], 1).unionByName(lines(spark, sound, 2)), EVENT_RECORD)
    before = spark_rows(bronze.read())
    outcome = {r["line_no"]: r for r in bronze_upkeep.repair_corrupt(bronze).collect()}
    assert len(outcome) == len(WRONG)
    for i, (text, wanted) in enumerate(WRONG):
        row = outcome[i]
        assert row["repaired"] == (wanted is not None), text
        assert row["corrupt_record"] == (None if wanted else text)
        for name, value in (wanted or {}).items():
            assert (tuple(row[name]) if isinstance(value, tuple) else row[name]) == value
    after = spark_rows(bronze.read())
    assert sum(after.values()) == sum(before.values()) and sum((before - after).values()) == 4
    assert not bronze_upkeep.repair_corrupt(bronze).where("repaired").count() and spark_rows(bronze.read()) == after


def all_files(folder):
    return [os.path.join(d, f) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")]


def test_erased_devices_leave_every_layer(spark, sf_tiny, tmp_path):
    events = input_table(spark, sf_tiny, "device_events")
    known = [r[0] for r in events.where("device_id is not null").groupBy("device_id").count().orderBy("count", ascending=False).limit(3).collect()]
    left = events.where(f"device_id is null or lower(trim(device_id)) not in ('{known[0].strip().lower()}', '{known[2].strip().lower()}')")
    silver = refine_silver(left)
    results = []
    for steps in ([[f" {known[0].upper()}", known[2], "0xunknown"]], [[known[2]], [], [known[0]], [known[0]]]):
        layers = erasure.LayerFolders(spark, f"{tmp_path}/{len(steps)}", parts=4)
        layers.build(events)
        reports = [erasure.erase(layers, ids).collect() for ids in steps]
        results.append(reports)
        for layer, wanted in (("bronze", left), ("silver", silver), ("gold", refine_gold(silver))):
            assert spark_rows(layers.read(layer).select(*wanted.columns)) == spark_rows(wanted)
        # Nothing of the devices is left in any file below the folder, copies included.
        stored = spark.read.option("recursiveFileLookup", True).parquet(*[f for f in all_files(layers.root) if "/bronze" in f])
        assert stored.where(f"lower(trim(device_id)) = '{known[0].strip().lower()}'").isEmpty()
    erased = {r["device_id"]: r["rows"] for r in results[0][0]}
    assert erased["0xunknown"] == 0 and sum(erased.values()) == events.count() - left.count()
    assert results[1][3][0]["rows"] == 0


def test_a_partition_that_loses_all_rows_is_emptied(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "id int, part string")
    rows.write.partitionBy("part").parquet(f"{tmp_path}/t")
    read = lambda: sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/t").collect())
    replace.replace_partitions(spark.read.parquet(f"{tmp_path}/t").where("id = 3"), f"{tmp_path}/t", "part", ["a", "b"])
    assert read() == [(3, "b")]
    replace.replace_partitions(rows.where("id = 9"), f"{tmp_path}/t", "part", ["b"])
    assert read() == []


TEXTS = ['{"id":1}', "", "  ", '{"broken', "é\r", "tab\t", '{"id":1}']


def write_files(folder, n):
    os.makedirs(f"{folder}/sub")
    for i in range(n):
        with open(f"{folder}/{'sub/' if i % 2 else ''}{i}.json", "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(TEXTS) + ("\n" if i % 3 else ""))


def text_files(folder):
    return [os.path.join(d, f) for d, _, files in os.walk(folder) for f in files if not f.startswith((".", "_"))]


@pytest.mark.parametrize("most", [10, 100, 100_000])
def test_small_files_are_merged(spark, tmp_path, most):
    write_files(f"{tmp_path}/in", 40)
    for _ in range(2):
        found = replace.compact_lines(spark, f"{tmp_path}/in", most)
        assert Counter(r[0] for r in found.collect()) == Counter(TEXTS * 40)
        sizes = [open(f, encoding="utf-8", newline="").read().count("\n") for f in text_files(f"{tmp_path}/in")]
        assert max(sizes) <= most and len(sizes) <= 2 * -(-280 // most)


@pytest.mark.parametrize("step", range(5))
def test_a_merge_that_breaks_off_loses_nothing(spark, tmp_path, monkeypatch, step):
    write_files(f"{tmp_path}/in", 12)
    calls = []

    def breaking(function):
        def call(*args):
            calls.append(function)
            if len(calls) == step + 1:
                if function is put:  # half of the new lines are in place of all old ones
                    replace.read_lines(spark, args[2]).limit(3).write.mode("overwrite").text(args[1])
                raise RuntimeError("broken off")
            return function(*args)
        return call

    record, put = replace._record, replace._put_lines
    monkeypatch.setattr(replace, "_record", breaking(record))
    monkeypatch.setattr(replace, "_put_lines", breaking(put))
    try:
        replace.compact_lines(spark, f"{tmp_path}/in", 50)
    except RuntimeError:
        pass
    monkeypatch.undo()
    found = replace.compact_lines(spark, f"{tmp_path}/in", 50)
    assert Counter(r[0] for r in found.collect()) == Counter(TEXTS * 12)
