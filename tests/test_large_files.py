"""Line numbers of files that are read in many blocks, against Python's own reading of them."""

from __future__ import annotations

import json
import random

import pytest

from tidewater.sources import large_files
from tidewater.sources.landing import ingest_lines
from tidewater.sources.large_files import ingest_large_file, read_landing_folder, read_numbered_lines

BLOCK = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def small_blocks(spark):
    before = spark.conf.get(BLOCK)
    spark.conf.set(BLOCK, "2000")
    yield
    spark.conf.set(BLOCK, before)


def made_up_lines(seed: int, n: int) -> list[str]:
    """Records, blank, broken and repeated lines, and now and then one longer than several blocks."""
    draw = random.Random(seed)
    kinds = [
        lambda i: json.dumps({"id": i, "country": "é" * draw.randrange(30)}, ensure_ascii=False),
        lambda i: "",
        lambda i: " \t",
        lambda i: '{"id": 7}',
        lambda i: '{"id": ' + str(i),
        lambda i: '{"id": 8}\r',
    ]
    return [json.dumps({"id": i, "country": "x" * 7000}) if i % 97 == 5 else draw.choice(kinds)(i) for i in range(n)]


@pytest.mark.parametrize("ending", ["", "\n", "\n\n"])
def test_every_line_has_its_place(spark, tmp_path, small_blocks, ending):
    texts = {f"part {k}.json": "\n".join(made_up_lines(k, n)) + ending for k, n in enumerate([700, 3, 150])}
    for name, text in texts.items():
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    (tmp_path / "empty.json").write_text("")
    expected = []
    for name, text in texts.items():
        whole = text[:-1] if text.endswith("\n") else text
        expected += [(f"/{name}", i, line) for i, line in enumerate(whole.split("\n"))]
    lines = read_numbered_lines(spark, str(tmp_path), root=str(tmp_path))
    assert spark.read.text(str(tmp_path), lineSep="\n").rdd.getNumPartitions() > 10
    assert sorted((r["file_path"], r["line_no"], r["line"]) for r in lines.collect()) == sorted(expected)


def test_blocks_are_numbered_in_parts_without_moving_their_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_files, "PART_BITS", 5)
    draw = random.Random(3)
    texts = [f"{draw.getrandbits(1200):x}" for _ in range(3000)]
    (tmp_path / "all.txt").write_text("\n".join(texts))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "100000")  # less than the lines take, more than their first numbers
    try:
        lines = read_numbered_lines(spark, str(tmp_path / "all.txt"))
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert [r["line"] for r in lines.orderBy("line_no").collect()] == texts
        assert lines.agg({"line_no": "max"}).first()[0] == len(texts) - 1
    finally:
        spark.conf.set(threshold, before)


def test_large_file_gives_the_same_rows_as_its_lines(spark, tmp_path, small_blocks):
    file = tmp_path / "all.json"
    texts = made_up_lines(1, 500)
    file.write_text("\n".join(texts) + "\n", encoding="utf-8", newline="")
    rows = [("all", i, x, None) for i, x in enumerate(texts)]
    direct = ingest_lines(spark.createDataFrame(rows, "file_path string, line_no long, line string, modified_ts timestamp")).drop("file_path")
    database = f"large_{abs(hash(str(tmp_path))):x}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/db'")
    try:
        for _ in range(2):  # the second run replaces the table with equal rows
            bronze = ingest_large_file(spark, str(file), f"{database}.bronze")
            assert bronze.columns == direct.columns
            assert sorted(map(repr, bronze.collect())) == sorted(map(repr, direct.collect()))
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def test_carriage_returns_end_lines_of_landed_files(spark, tmp_path):
    (tmp_path / "a.json").write_bytes(b'{"id": 1}\r\n\r\n{"id": "\r"}\r\n')
    found = read_landing_folder(spark, str(tmp_path), root=str(tmp_path)).orderBy("line_no").collect()
    assert [r["line"] for r in found] == ['{"id": 1}', "", '{"id": "\r"}']
