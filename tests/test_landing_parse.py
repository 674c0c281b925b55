"""Batch ingest of landed lines agrees with a plain-Python reading of the same lines."""

import datetime as dt
import json
import os
import re

from tidewater.sources.landing import ingest_lines

TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:?\d{2})?$")


def parse_ts(text):
    m = TS.match(text)
    if not m:
        raise ValueError(text)
    y, mo, d, h, mi, s, frac, zone = m.groups()
    value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), int((frac or "0").ljust(6, "0")))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[-2:])
        value -= sign * dt.timedelta(hours=hh, minutes=mm)
    return value


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def expected_row(line):
    """(fields, corrupt) for one line under the declared bronze schema."""
    names = ["id", "device_id", "country", "manufacturer", "model_line", "event_type", "event_ts", "nestedColumn", "arrayColumn"]
    try:
        obj = json.loads(line)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {n: None for n in names}, line
    bad = False
    out = {}
    for n in names:
        v = obj.get(n)
        if v is None:
            out[n] = None
        elif n == "id":
            out[n] = v if is_int(v) else None
            bad |= not is_int(v)
        elif n == "event_ts":
            try:
                out[n] = parse_ts(v) if isinstance(v, str) else None
                bad |= not isinstance(v, str)
            except ValueError:
                out[n], bad = None, True
        elif n == "nestedColumn":
            if not isinstance(v, dict):
                out[n], bad = None, True
            else:
                s1, s2, s3 = v.get("subfield1"), v.get("subfield2"), v.get("subfield3")
                out[n] = (s1 if s1 is None or is_int(s1) else None, None if s2 is None else float(s2), s3)
        elif n == "arrayColumn":
            out[n] = tuple(v) if isinstance(v, list) else None
        else:
            out[n] = v if isinstance(v, str) else None
            bad |= not isinstance(v, str)
    return out, (line if bad else None)


import pytest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_ingest_matches_plain_python(spark, data_root, folder):
    lines = spark.read.parquet(os.path.join(data_root, folder, "landing_lines.parquet"))
    got = {}
    for r in ingest_lines(lines).collect():
        d = r.asDict(recursive=True)
        nested = d["nestedColumn"]
        d["nestedColumn"] = None if nested is None else (nested["subfield1"], nested["subfield2"], nested["subfield3"])
        d["arrayColumn"] = None if d["arrayColumn"] is None else tuple(d["arrayColumn"])
        got[(d.pop("file_path"), d.pop("line_no"))] = d
    want = {}
    for r in lines.dropDuplicates(["file_path", "line_no"]).collect():
        if r["line"].strip(" \t\r\n\x0b\x0c") == "":
            continue
        fields, corrupt = expected_row(r["line"])
        fields["corrupt_record"] = corrupt
        want[(r["file_path"], r["line_no"])] = fields
    assert set(got) == set(want)
    mismatches = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not mismatches, mismatches[:3]


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def _walk(obj, prefix, out):
    for k, v in obj.items():
        out.append((prefix + k, _kind(v)))
        if isinstance(v, dict):
            _walk(v, prefix + k + ".", out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_field_path_report_matches_plain_python(spark, data_root, folder):
    from tidewater.sources.landing import field_path_report

    lines = spark.read.parquet(os.path.join(data_root, folder, "landing_lines.parquet"))
    want = {}
    for r in lines.dropDuplicates(["file_path", "line_no"]).collect():
        try:
            obj = json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        paths = []
        _walk(obj, "", paths)
        for path, kind in paths:
            first, n, kinds = want.get(path, ((r["modified_ts"], r["file_path"]), 0, set()))
            want[path] = (min(first, (r["modified_ts"], r["file_path"])), n + 1, kinds | {kind})
    got = {
        r["field_path"]: ((r["first_seen_ts"], r["first_file"]), r["lines"], set(r["types"]))
        for r in field_path_report(lines).collect()
    }
    assert got == want
