"""Landed JSON-lines files.

A landing folder holds JSON-lines files written by emitters.  Here they are handled as a table
of lines ``(file_path, line_no, line, modified_ts)``: :mod:`tidewater.sources.large_files` builds it
from real files, and everything else works on it, so batch ingest, quarantine, inventory and schema
reports share one representation and stay distributed.
"""

from __future__ import annotations

import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import WHITESPACE_CLASS
from tidewater.schemas import CORRUPT_COLUMN, EVENT_RECORD
from tidewater.session import cut_lineage

LINE_COLUMNS = ["file_path", "line_no", "line", "modified_ts"]

# Parsing options: zone-less timestamps are UTC, and a field that fails to convert leaves the
# whole line in the corrupt-record column while the other fields keep their values.  NaN and
# Infinity are no JSON numbers, as text neither.
STRICT_NUMBERS = {"allowNonNumericNumbers": "false"}
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "timeZone": "UTC",
    **STRICT_NUMBERS,
}


def lines_of_files(files: DataFrame, root: str | None = None) -> DataFrame:
    """Split whole-file rows ``(file_path, modified_ts, value)`` into numbered lines.  A final
    line end does not start another line."""
    path = plain_path(F.col("file_path"), root)
    body = F.regexp_replace(F.col("value"), "\\r?\\n$", "")
    # Number the lines inside the array itself; the position travels with each line.
    numbered = F.transform(
        F.split(body, "\\r?\\n"), lambda line, i: F.struct(i.cast("long").alias("line_no"), line.alias("line"))
    )
    return files.select(path.alias("file_path"), F.inline(numbered), "modified_ts").select(
        "file_path", "line_no", "line", "modified_ts"
    )


_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def plain_path(path: Column, root: str | None = None) -> Column:
    """A file path as people write it, from the percent-encoded one that Spark's readers report.

    With ``root`` the path starts below that folder, else it is complete."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    if root is None:
        return decoded
    base = re.sub(_SCHEME, "", root).rstrip("/")
    local = F.regexp_replace(decoded, _SCHEME, "")
    return F.when(local.startswith(base + "/"), F.substring(local, F.lit(len(base) + 1), F.length(local))).otherwise(decoded)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_path, line_no)``; a re-listed file's lines count once."""
    return lines.dropDuplicates(["file_path", "line_no"])


def is_blank(line: Column | str = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(f"^{WHITESPACE_CLASS}*$")


def is_json_object(line: Column | str = "line") -> Column:
    """TRUE when the text is one complete JSON object (not a bare value, array or fragment)."""
    c = F.col(line) if isinstance(line, str) else line
    # As the only item of an array: text after the object, or a second object, breaks the array.
    items = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", {"allowSingleQuotes": "false", **STRICT_NUMBERS})
    return F.coalesce((F.size(items) == 1) & items[0].startswith("{") & c.rlike(f"^{WHITESPACE_CLASS}*\\{{"), F.lit(False))


def records(lines: DataFrame) -> DataFrame:
    """Distinct, non-blank lines: the records an ingest must account for."""
    return distinct_lines(lines).where(~is_blank("line"))


def _mistyped(value: Column, kind: T.DataType) -> Column:
    """TRUE when a VARIANT holds something else than the text that a string or timestamp is written as.

    ``from_json`` would turn numbers and objects into text, numbers into epoch times, and a time
    without a date into one of today."""
    if isinstance(kind, T.StructType):
        members = [_mistyped(F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType) for f in kind.fields]
        return reduce(operator.or_, members)
    if isinstance(kind, (T.StringType, T.TimestampType)):
        other = ~F.schema_of_variant(value).isin("STRING", "VOID")
        if isinstance(kind, T.TimestampType):
            other = other | ~F.try_variant_get(value, "$", "string").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}")
        return F.coalesce(other, F.lit(False))
    return F.lit(False)


def _well_typed(parsed: Column, value: Column, kind: T.DataType) -> Column:
    """``parsed`` with NULL wherever :func:`_mistyped` finds another JSON type."""
    if isinstance(kind, T.StructType):
        for f in kind.fields:
            inner = F.try_variant_get(value, f"$.{f.name}", "variant")
            if isinstance(f.dataType, (T.StringType, T.TimestampType)):
                parsed = F.when(parsed.isNotNull(), parsed.withField(f.name, _well_typed(parsed[f.name], inner, f.dataType)))
        return parsed
    return F.when(~_mistyped(value, kind), parsed)


def corrupt_column(schema: T.StructType) -> str:
    """The column for lines that failed: ``corrupt_record``, or with underscores where data has that name."""
    name, taken = CORRUPT_COLUMN, {f.lower() for f in schema.names}
    while name in taken:
        name += "_"
    return name


def parse_records(lines: DataFrame, schema: T.StructType = EVENT_RECORD, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parse each record line into the declared ``schema``.

    Missing fields are NULL, undeclared fields are dropped, a field of the wrong JSON type is
    NULL, and ``corrupt_record`` keeps the whole line when the line is not a JSON object or any
    field failed to convert.  Columns of ``lines`` named in ``carry`` come last.  Built-in
    ``from_json``: no Python on the hot path.
    """
    corrupt = corrupt_column(schema)
    full = T.StructType(list(schema.fields) + [T.StructField(corrupt, T.StringType())])
    parsed = F.from_json(F.col("line"), full, PARSE_OPTIONS | {"columnNameOfCorruptRecord": corrupt})
    loose = F.from_json(F.col("line"), T.StructType([T.StructField(f.name, T.VariantType()) for f in schema.fields]))
    rows = lines.select("file_path", "line_no", "line", F.struct(*carry).alias("_carried") if carry else F.lit(0).alias("_carried"), parsed.alias("_parsed"), loose.alias("_loose"), is_json_object("line").alias("_valid"))
    typed = [(f, F.col("_parsed").getField(f.name), F.col("_loose").getField(f.name)) for f in schema.fields]
    fields = [F.when(F.col("_valid"), _well_typed(value, raw, f.dataType)).alias(f.name) for f, value, raw in typed]
    mistyped = reduce(operator.or_, [_mistyped(raw, f.dataType) for f, _, raw in typed])
    failed = ~F.col("_valid") | F.col("_parsed").getField(corrupt).isNotNull() | mistyped
    return rows.select("file_path", "line_no", *fields, F.when(failed, F.col("line")).alias(corrupt), *[F.col("_carried")[c].alias(c) for c in carry])


def ingest_lines(lines: DataFrame, schema: T.StructType = EVENT_RECORD) -> DataFrame:
    """Bronze rows from landed lines: one per distinct non-blank line, malformed ones kept."""
    return parse_records(records(lines), schema)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Distinct non-blank lines that are not one complete JSON object, unchanged."""
    return records(lines).where(~is_json_object("line")).select("file_path", "line_no", "line")


def inventory(lines: DataFrame) -> DataFrame:
    """Per landed file: modification time, lines, records (non-blank lines) and bytes (UTF-8
    length of each line plus one line end)."""
    return distinct_lines(lines).groupBy("file_path").agg(
        F.max("modified_ts").alias("modified_ts"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(~is_blank("line")).cast("long").alias("records"),
        F.sum(F.octet_length("line") + F.lit(1)).cast("long").alias("bytes"),
    )


# ----------------------------------------------------------------------- field paths

def typed_text(line: Column | str = "line") -> Column:
    """A JSON text whose numbers have other digits, so that their VARIANT types tell how they were written.

    VARIANT drops a fraction of zeros and stores very long integers as doubles.  Here 2.0 becomes 2.5, and
    an integer of many digits a short one.  Use it for types only, never for values."""
    c = F.col(line) if isinstance(line, str) else line
    fractions = F.regexp_replace(c, r"([:\[,]\s*-?\d+)\.0+(?=[eE]|\s*[,}\]])", "$1.5")
    return F.regexp_replace(fractions, r"([:\[,]\s*-?)\d{19,}(?=\s*[,}\]])", "$11")


def json_kind(type_text: Column) -> Column:
    """JSON type name of a value from its VARIANT schema text: integer (a whole number written
    without fraction or exponent), number, string, boolean, null, object or array."""
    return (
        F.when(type_text.startswith("OBJECT"), F.lit("object"))
        .when(type_text.startswith("ARRAY"), F.lit("array"))
        .when(type_text == "STRING", F.lit("string"))
        .when(type_text == "BOOLEAN", F.lit("boolean"))
        .when(type_text == "VOID", F.lit("null"))
        .when(type_text.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\\(\\d+,0\\))$"), F.lit("integer"))
        .otherwise(F.lit("number"))
    )


def _members(df: DataFrame, value: str, prefix: Column | None) -> DataFrame:
    """One row per member of the JSON object in ``value`` with its dotted path."""
    members = F.explode(F.try_variant_get(F.col(value), "$", "map<string,variant>")).alias("_key", "_value")
    out = df.select("file_path", "modified_ts", F.col("path").alias("_parent") if prefix is not None else F.lit(None).alias("_parent"), members)
    path = F.col("_key") if prefix is None else F.concat(F.col("_parent"), F.lit("."), F.col("_key"))
    return out.select("file_path", "modified_ts", path.alias("path"), F.col("_value").alias("value"))


def field_paths(lines: DataFrame) -> DataFrame:
    """``(file_path, modified_ts, path, kind)`` for every field of every JSON-object record.

    Lines are parsed once into Spark's VARIANT type and objects are unfolded level by level with
    ``explode``, however deep they go; everything stays in the JVM.  Array elements are not paths.
    Each level is materialised, so the next one starts from it and not from the lines."""
    parsed = records(lines).select("file_path", "modified_ts", F.try_parse_json(typed_text()).alias("value"))
    objects = parsed.where(F.schema_of_variant("value").startswith("OBJECT"))
    level = cut_lineage(_members(objects, "value", None))
    levels = [level]
    while not (nested := level.where(F.schema_of_variant("value").startswith("OBJECT"))).isEmpty():
        level = cut_lineage(_members(nested, "value", F.col("path")))
        levels.append(level)
    kinds = [lv.select("file_path", "modified_ts", "path", json_kind(F.schema_of_variant("value")).alias("kind")) for lv in levels]
    out = kinds[0]
    for k in kinds[1:]:
        out = out.unionByName(k)
    return out


def field_path_report(lines: DataFrame) -> DataFrame:
    """Per field path: the earliest file holding it (by modification time, then path), that
    file's time, records holding the path (NULL values included) and the JSON types seen."""
    paths = field_paths(lines)
    return paths.groupBy(F.col("path").alias("field_path")).agg(
        F.min(F.struct("modified_ts", "file_path")).alias("first"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.array_sort(F.collect_set("kind")).alias("types"),
    ).select(
        "field_path",
        F.col("first.file_path").alias("first_file"),
        F.col("first.modified_ts").alias("first_seen_ts"),
        "lines",
        "types",
    )
