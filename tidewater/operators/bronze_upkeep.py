"""Later changes to bronze: repaired lines, and fields that devices began to send after others had landed."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.normalize import strip_ws
from tidewater.session import materialize
from tidewater.sources.bronze import LANDED_ON, BronzeFolder, dated
from tidewater.sources.json_schema import store_schema, with_fields
from tidewater.sources.landing import PARSE_OPTIONS, corrupt_column, is_json_object, parse_records, records

#: A number as JSON writes it, and one without fraction or exponent.
NUMBER, WHOLE_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$", r"^-?(0|[1-9][0-9]*)$"


# ------------------------------------------------------------------ repair

def _alone(line: Column, path: tuple[str, ...], kind: T.DataType) -> tuple[Column, Column]:
    """The field at ``path`` of a line parsed by itself as ``kind``, and whether it converted."""
    schema = reduce(lambda inner, name: T.StructType([T.StructField(name, inner)]), reversed(path), kind)
    corrupt = corrupt_column(schema)
    parsed = F.from_json(line, T.StructType([*schema.fields, T.StructField(corrupt, T.StringType())]), PARSE_OPTIONS | {"columnNameOfCorruptRecord": corrupt})
    return reduce(lambda c, name: c.getField(name), path, parsed), parsed.getField(corrupt).isNull()


def _mended(kind: T.DataType, typed: Column, value: Column, line: Column, path: tuple[str, ...]) -> tuple[Column, Column]:
    """A field with what its wrongly typed values stand for, and whether nothing of it is left wrong.

    ``typed`` is the field as bronze has it, NULL where it failed; ``value`` is what the line holds."""
    found = F.schema_of_variant(value)
    absent = F.coalesce(found == "VOID", F.lit(True))
    if isinstance(kind, T.StructType):
        inner = [(f.name, *_mended(f.dataType, typed[f.name], F.try_variant_get(value, f"$.{f.name}", "variant"), line, (*path, f.name))) for f in kind.fields]
        is_object = F.coalesce(found.startswith("OBJECT"), F.lit(False))
        whole = reduce(operator.and_, [ok for _, _, ok in inner], is_object)
        return F.when(is_object, F.struct(*[c.alias(name) for name, c, _ in inner])), absent | whole
    if isinstance(kind, (T.ArrayType, T.MapType)):
        return typed, absent | _alone(line, path, kind)[1]
    written = _alone(line, path, T.StringType())[0]
    stands_for = F.lit(None).cast(kind)
    if isinstance(kind, T.StringType):
        stands_for = F.when(~found.rlike("^(STRING|VOID|ARRAY|OBJECT)"), written)
    elif isinstance(kind, (T.LongType, T.IntegerType, T.DoubleType)):
        pattern = NUMBER if isinstance(kind, T.DoubleType) else WHOLE_NUMBER
        stands_for = F.when((found == "STRING") & strip_ws(written).rlike(pattern), strip_ws(written).try_cast(kind))
    mended = F.coalesce(typed, stands_for)
    return mended, absent | mended.isNotNull()


def mend_rows(bronze: DataFrame, schema: T.StructType) -> DataFrame:
    """``bronze`` with ``repaired``: NULL for sound rows, else whether the line could be put right.

    A corrupt row is repaired when its line is a JSON object and each field that failed to convert is text
    that spells a number where one is declared, or a number or boolean where text is declared.  Its
    fields then hold these values and it is no longer marked; other rows stay as they are."""
    corrupt = corrupt_column(schema)
    line = F.col(corrupt)
    value = F.try_parse_json(line)
    fields = [(f.name, *_mended(f.dataType, F.col(f.name), F.try_variant_get(value, f"$.{f.name}", "variant"), line, (f.name,))) for f in schema.fields]
    whole = reduce(operator.and_, [ok for _, _, ok in fields], is_json_object(line) & value.isNotNull())
    marked = bronze.withColumn("repaired", F.when(line.isNotNull(), whole))
    return marked.withColumns({name: F.when(F.col("repaired"), c).otherwise(F.col(name)) for name, c, _ in fields}).withColumn(corrupt, F.when(F.col("repaired"), F.lit(None)).otherwise(line))


def repair_corrupt(bronze: BronzeFolder) -> DataFrame:
    """Repair what can be repaired in a bronze folder; returns every row that was marked as corrupt before,
    as it is now, with ``repaired``.  Only days with repaired rows are rewritten."""
    schema = bronze.record_schema()
    rows = bronze.read()
    outcome = materialize(mend_rows(rows.where(F.col(corrupt_column(schema)).isNotNull()), schema), "repaired-lines")
    days = [r[0] for r in outcome.where("repaired").select(LANDED_ON).distinct().collect()]  # days of landing
    if days:
        bronze.replace(mend_rows(bronze.read(days), schema).drop("repaired"), days)
    return outcome


# ------------------------------------------------------------------ new fields

def _merged(old: Column, new: Column, old_kind: T.DataType, kind: T.DataType) -> Column:
    """``old`` with the fields of ``new`` that its type lacks; a NULL struct stays NULL."""
    if not isinstance(kind, T.StructType) or old_kind == kind:
        return old
    known = {f.name: f.dataType for f in old_kind.fields}
    fields = [(_merged(old[f.name], new[f.name], known[f.name], f.dataType) if f.name in known else new[f.name]).alias(f.name) for f in kind.fields]
    return F.when(old.isNotNull(), F.struct(*fields))


def add_fields(bronze: BronzeFolder, lines: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Add ``fields`` (dotted path to type) to a bronze folder and fill them in from its landed ``lines``.

    Only lines that can hold a new field are parsed, for the new fields alone, and only days with such
    lines are rewritten.  The longer schema is stored last, so a run that broke off starts again, and later
    ingests fill the fields too."""
    old = bronze.record_schema()
    schema = with_fields(old, fields)
    if schema == old:
        return bronze.read()
    added = with_fields(T.StructType(), {path: kind for path, kind in fields.items() if with_fields(old, {path: kind}) != old})
    names = {path.split(".")[-1] for path in fields}
    named = reduce(operator.or_, [F.col("line").contains(f'"{n}"') for n in names], F.col("line").contains("\\u"))  # names may be escaped
    found = parse_records(dated(records(lines.where(named))), added, carry=(LANDED_ON,))
    corrupt = corrupt_column(schema)
    patch = found.select(F.col("file_path").alias("_file"), F.col("line_no").alias("_line"), F.struct(*added.names).alias("_new"), F.col(corrupt_column(added)).alias("_failed"), F.col(LANDED_ON).alias("_day"))
    patch = materialize(patch, "new-fields")
    days = [r[0] for r in patch.select("_day").distinct().collect()]  # days of landing
    if days:
        known = {f.name: f.dataType for f in old.fields}
        new = F.col("_new")
        values = [
            (_merged(F.col(f.name), new[f.name], known[f.name], f.dataType) if f.name in known and f.name in added.names else F.col(f.name) if f.name in known else new[f.name]).alias(f.name)
            for f in schema.fields
        ]
        rows = bronze.read(days).join(patch, (F.col("file_path") == F.col("_file")) & (F.col("line_no") == F.col("_line")), "left")
        bronze.replace(rows.select("file_path", "line_no", *values, F.coalesce(F.col(corrupt_column(old)), "_failed").alias(corrupt), LANDED_ON), days)
    store_schema(bronze.spark, schema, bronze.schema_path)
    return bronze.read()
