"""Distributed table reconciliation.

Both tables stay distributed: differences are found with aggregations and joins and returned
as a table, never by collecting either side.  A schema precheck runs first, on metadata only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.timeutil import utc_date


class SchemaMismatchError(ValueError):
    """The two tables differ in column names, order or types."""


def _fields(dtype: T.DataType, prefix: str = "") -> dict[str, tuple[str, int]]:
    out: dict[str, tuple[str, int]] = {}
    if isinstance(dtype, T.StructType):
        for pos, f in enumerate(dtype.fields, start=1):
            path = f"{prefix}{f.name}"
            out[path] = (_sql_type(f.dataType), pos)
            out.update(_fields(f.dataType, path + "."))
    return out


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True)
    return dtype


def _sql_type(dtype: T.DataType) -> str:
    return dtype.simpleString()


SCHEMA_DIFF = T.StructType(
    [
        T.StructField("field_path", T.StringType()),
        T.StructField("left_type", T.StringType()),
        T.StructField("right_type", T.StringType()),
        T.StructField("left_position", T.IntegerType()),
        T.StructField("right_position", T.IntegerType()),
    ]
)


def schema_differences(left: T.StructType, right: T.StructType) -> list[tuple]:
    """Field paths present on one side only, at another sibling position, or with another type
    (nested types compared in full, nullability ignored)."""
    lf = _fields(_strip_nullability(left))
    rf = _fields(_strip_nullability(right))
    rows = []
    for path in sorted(set(lf) | set(rf)):
        l, r = lf.get(path), rf.get(path)
        if l is None or r is None or l != r:
            rows.append((path, l and l[0], r and r[0], l and l[1], r and r[1]))
    return rows


def schema_diff_frame(spark: SparkSession, left: DataFrame, right: DataFrame) -> DataFrame:
    return spark.createDataFrame(schema_differences(left.schema, right.schema), SCHEMA_DIFF)


def require_same_schema(left: DataFrame, right: DataFrame) -> None:
    diffs = schema_differences(left.schema, right.schema)
    if diffs:
        described = "; ".join(f"{p}: {lt} at {lp} vs {rt} at {rp}" for p, lt, rt, lp, rp in diffs[:10])
        raise SchemaMismatchError(f"schemas differ: {described}")


def _comparable(df: DataFrame) -> DataFrame:
    """Map columns as sorted entry arrays, so they can be grouped and deduplicated."""
    cols = [
        F.array_sort(F.map_entries(F.col(f.name))).alias(f.name) if isinstance(f.dataType, T.MapType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def _restore_maps(df: DataFrame, schema: T.StructType) -> DataFrame:
    maps = {f.name for f in schema.fields if isinstance(f.dataType, T.MapType)}
    return df.select(*[F.map_from_entries(F.col(c)).alias(c) if c in maps else F.col(c) for c in df.columns])


def diff_exact(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Distinct rows whose count differs between the two tables, with both counts.

    The sides are tagged and unioned, then counted per distinct row in one aggregation: NULL
    equals NULL, NaN equals NaN and -0.0 equals 0.0 by Spark's grouping semantics.
    """
    require_same_schema(expected, actual)
    cols = expected.columns
    e, a = _comparable(expected), _comparable(actual)
    tagged = e.withColumn("_side", F.lit(0)).unionByName(a.withColumn("_side", F.lit(1)))
    counts = tagged.groupBy(*cols).agg(
        F.count_if(F.col("_side") == 0).cast("long").alias("expected_count"),
        F.count_if(F.col("_side") == 1).cast("long").alias("actual_count"),
    )
    return _restore_maps(counts.where(F.col("expected_count") != F.col("actual_count")), expected.schema)


def _amounts_agree(a, e, rtol: float, atol: float):
    both_null = a.isNull() & e.isNull()
    both_nan = F.isnan(a) & F.isnan(e)
    finite = ~F.isnan(a) & ~F.isnan(e) & (F.abs(a) != F.lit(float("inf"))) & (F.abs(e) != F.lit(float("inf")))
    close = finite & (F.abs(a - e) <= F.lit(atol) + F.lit(rtol) * F.abs(e))
    return F.coalesce(both_null | both_nan | (a == e) | close, F.lit(False))


def reconcile_by_key(expected: DataFrame, actual: DataFrame, key: str, value: str, rtol: float = 1e-5,
                     atol: float = 1e-8, exact: tuple[str, ...] = ()) -> DataFrame:
    """Status per key after reducing each side to distinct rows: 'duplicate_key' when a key
    still has several rows on a side, 'missing', 'extra', 'changed' (any ``exact`` column
    differs or ``value`` differs beyond ``atol + rtol * |expected|``) or 'equal'.

    Keys match exactly and NULL matches NULL (null-safe join).  Each side is reduced to one
    row per key by an aggregation before the join, so the join is one-to-one.
    """
    require_same_schema(expected, actual)

    def side(df: DataFrame, tag: str) -> DataFrame:
        distinct = _comparable(df).distinct()
        return distinct.groupBy(key).agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"),
            F.first(F.struct(value, *exact)).alias(f"{tag}_row"),
        )

    e = side(expected, "e").alias("e")
    a = side(actual, "a").alias("a")
    joined = e.join(a, F.col(f"e.{key}").eqNullSafe(F.col(f"a.{key}")), "full")
    k = F.coalesce(F.col(f"e.{key}"), F.col(f"a.{key}"))
    dup = (F.col("e_rows") > 1) | (F.col("a_rows") > 1)
    ev, av = F.col(f"e_row.{value}"), F.col(f"a_row.{value}")
    same_exact = F.lit(True)
    for c in exact:
        same_exact = same_exact & F.col(f"e_row.{c}").eqNullSafe(F.col(f"a_row.{c}"))
    status = (
        F.when(F.coalesce(dup, F.lit(False)), F.lit("duplicate_key"))
        .when(F.col("a_rows").isNull(), F.lit("missing"))
        .when(F.col("e_rows").isNull(), F.lit("extra"))
        .when(~same_exact | ~_amounts_agree(av, ev, rtol, atol), F.lit("changed"))
        .otherwise(F.lit("equal"))
    )
    single_e = F.coalesce(F.col("e_rows") == 1, F.lit(False))
    single_a = F.coalesce(F.col("a_rows") == 1, F.lit(False))
    out = joined.select(
        k.alias(key),
        status.alias("status"),
        F.when(single_e, ev).alias(f"expected_{value}"),
        F.when(single_a, av).alias(f"actual_{value}"),
        *[F.when(single_e, F.col(f"e_row.{c}")).alias(f"expected_{c}") for c in exact],
        *[F.when(single_a, F.col(f"a_row.{c}")).alias(f"actual_{c}") for c in exact],
    )
    return _restore_maps(out, T.StructType(
        [f for f in expected.schema.fields if f.name == key]
        + [T.StructField(f"{side}_{f.name}", f.dataType) for side in ("expected", "actual") for f in expected.schema.fields
           if f.name == value or f.name in exact]
    ))


STATUSES = ["equal", "changed", "missing", "extra", "duplicate_key"]


def status_summary(statuses: DataFrame) -> DataFrame:
    """Ids per status, listing every status (zero when absent).  The status list is a fixed,
    five-row dimension joined to one aggregation."""
    spark = statuses.sparkSession
    dim = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    counts = statuses.groupBy("status").agg(F.count(F.lit(1)).cast("long").alias("ids"))
    return dim.join(counts, "status", "left").select("status", F.coalesce("ids", F.lit(0)).cast("long").alias("ids"))


def daily_totals(expected: DataFrame, actual: DataFrame, ts: str = "booked_ts") -> DataFrame:
    """Rows, units and finite amounts per UTC day on each side, zero where a side has none."""

    def side(df: DataFrame, tag: str) -> DataFrame:
        a = F.col("amount")
        finite = a.isNotNull() & ~F.isnan(a) & (F.abs(a) != F.lit(float("inf")))
        return df.groupBy(utc_date(ts).alias("booked_date")).agg(
            F.count(F.lit(1)).cast("long").alias(f"{tag}_rows"),
            F.sum("units").cast("long").alias(f"{tag}_units"),
            F.sum(F.when(finite, a)).alias(f"{tag}_amount"),
        )

    joined = side(expected, "expected").join(side(actual, "actual"), "booked_date", "full")
    z = lambda c, t: F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c)
    return joined.select(
        "booked_date",
        z("expected_rows", "long"), z("actual_rows", "long"),
        z("expected_units", "long"), z("actual_units", "long"),
        z("expected_amount", "double"), z("actual_amount", "double"),
    )
