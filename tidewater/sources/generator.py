"""Repeatable synthetic tables and streams of any size.

A :class:`GenerationSpec` is an ordered list of column rules over a row id.  Every value is
derived from a seeded hash ``h(seed, column, base)`` instead of a random generator, so a row's
values depend only on its id: the output is the same for any number of partitions, the job is a
single shuffle-free projection over ``spark.range``, and the same spec applied to a streaming
id source (the ``rate`` source) continues the same sequence.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNIT = 1 << 53


def _utc_seconds(text: str) -> int:
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp())


@dataclass
class _Rule:
    name: str
    build: Callable[["GenerationSpec"], Column]
    omit: bool = False
    dtype: T.DataType | str | None = None


@dataclass
class GenerationSpec:
    """Declarative generator: ``rows`` ids in ``partitions`` partitions, then column rules in
    declaration order (a rule may use any earlier column, hidden or not)."""

    rows: int
    partitions: int = 8
    seed: int = 42
    rules: list[_Rule] = field(default_factory=list)

    # ----------------------------------------------------------------- hash primitives

    def h(self, column: str, base: Column) -> Column:
        """Non-negative 64-bit hash of ``(seed, column, base)``; columns are salted by name so
        they are independent of each other."""
        return F.pmod(F.xxhash64(F.lit(self.seed), F.lit(column), base), F.lit(1 << 62))

    def uniform(self, column: str, slot: int = 0, base: Column | None = None) -> Column:
        """Repeatable uniform value in [0, 1) for ``column`` (``slot`` separates several draws
        of one column), by default per row."""
        b = F.col("id") if base is None else base
        return F.pmod(self.h(f"{column}#{slot}", b), F.lit(UNIT)) / F.lit(float(UNIT))

    def _add(self, name: str, build: Callable[["GenerationSpec"], Column], omit: bool,
             dtype: T.DataType | str | None = None) -> "GenerationSpec":
        self.rules.append(_Rule(name, build, omit, dtype))
        return self

    # --------------------------------------------------------------------- column rules

    def hashed_key(self, name: str, min_value: int, unique_values: int, base: str = "id",
                   omit: bool = False) -> "GenerationSpec":
        """A non-sequential key from a population of at most ``unique_values`` values starting
        at ``min_value``, fixed by ``base``."""
        return self._add(
            name, lambda s: (F.lit(min_value) + F.pmod(s.h(name, F.col(base)), F.lit(unique_values))).cast("long"), omit
        )

    def formatted(self, name: str, fmt: str, base: str, omit: bool = False) -> "GenerationSpec":
        """``base`` rendered with a printf pattern; NULL stays NULL."""
        return self._add(name, lambda s: F.when(F.col(base).isNotNull(), F.format_string(fmt, F.col(base))), omit)

    def weighted_choice(self, name: str, values: Sequence[str], weights: Sequence[int], base: str,
                        omit: bool = False) -> "GenerationSpec":
        """One of ``values`` with the given integer weights, constant for equal ``base``."""
        if len(values) != len(weights) or not values:
            raise ValueError("values and weights must be non-empty and of equal length")
        bounds = list(accumulate(weights))
        total = bounds[-1]

        def build(s: GenerationSpec) -> Column:
            r = F.pmod(s.h(name, F.col(base)), F.lit(total))
            expr = F.lit(values[-1])
            for v, b in reversed(list(zip(values[:-1], bounds[:-1]))):
                expr = F.when(r < F.lit(b), F.lit(v)).otherwise(expr)
            return expr

        return self._add(name, build, omit)

    def keyed_choice(self, name: str, values: Sequence[str], base: str, omit: bool = False) -> "GenerationSpec":
        """One of ``values`` picked by an integer ``base`` (modulo the number of values)."""
        arr = F.array(*[F.lit(v) for v in values])
        return self._add(name, lambda s: F.get(arr, F.pmod(F.col(base), F.lit(len(values))).cast("int")), omit)

    def hashed_choice(self, name: str, values: Sequence[str], base: str, omit: bool = False) -> "GenerationSpec":
        """One of ``values`` fixed by a hash of ``base`` (any type, for example a string)."""
        arr = F.array(*[F.lit(v) for v in values])
        return self._add(name, lambda s: F.get(arr, F.pmod(s.h(name, F.col(base)), F.lit(len(values))).cast("int")), omit)

    def int_range(self, name: str, lo: int, hi: int, base: str, omit: bool = False) -> "GenerationSpec":
        """An integer in ``[lo, hi]`` fixed by a hash of ``base``."""
        return self._add(
            name, lambda s: (F.lit(lo) + F.pmod(s.h(name, F.col(base)), F.lit(hi - lo + 1))).cast("int"), omit
        )

    def random_choice(self, name: str, values: Sequence[str], omit: bool = False) -> "GenerationSpec":
        """One of ``values``, uniformly and independently per row."""
        arr = F.array(*[F.lit(v) for v in values])
        return self._add(name, lambda s: F.get(arr, F.pmod(s.h(name, F.col("id")), F.lit(len(values))).cast("int")), omit)

    def timestamp_grid(self, name: str, begin: str, end: str, step_seconds: int, omit: bool = False) -> "GenerationSpec":
        """A point of the grid ``begin, begin + step, ... <= end`` (UTC), drawn per row."""

        t0, t1 = _utc_seconds(begin), _utc_seconds(end)
        points = (t1 - t0) // step_seconds + 1

        def build(s: GenerationSpec) -> Column:
            k = F.pmod(s.h(name, F.col("id")), F.lit(points))
            return F.timestamp_seconds(F.lit(t0) + k * F.lit(step_seconds))

        return self._add(name, build, omit)

    def expression(self, name: str, build: Callable[["GenerationSpec"], Column] | str,
                   dtype: T.DataType | str | None = None, omit: bool = False) -> "GenerationSpec":
        """A column from a SQL expression over earlier columns, or a function of the spec
        (use :meth:`uniform` for repeatable random draws); cast to ``dtype`` when given."""
        fn = (lambda s: F.expr(build)) if isinstance(build, str) else build
        return self._add(name, fn, omit, dtype)

    # --------------------------------------------------------------------------- build

    def apply(self, ids: DataFrame) -> DataFrame:
        """Apply the column rules to a DataFrame (batch or streaming) with a bigint ``id``."""
        df = ids.select(F.col("id").cast("long").alias("id"))
        for rule in self.rules:
            col = rule.build(self)
            if rule.dtype is not None:
                col = col.cast(rule.dtype)
            df = df.withColumn(rule.name, col)
        visible = ["id"] + [r.name for r in self.rules if not r.omit]
        return df.select(*visible)

    def build(self, spark: SparkSession) -> DataFrame:
        """The generated table: a projection over ``spark.range`` with no shuffle."""
        return self.apply(spark.range(0, self.rows, 1, self.partitions))

    def build_stream(self, spark: SparkSession, rows_per_second: int = 1, exact_batches: bool = False) -> DataFrame:
        """The same columns over an unbounded id stream.  With ``exact_batches`` the
        ``rate-micro-batch`` source gives exactly ``rows_per_second`` rows per micro-batch, so a
        bounded run is repeatable; otherwise the wall-clock ``rate`` source is used."""
        if exact_batches:
            src = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_second)
        else:
            src = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
        src = src.option("numPartitions", self.partitions).load()
        return self.apply(src.select(F.col("value").alias("id")))


# Value domains of the device-event generator.
# Country codes and their integer weights (batch preset).
COUNTRY_CODES = ["CN", "FR", "CA", "IN", "JM", "IE", "PK", "GB", "IL", "AU", "SG", "ES", "GE", "MX", "ET", "SA", "LB", "NL"]
COUNTRY_WEIGHTS = [300, 67, 38, 300, 3, 7, 212, 67, 9, 25, 6, 47, 83, 126, 109, 58, 8, 17]
# Streaming preset: CN and IN weigh 1300 and US (365) follows CN.
STREAM_COUNTRY_CODES = ["CN", "US", "FR", "CA", "IN", "JM", "IE", "PK", "GB", "IL", "AU", "SG", "ES", "GE", "MX", "ET", "SA", "LB", "NL"]
STREAM_COUNTRY_WEIGHTS = [1300, 365, 67, 38, 1300, 3, 7, 212, 67, 9, 25, 6, 47, 83, 126, 109, 58, 8, 17]
# Device makers and product lines.
MANUFACTURERS = ["Delta corp", "Xyzzy Inc.", "Lakehouse Ltd", "Acme Corp", "Embanks Devices"]
PRODUCT_LINES = ["delta", "xyzzy", "lakehouse", "gadget", "droid"]
# Event kinds.
EVENT_TYPES = ["activation", "deactivation", "plan change", "telecoms activity", "internet activity", "device error"]
# Event-time range, on a one-minute grid.
EVENT_TS_BEGIN, EVENT_TS_END = "2020-01-01 01:00:00", "2020-12-31 23:59:00"

NESTED_TYPE = "struct<subfield1:int,subfield2:float,subfield3:string>"
ARRAY_TYPE = "array<int>"


def device_event_spec(rows: int = 100, devices: int = 100, partitions: int = 10, seed: int = 42,
                      streaming_countries: bool = False) -> GenerationSpec:
    """The nine-column device-event table: per-device attributes fixed by a hidden device key,
    per-row nested struct, array, event type and event time."""
    codes, weights = (
        (STREAM_COUNTRY_CODES, STREAM_COUNTRY_WEIGHTS) if streaming_countries else (COUNTRY_CODES, COUNTRY_WEIGHTS)
    )
    nested = lambda s: F.struct(
        F.floor(s.uniform("nestedColumn", 0) * 10).alias("subfield1"),
        s.uniform("nestedColumn", 1).alias("subfield2"),
        F.concat(F.lit("prefix_"), F.floor(s.uniform("nestedColumn", 2) * 100).cast("string")).alias("subfield3"),
    )
    array = lambda s: F.array(
        F.floor(s.uniform("arrayColumn", 0) * 10), F.floor(s.uniform("arrayColumn", 1) * 20), F.floor(s.uniform("arrayColumn", 2) * 30)
    )
    return (
        GenerationSpec(rows, partitions, seed)
        .hashed_key("internal_device_id", 0x1000000000000, devices, omit=True)
        .formatted("device_id", "0x%013x", "internal_device_id")
        .weighted_choice("country", codes, weights, "internal_device_id")
        .keyed_choice("manufacturer", MANUFACTURERS, "internal_device_id")
        .hashed_choice("line", PRODUCT_LINES, "manufacturer", omit=True)
        .expression("nestedColumn", nested, NESTED_TYPE)
        .expression("arrayColumn", array, ARRAY_TYPE)
        .int_range("model_ser", 1, 11, "device_id", omit=True)
        .expression("model_line", "concat(line, '#', model_ser)")
        .random_choice("event_type", EVENT_TYPES)
        .timestamp_grid("event_ts", EVENT_TS_BEGIN, EVENT_TS_END, 60)
    )
