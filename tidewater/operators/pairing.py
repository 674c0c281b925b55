"""Pairing rows of two tables by content where their ids don't match."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.compare import _amounts_agree, require_same_schema
from tidewater.session import materialize


def _cell(amount: Column, rtol: float, atol: float) -> Column:
    """Amounts within the tolerance lie in the same cell or in neighbouring ones.

    Cells are as wide as the tolerance, which grows with the amount, so they follow its logarithm."""
    scaled = F.signum(amount) * F.log1p(F.abs(amount) * (rtol / atol)) / rtol
    return F.when(F.abs(amount) < math.inf, F.floor(scaled * (1 - 2 * rtol - 1e-6)).cast("long")).otherwise(0)


def _left_over(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    return rows.join(other.select(key).distinct(), key, "left_anti")


def pair_by_content(expected: DataFrame, actual: DataFrame, key: str = "id", amount: str = "amount", ts: str = "booked_ts", units: str = "units", rtol: float = 1e-5, atol: float = 1e-8) -> DataFrame:
    """Distinct rows whose id the other table lacks, each exactly once: 'paired' with its partner when each is
    the other's only candidate, 'unpaired' without candidate, else 'ambiguous'.

    Candidates have the same time and units, and amounts that agree within ``atol + rtol * |expected|``.  Rows
    with equal content are compared once, and amounts only with those in neighbouring cells, so a time at
    which very many rows were booked is spread over many tasks."""
    require_same_schema(expected, actual)
    e, a = expected.distinct(), actual.distinct()
    content = [ts, units, amount]
    sides = {name: materialize(_left_over(rows, other, key).select(key, *content), f"left-over-{name}") for name, rows, other in (("e", e, a), ("a", a, e))}

    def groups(name: str) -> DataFrame:
        value = F.col(amount)
        own = sides[name].groupBy(*content).agg(F.count("*").alias("n"), F.first(key).alias(key))
        kind = F.when(value.isNull(), "null").when(F.isnan(value), "nan").when(F.abs(value) == math.inf, "infinite").otherwise("number")
        return own.withColumns({"kind": kind, "cell": F.coalesce(_cell(value, rtol, atol), F.lit(0))})

    near = groups("e").withColumn("cell", F.explode(F.array(*[F.col("cell") + d for d in (-1, 0, 1)]))).alias("e")
    same = [F.col(f"e.{c}") == F.col(f"a.{c}") for c in (ts, units, "kind", "cell")]
    pairs = near.join(groups("a").alias("a"), same).where(_amounts_agree(F.col(f"a.{amount}"), F.col(f"e.{amount}"), rtol, atol))
    of = lambda side: Window.partitionBy(*[f"{side}.{c}" for c in content])
    only = (F.sum("a.n").over(of("e")) == 1) & (F.sum("e.n").over(of("a")) == 1)
    row = lambda side: F.struct(*[F.col(f"{side}.{c}").alias(c) for c in (key, *content)]).alias(f"{side}_row")
    pairs = materialize(pairs.select(row("e"), row("a"), only.alias("only")), "candidates")

    columns = [(side, c) for c in (key, amount, units) for side in ("expected", "actual")]
    paired = pairs.where("only").select(
        F.lit("paired").alias("status"), f"e_row.{ts}", *[F.col(f"{side[0]}_row.{c}").alias(f"{side}_{c}") for side, c in columns]
    )

    def others(own: str) -> DataFrame:
        """Rows of one side without a partner; all rows of the same content share their fate."""
        met = pairs.groupBy(*[F.col(f"{own}_row.{c}").alias(f"_{c}") for c in content]).agg(F.bool_or("only").alias("only"))
        rows = sides[own].join(met, reduce(operator.and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in content]), "left")
        value = lambda side, c: F.col(c) if side[0] == own else F.lit(None).cast(expected.schema[c].dataType)
        status = F.when(F.col("only").isNull(), "unpaired").otherwise("ambiguous").alias("status")
        return rows.where("only is null or not only").select(status, ts, *[value(side, c).alias(f"{side}_{c}") for side, c in columns])

    return paired.unionByName(others("e")).unionByName(others("a"))
