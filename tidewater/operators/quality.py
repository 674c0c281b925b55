"""Named SQL data-quality rules.

A rule is a name and a SQL boolean expression.  A row survives a rule set only when every rule
is TRUE; FALSE and NULL both drop it.  Rules are applied as ordinary ``where`` clauses so that
Catalyst fuses them with the surrounding projection and pushes what it can into the scan.

Rules can be written inline (a mapping) or kept in a rules table of ``(tag, name, constraint)``
rows, where the tag is the name of the dataset the rule belongs to.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """One named constraint; ``name`` may be None for rule rows stored without a name."""

    name: str | None
    constraint: str

    def column(self) -> Column:
        return F.expr(self.constraint)


RuleSpec = Mapping[str, str] | Sequence[Rule]


def as_rules(rules: RuleSpec) -> list[Rule]:
    if isinstance(rules, Mapping):
        return [Rule(n, c) for n, c in rules.items()]
    return list(rules)


def _enclosed(constraint: str) -> str:
    """A constraint to be joined with others.  The line end closes a comment that it may end with."""
    return f"({constraint}\n)"


def apply_rules(df: DataFrame, rules: RuleSpec) -> DataFrame:
    """Keep rows for which every rule is TRUE; an empty rule set keeps every row.

    Each rule becomes its own ``where``; Catalyst combines adjacent filters into one, and a bare
    rule (no ``coalesce``) keeps predicate pushdown into Parquet scans.  ``where`` already drops
    rows whose condition is NULL.
    """
    for rule in as_rules(rules):
        df = df.where(rule.column())
    return df


def apply_rules_compound(df: DataFrame, rules: RuleSpec) -> DataFrame:
    """Same rows as :func:`apply_rules`, written as one AND-ed SQL rule."""
    rs = as_rules(rules)
    if not rs:
        return df
    return df.where(" AND ".join(_enclosed(r.constraint) for r in rs))


def apply_rules_mapped(df: DataFrame, rules: RuleSpec) -> DataFrame:
    """Same rows as :func:`apply_rules`, as one predicate built from a name -> SQL mapping."""
    rs = as_rules(rules)
    if not rs:
        return df
    return df.where(reduce(lambda a, b: a & b, [r.column() for r in rs]))


def observe_rules(df: DataFrame, rules: RuleSpec, label: str) -> tuple[DataFrame, Observation]:
    """Attach counters to ``df`` that are filled in while the plan runs (for example during a
    table write): ``evaluated`` rows and ``passed_<i>`` per rule.  No extra pass over the data.
    """
    obs = Observation(label)
    metrics = [F.count(F.lit(1)).alias("evaluated")]
    for i, r in enumerate(as_rules(rules)):
        metrics.append(F.count_if(F.coalesce(r.column(), F.lit(False))).alias(f"passed_{i}"))
    return df.observe(obs, *metrics), obs


def report_from_observation(stage: str, rules: RuleSpec, obs: Observation) -> list[tuple]:
    """``(stage, rule, constraint, evaluated, passed, failed)`` rows from filled counters."""
    values = obs.get
    evaluated = int(values["evaluated"])
    rows = []
    for i, r in enumerate(as_rules(rules)):
        passed = int(values[f"passed_{i}"])
        rows.append((stage, r.name, r.constraint, evaluated, passed, evaluated - passed))
    return rows


def rule_report(df: DataFrame, rules: RuleSpec, stage: str) -> DataFrame:
    """Rows evaluated, passed and failed per rule of one stage, in a single aggregation pass."""
    rs = as_rules(rules)
    aggs = [F.count(F.lit(1)).alias("evaluated")] + [
        F.count_if(F.coalesce(r.column(), F.lit(False))).alias(f"p{i}") for i, r in enumerate(rs)
    ]
    totals = df.agg(*aggs)
    per_rule = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).cast("string").alias("rule"),
                    F.lit(r.constraint).alias("constraint"),
                    F.col(f"p{i}").alias("passed"),
                )
                for i, r in enumerate(rs)
            ]
        )
    )
    return totals.select(F.lit(stage).alias("stage"), "evaluated", per_rule).select(
        "stage",
        "rule",
        "constraint",
        F.col("evaluated").cast("long").alias("evaluated"),
        F.col("passed").cast("long").alias("passed"),
        (F.col("evaluated") - F.col("passed")).cast("long").alias("failed"),
    )


# --------------------------------------------------------------------------- rules tables


def rules_for_tag(rules_table: DataFrame, tag: str) -> DataFrame:
    """Rule rows whose tag equals ``tag`` exactly (case, spaces and quotes count).

    The tag is compared as a value, never spliced into SQL text.  ``duplicate_name`` marks rows
    whose non-NULL name occurs more than once under the tag.
    """
    rows = rules_table.where(F.col("tag") == F.lit(tag))
    per_name = Window.partitionBy("name")
    return rows.select(
        "name",
        "constraint",
        (F.col("name").isNotNull() & (F.count(F.lit(1)).over(per_name) > 1)).alias("duplicate_name"),
    )


@dataclass(frozen=True)
class RuleCheck:
    tag: str | None
    name: str | None
    constraint: str | None
    applicable: bool
    reason: str | None


def check_rule(df: DataFrame, constraint: str | None) -> str | None:
    """Why ``constraint`` cannot be applied to ``df``, or None when it can.

    The check only analyses the expression against ``df``'s schema; no data is read.
    """
    if constraint is None:
        return "constraint is NULL"
    try:
        dtype = df.select(F.expr(constraint).alias("r")).schema["r"].dataType
        df.where(_enclosed(constraint)).schema  # an aggregate or a named expression is a boolean too, but can't filter rows
    except ParseException as exc:
        return f"does not parse: {str(exc).splitlines()[0][:200]}"
    except AnalysisException as exc:
        return f"does not resolve: {str(exc).splitlines()[0][:200]}"
    except Exception as exc:
        return f"invalid: {str(exc).splitlines()[0][:200]}"
    if not isinstance(dtype, T.BooleanType):
        return f"not a boolean expression ({dtype.simpleString()})"
    return None


def rule_status(df: DataFrame | None, name: str | None, constraint: str | None, repeated: bool) -> str:
    """The first that holds: ``unknown_tag`` (no dataset), ``null_name``, ``null_constraint``,
    ``parse_error`` (not one valid boolean expression), ``unknown_column``, ``duplicate_name``, ``ok``."""
    if df is None:
        return "unknown_tag"
    if name is None:
        return "null_name"
    if constraint is None:
        return "null_constraint"
    if check_rule(df, constraint) is not None:
        try:
            df.select(F.expr(constraint)).schema  # a filter could still see columns that df has dropped
        except AnalysisException as exc:
            if (exc.getCondition() or "").startswith(("UNRESOLVED_COLUMN", "FIELD_NOT_FOUND")):
                return "unknown_column"
        return "parse_error"
    return "duplicate_name" if repeated else "ok"


def load_rules(rules_table: DataFrame, tags: Sequence[str]) -> dict[str, list[tuple[str | None, str | None]]]:
    """The ``(name, constraint)`` rows of each tag.  All come from one read of the table, so an edit
    made meanwhile reaches every tag or none; only these tags' few rule rows reach the driver."""
    rows = rules_table.where(F.col("tag").isin(*tags)).select("tag", "name", "constraint").collect()
    return {tag: [(r["name"], r["constraint"]) for r in rows if r["tag"] == tag] for tag in tags}


def resolve_rules(
    df: DataFrame, rule_rows: Iterable[tuple[str | None, str | None]], tag: str | None = None
) -> tuple[list[Rule], list[RuleCheck]]:
    """Split stored rule rows into rules applicable to ``df`` and rows skipped with a reason.

    Rows sharing a name are all kept: every applicable constraint must hold.
    """
    applicable: list[Rule] = []
    checks: list[RuleCheck] = []
    for name, constraint in rule_rows:
        reason = check_rule(df, constraint)
        checks.append(RuleCheck(tag, name, constraint, reason is None, reason))
        if reason is None:
            applicable.append(Rule(name, constraint))
        else:
            log.warning("skipping rule %r (tag %r): %s", name, tag, reason)
    if not checks:
        log.warning("no rules stored for tag %r", tag)
    return applicable, checks


RULE_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("constraint", T.StringType()),
        T.StructField("applicable", T.BooleanType()),
        T.StructField("reason", T.StringType()),
    ]
)


def checks_frame(spark: SparkSession, checks: Iterable[RuleCheck]) -> DataFrame:
    return spark.createDataFrame(
        [(c.tag, c.name, c.constraint, c.applicable, c.reason) for c in checks], RULE_CHECK_SCHEMA
    )
