"""Row-level views of the layered refinement, computed in one pass over bronze.

These evaluate the silver and gold rules side by side on every bronze row instead of running
the stages one after another, so a quarantine, a layer count or a comparison of two rule
presets costs a single scan with no shuffle (or one aggregation for the counts).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.quality import Rule, RuleSpec, as_rules

ORIG = "_orig"


def _all(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, flags, F.lit(True))


def _flags(rules: list[Rule]) -> list[Column]:
    return [F.coalesce(r.column(), F.lit(False)) for r in rules]


def with_stage_columns(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the original row kept in ``_orig`` and the silver/gold columns beside it
    (``id`` as int, ``exp_id``), so silver and gold rules can be evaluated on the same row."""
    return bronze.select(
        F.struct(*[F.col(c) for c in bronze.columns]).alias(ORIG),
        F.col("id").try_cast("int").alias("id"),
        "nestedColumn",
        "country",
        "event_ts",
    ).withColumn("exp_id", F.exp(F.col("id")))


def quarantine(bronze: DataFrame, silver_rules: RuleSpec, gold_rules: RuleSpec) -> DataFrame:
    """Every bronze row that does not reach gold, unchanged, with ``dropped_at`` ('silver' or
    'gold') and ``failed_rules``: the names of that stage's rules that are FALSE or NULL,
    sorted.  Quarantine plus gold is exactly bronze."""
    s_rules, g_rules = as_rules(silver_rules), as_rules(gold_rules)
    staged = with_stage_columns(bronze)
    s_flags, g_flags = _flags(s_rules), _flags(g_rules)

    def failed(rules: list[Rule], flags: list[Column]) -> Column:
        names = F.array(*[F.when(~f, F.lit(r.name)) for r, f in zip(rules, flags)]) if rules else F.array().cast(
            "array<string>"
        )
        return F.array_sort(F.filter(names, lambda x: x.isNotNull()))

    s_ok, g_ok = _all(s_flags), _all(g_flags)
    out = staged.select(
        F.col(f"{ORIG}.*"),
        F.when(~s_ok, F.lit("silver")).when(~g_ok, F.lit("gold")).alias("dropped_at"),
        F.when(~s_ok, failed(s_rules, s_flags)).when(~g_ok, failed(g_rules, g_flags)).alias("failed_rules"),
    )
    return out.where(F.col("dropped_at").isNotNull())


def layer_counts(bronze: DataFrame, presets: dict[str, tuple[RuleSpec, RuleSpec]]) -> DataFrame:
    """Rows reaching bronze, silver and gold under each named ``(silver_rules, gold_rules)``
    preset, in one aggregation over bronze."""
    staged = with_stage_columns(bronze)
    aggs = [F.count(F.lit(1)).alias("bronze")]
    labels = []
    for i, (preset, (s, g)) in enumerate(presets.items()):
        s_ok = _all(_flags(as_rules(s)))
        g_ok = _all(_flags(as_rules(g)))
        aggs += [F.count_if(s_ok).alias(f"s{i}"), F.count_if(s_ok & g_ok).alias(f"g{i}")]
        labels.append(preset)
    totals = staged.agg(*aggs)
    rows = []
    for i, preset in enumerate(labels):
        rows += [
            F.struct(F.lit(preset).alias("preset"), F.lit("bronze").alias("layer"), F.col("bronze").alias("rows")),
            F.struct(F.lit(preset).alias("preset"), F.lit("silver").alias("layer"), F.col(f"s{i}").alias("rows")),
            F.struct(F.lit(preset).alias("preset"), F.lit("gold").alias("layer"), F.col(f"g{i}").alias("rows")),
        ]
    return totals.select(F.inline(F.array(*rows))).select(
        "preset", "layer", F.col("rows").cast("long").alias("rows")
    )


def compare_silver_presets(bronze: DataFrame, left_rules: RuleSpec, right_rules: RuleSpec,
                           left: str = "inline_count", right: str = "stored_count") -> DataFrame:
    """Distinct silver rows whose multiplicity differs between two silver rule presets.

    Equal silver rows pass or fail a preset together, so only rows on which the presets disagree
    are grouped (NULL equals NULL, NaN equals NaN) and shuffled.
    """
    staged = with_stage_columns(bronze)
    l_ok = _all(_flags(as_rules(left_rules)))
    r_ok = _all(_flags(as_rules(right_rules)))
    counts = staged.where(l_ok != r_ok).groupBy("id", "nestedColumn", "country", "event_ts").agg(
        F.count_if(l_ok).cast("long").alias(left), F.count_if(r_ok).cast("long").alias(right)
    )
    return counts.where(F.col(left) != F.col(right))
