"""Jobs of the layered refinement and its quality rules.

Each job takes a Spark session and the folder holding the raw input tables
(``<data_dir>/<table>.parquet``), writes its tables into a fresh workspace and returns its
result as a DataFrame.
"""

from __future__ import annotations

from collections import Counter

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import layers
from tidewater.operators.quality import (
    apply_rules,
    apply_rules_compound,
    apply_rules_mapped,
    rule_status,
    load_rules,
    resolve_rules,
    rules_for_tag,
)
from tidewater.operators.refine import (
    BRONZE_TABLE,
    GOLD_RULES_INLINE,
    GOLD_STAGE,
    SILVER_RULES_INLINE,
    SILVER_STAGE,
    project_gold,
    project_silver,
)
from tidewater.operators.rule_suggestions import suggest_rules
from tidewater.plans.pipeline import materialize_stage, refine_inline, refine_stored, report_frame
from tidewater.plans.workspace import Workspace, destination, input_table
from tidewater.sources.tables import (
    create_table,
    create_table_if_absent,
    overwrite_table,
    register_parquet_table,
)

log = logging.getLogger(__name__)

RULES_TABLE = "quality_rules"


def _events_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/device_events.parquet"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_table(spark, data_dir, "device_events")


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_table(spark, data_dir, RULES_TABLE)


def stored_presets(events: DataFrame, rules_table: DataFrame):
    """Applicable stored rules for silver and gold, resolved against each stage's columns."""
    stored = load_rules(rules_table, [SILVER_STAGE.name, GOLD_STAGE.name])
    silver_cols = project_silver(events)
    s_rules, s_checks = resolve_rules(silver_cols, stored[SILVER_STAGE.name], SILVER_STAGE.name)
    g_rules, g_checks = resolve_rules(project_gold(silver_cols), stored[GOLD_STAGE.name], GOLD_STAGE.name)
    return s_rules, g_rules, s_checks + g_checks


def refine_silver_inline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver from device events with the inline ``valid_id`` rule, written with its comment."""
    ws = Workspace.fresh(spark, "silver")
    result = materialize_stage(ws, SILVER_STAGE, _events(spark, data_dir))
    return spark.table(result.table)


def refine_gold_inline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver then gold with the inline rules; returns the gold table."""
    ws = Workspace.fresh(spark, "gold")
    _, gold = refine_inline(ws, _events(spark, data_dir))
    return spark.table(gold.table)


def refresh_gold_stored_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver then gold with rules read from the rules table by tag; skipped rows are logged."""
    ws = Workspace.fresh(spark, "stored")
    results = refine_stored(ws, _events(spark, data_dir), _rules(spark, data_dir))
    for res in results:
        for chk in res.skipped:
            log.warning("stage %s skipped rule %r: %s", res.stage.name, chk.name, chk.reason)
    return spark.table(results[-1].table)


def rule_report_inline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed rows per stage and inline rule, counted during the stage writes."""
    ws = Workspace.fresh(spark, "report")
    results = refine_inline(ws, _events(spark, data_dir), count_rules=True)
    return report_frame(spark, results).select("stage", "rule", "evaluated", "passed", "failed")


def rule_report_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed rows per applicable stored rule row, counted during the stage writes."""
    ws = Workspace.fresh(spark, "report_stored")
    results = refine_stored(ws, _events(spark, data_dir), _rules(spark, data_dir), count_rules=True)
    tags = {"silver": SILVER_STAGE.name, "gold": GOLD_STAGE.name}
    report = report_frame(spark, results)
    tag = F.when(F.col("stage") == "silver", F.lit(tags["silver"])).otherwise(F.lit(tags["gold"]))
    return report.select(
        tag.alias("tag"), F.col("rule").alias("name"), "constraint", "evaluated", "passed", "failed"
    )


def quarantine_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device events that do not reach gold, with the stage and rules that dropped them;
    written as a quarantine table beside gold."""
    ws = Workspace.fresh(spark, "quarantine")
    events = _events(spark, data_dir)
    refine_inline(ws, events)
    q = layers.quarantine(events, SILVER_RULES_INLINE, GOLD_RULES_INLINE)
    overwrite_table(q, ws.table("iot_events_quarantine"), ws.table_path("iot_events_quarantine"),
                    "device events dropped by a quality rule")
    return ws.read("iot_events_quarantine")


def apply_rule_set(spark: SparkSession, data_dir: str, rules: dict[str, str] | None = None,
                   spelling: str = "mapped") -> DataFrame:
    """Device events for which every rule of a name -> SQL mapping is TRUE.

    ``spelling`` picks one of three equivalent forms: 'stacked' (one filter per rule),
    'compound' (one AND-ed rule) or 'mapped' (one predicate from the mapping)."""
    rules = {**SILVER_RULES_INLINE, **GOLD_RULES_INLINE} if rules is None else rules
    events = _events(spark, data_dir)
    fn = {"stacked": apply_rules, "compound": apply_rules_compound, "mapped": apply_rules_mapped}[spelling]
    return fn(events, rules)


def silver_inline_vs_stored_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows whose count differs between the inline and the stored silver rules."""
    events = _events(spark, data_dir)
    s_rules, _, _ = stored_presets(events, _rules(spark, data_dir))
    return layers.compare_silver_presets(events, SILVER_RULES_INLINE, s_rules)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows reaching each layer under the inline and stored presets, in one scan."""
    events = _events(spark, data_dir)
    s_rules, g_rules, _ = stored_presets(events, _rules(spark, data_dir))
    return layers.layer_counts(
        events, {"inline": (SILVER_RULES_INLINE, GOLD_RULES_INLINE), "stored": (s_rules, g_rules)}
    )


def seed_quality_rules(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Seed the rules table that ``table`` names from the given rule rows once; an existing table is
    left untouched."""
    name, path = destination(spark, "seed", RULES_TABLE, table)
    create_table_if_absent(_rules(spark, data_dir), name, path)
    return spark.table(name)


def rules_for_tag_job(spark: SparkSession, data_dir: str, tag: str = SILVER_STAGE.name) -> DataFrame:
    """The stored rules of one dataset tag, flagging repeated names."""
    return rules_for_tag(_rules(spark, data_dir), tag)


# Datasets a rule tag may name, with the columns each offers to its rules.
def _tag_datasets(events: DataFrame) -> dict[str, DataFrame]:
    silver = project_silver(events)
    return {BRONZE_TABLE: events, SILVER_STAGE.name: silver, GOLD_STAGE.name: project_gold(silver)}


def validate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored rule row with a ``status`` that tells whether it can be applied to the dataset its
    tag names.  Only the rule rows and the datasets' schemas are inspected; no data is read."""
    datasets = _tag_datasets(_events(spark, data_dir))
    return validate_rules(_rules(spark, data_dir), datasets)


def validate_rules(rules: DataFrame, datasets: dict[str, DataFrame]) -> DataFrame:
    """Rule rows (tag, name, constraint) with the ``status`` of each."""
    rows = [(r["tag"], r["name"], r["constraint"]) for r in rules.select("tag", "name", "constraint").collect()]
    times = Counter((tag, name) for tag, name, _ in rows)
    checked = [(t, n, c, rule_status(datasets.get(t), n, c, times[t, n] > 1)) for t, n, c in rows]
    return rules.sparkSession.createDataFrame(checked, "tag string, name string, constraint string, status string")


def materialize_stage_with_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver recomputed in full from a named upstream table and replaced, twice; the comment
    is set after each replace."""
    ws = Workspace.fresh(spark, "materialize")
    register_parquet_table(spark, ws.table(BRONZE_TABLE), _events_path(data_dir))
    for _ in range(2):
        result = materialize_stage(ws, SILVER_STAGE, ws.read(BRONZE_TABLE))
    return spark.table(result.table)


def suggest_quality_rules(spark: SparkSession, data_dir: str, share: float = 0.95) -> DataFrame:
    """Rules for bronze that at least ``share`` of the landed events keep, to choose from for the stored rules."""
    return suggest_rules(_events(spark, data_dir), BRONZE_TABLE, share)


def create_table_fail_if_exists(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Create a named table from device events; fails, touching nothing, if the name is taken."""
    name, path = destination(spark, "create", "device_events", table)
    create_table(_events(spark, data_dir), name, path)
    return spark.table(name)


def events_for_country(spark: SparkSession, data_dir: str, code: str = "FR") -> DataFrame:
    """Device events of one country code, selected with SQL over the named table; the code is
    passed as a parameter, compared exactly."""
    ws = Workspace.fresh(spark, "country")
    name = ws.table("device_events")
    register_parquet_table(spark, name, _events_path(data_dir))
    return spark.sql(f"SELECT * FROM {name} WHERE country = :code", args={"code": code})
