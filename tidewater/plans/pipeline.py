"""The layered refresh: bronze -> silver -> gold, each a named, commented Parquet table.

Silver and gold are recomputed in full from their upstream table and replaced, so they can
always be rebuilt from bronze.  Rule counters are gathered while the stage is written
(``DataFrame.observe``), so reporting costs no extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.operators.quality import (
    Rule,
    RuleCheck,
    RuleSpec,
    apply_rules,
    as_rules,
    load_rules,
    observe_rules,
    report_from_observation,
    resolve_rules,
)
from tidewater.operators.refine import GOLD_STAGE, SILVER_STAGE, Stage
from tidewater.plans.workspace import Workspace
from tidewater.sources.tables import overwrite_table

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("constraint", T.StringType()),
        T.StructField("evaluated", T.LongType()),
        T.StructField("passed", T.LongType()),
        T.StructField("failed", T.LongType()),
    ]
)


@dataclass
class StageResult:
    stage: Stage
    table: str
    rules: list[Rule]
    report: list[tuple]
    skipped: list[RuleCheck]


def materialize_stage(
    ws: Workspace,
    stage: Stage,
    upstream: DataFrame,
    rules: RuleSpec | None = None,
    skipped: Sequence[RuleCheck] = (),
    count_rules: bool = False,
) -> StageResult:
    """Recompute ``stage`` from the whole ``upstream`` DataFrame and replace its table.

    ``upstream`` must not read the stage's own table.  The table comment is reapplied after
    every replace.  With ``count_rules`` the per-rule counts are observed during the write (no
    extra pass); the counters must see every input row, so rule filters are then not pushed
    into the upstream scan.
    """
    rs = as_rules(stage.rules if rules is None else rules)
    projected = stage.project(upstream)
    obs = None
    if count_rules and rs:
        projected, obs = observe_rules(projected, rs, f"{stage.name}-{ws.database}")
    table = ws.table(stage.name)
    overwrite_table(apply_rules(projected, rs), table, ws.table_path(stage.name), stage.comment)
    report = report_from_observation(stage.layer, rs, obs) if obs is not None else []
    return StageResult(stage, table, rs, report, list(skipped))


def refine_inline(ws: Workspace, bronze: DataFrame, count_rules: bool = False) -> list[StageResult]:
    """Silver then gold with the inline rule presets."""
    silver = materialize_stage(ws, SILVER_STAGE, bronze, count_rules=count_rules)
    gold = materialize_stage(ws, GOLD_STAGE, ws.spark.table(silver.table), count_rules=count_rules)
    return [silver, gold]


def refine_stored(ws: Workspace, bronze: DataFrame, rules_table: DataFrame,
                  count_rules: bool = False) -> list[StageResult]:
    """Silver then gold with each stage's rules, read once for the run from ``rules_table``.

    A stored rule row applies when its constraint is not NULL, parses, and uses only the stage's
    columns; other rows are skipped and reported.
    """
    results = []
    upstream = bronze
    stages = (SILVER_STAGE, GOLD_STAGE)
    stored = load_rules(rules_table, [stage.name for stage in stages])
    for stage in stages:
        applicable, checks = resolve_rules(stage.project(upstream), stored[stage.name], stage.name)
        skipped = [c for c in checks if not c.applicable]
        result = materialize_stage(ws, stage, upstream, applicable, skipped, count_rules=count_rules)
        results.append(result)
        upstream = ws.spark.table(result.table)
    return results


def report_frame(spark: SparkSession, results: Sequence[StageResult]) -> DataFrame:
    rows = [r for res in results for r in res.report]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def refresh_from_landing(ws: Workspace, landing_folder: str, root: str | None = None,
                         schema: T.StructType | None = None) -> list[StageResult]:
    """One triggered refresh: new landed files into bronze (append, each file once), then
    silver and gold recomputed from the whole bronze table with the inline rules, in that
    order, then stop.  A refresh without new files appends nothing and rebuilds the same
    silver and gold."""
    from tidewater.schemas import BRONZE_FROM_LINES, EVENT_RECORD
    from tidewater.streaming.ingest import ingest_landing_incremental

    spark = ws.spark
    bronze_path = ws.table_path("iot_events_bronze")
    ingest_landing_incremental(
        spark,
        landing_folder,
        bronze_path,
        ws.path("_checkpoints", "bronze"),
        ws.path("_schemas", "bronze"),
        schema=schema or EVENT_RECORD,
        root=root,
    )
    bronze = spark.read.schema(BRONZE_FROM_LINES).parquet(bronze_path)
    return refine_inline(ws, bronze)
