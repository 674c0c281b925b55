"""Stream refinement: carry only new upstream rows through a stage, and keep rule metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.layers import with_stage_columns
from tidewater.operators.quality import RuleSpec, as_rules
from tidewater.operators.refine import GOLD_RULES_INLINE, SILVER_RULES_INLINE, Stage
from tidewater.streaming.io import append_parquet, for_each_batch, read_batches, write_batch_partition


def stream_stage(stream: DataFrame, stage: Stage, sink_path: str, checkpoint: str,
                 rules: RuleSpec | None = None, timeout_s: float | None = None) -> StreamingQuery:
    """Refine the new rows of an append-only upstream stream into ``sink_path``.

    The upstream must stay append-only: a replaced upstream table would be re-read in full."""
    return append_parquet(stage.apply(stream, rules), sink_path, checkpoint, timeout_s=timeout_s)


METRICS = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("evaluated", T.LongType()),
        T.StructField("passed", T.LongType()),
        T.StructField("failed", T.LongType()),
    ]
)


def batch_rule_counts(batch: DataFrame, silver_rules: RuleSpec = SILVER_RULES_INLINE,
                      gold_rules: RuleSpec = GOLD_RULES_INLINE) -> DataFrame:
    """Per (stage, rule) counts of one batch: silver rules on every row, gold rules on the
    silver survivors; FALSE and NULL count as failed."""
    s_rules, g_rules = as_rules(silver_rules), as_rules(gold_rules)
    staged = with_stage_columns(batch)
    s_flags = [F.coalesce(r.column(), F.lit(False)) for r in s_rules]
    s_ok = F.lit(True)
    for f in s_flags:
        s_ok = s_ok & f
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(s_ok).alias("ns")]
    aggs += [F.count_if(f).alias(f"s{i}") for i, f in enumerate(s_flags)]
    aggs += [F.count_if(s_ok & F.coalesce(r.column(), F.lit(False))).alias(f"g{i}") for i, r in enumerate(g_rules)]
    totals = staged.agg(*aggs)
    rows = [
        F.struct(F.lit("silver").alias("stage"), F.lit(r.name).alias("rule"), F.col("n").alias("evaluated"),
                 F.col(f"s{i}").alias("passed"))
        for i, r in enumerate(s_rules)
    ] + [
        F.struct(F.lit("gold").alias("stage"), F.lit(r.name).alias("rule"), F.col("ns").alias("evaluated"),
                 F.col(f"g{i}").alias("passed"))
        for i, r in enumerate(g_rules)
    ]
    return totals.select(F.inline(F.array(*rows))).select(
        "stage", "rule", F.col("evaluated").cast("long").alias("evaluated"), F.col("passed").cast("long").alias("passed"),
        (F.col("evaluated") - F.col("passed")).cast("long").alias("failed"),
    )


def stream_rule_metrics(stream: DataFrame, metrics_path: str, checkpoint: str,
                        timeout_s: float | None = None) -> StreamingQuery:
    """Keep per-batch rule counts while rows stream through silver and gold.  Each batch's
    counts replace that batch's partition, so replays never count a row twice."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch_rule_counts(batch), metrics_path, batch_id)

    return for_each_batch(stream, handle, checkpoint, timeout_s)


def read_rule_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Running totals per (stage, rule) over all processed batches."""
    batches = read_batches(spark, metrics_path, METRICS)
    return batches.groupBy("stage", "rule").agg(
        F.sum("evaluated").cast("long").alias("evaluated"),
        F.sum("passed").cast("long").alias("passed"),
        F.sum("failed").cast("long").alias("failed"),
    )
