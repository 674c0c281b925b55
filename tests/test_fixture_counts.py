"""Layer counts on the shared ``events`` table shaped into device events.

The shaping below builds test input only: every event becomes a device event whose country,
nested struct and device id are derived from its fields, so each rule drops some rows.  The
expected counts were computed independently with plain SQL in two engines.
"""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators import layers
from tidewater.operators.refine import GOLD_RULES_INLINE, SILVER_RULES_INLINE, refine_gold, refine_silver

STORED = ({"valid_id": "id IS NOT NULL AND id > 0"}, {"valid_country": "country IS NOT NULL"})

EXPECTED = {
    "sf0.001": dict(bronze=1000, silver=994, no_country=58, mexico=237, gold=757, infinite=224, silver_s=999, gold_s=941),
    "sf0.01": dict(bronze=10000, silver=9994, no_country=588, mexico=2485, gold=7509, infinite=6984, silver_s=9999, gold_s=9411),
}


def shaped_events(spark, folder):
    events = spark.read.parquet(os.path.join(folder, "events.parquet"))
    k = F.get_json_object("props", "$.k").cast("long")
    countries = F.array(*[F.lit(c) for c in ["MX", "CN", "IN", "FR", "GB"]])
    return events.select(
        F.col("event_id").alias("id"),
        F.format_string("0x%013x", F.lit(1 << 48) + F.col("user_id")).alias("device_id"),
        F.when(F.col("event_id") % 17 != 0, F.get(countries, (F.col("user_id") % 5).cast("int"))).alias("country"),
        F.lit("m").alias("manufacturer"),
        F.lit("x#1").alias("model_line"),
        "event_type",
        F.col("ts").cast("timestamp").alias("event_ts"),
        F.struct(
            (k % 10).alias("subfield1"), F.col("value").alias("subfield2"), F.concat(F.lit("prefix_"), k.cast("string")).alias("subfield3")
        ).alias("nestedColumn"),
        F.array(F.lit(1).cast("long")).alias("arrayColumn"),
        F.lit("/events").alias("source_file"),
        F.col("ts").cast("timestamp").alias("arrival_ts"),
    )


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_layer_counts_match_published_figures(spark, data_root, scale):
    want = EXPECTED[scale]
    bronze = shaped_events(spark, os.path.join(data_root, scale))
    silver = refine_silver(bronze)
    gold = refine_gold(silver)
    assert bronze.count() == want["bronze"]
    assert silver.count() == want["silver"]
    assert silver.where(F.col("country").isNull()).count() == want["no_country"]
    assert silver.where(~F.coalesce(F.col("country") != "MX", F.lit(False))).count() == want["mexico"]
    assert gold.count() == want["gold"]
    assert gold.where(F.col("id") > 709).count() == want["infinite"]
    assert gold.where(F.col("exp_id") == float("inf")).count() == want["infinite"]
    counts = {(r["preset"], r["layer"]): r["rows"] for r in layers.layer_counts(
        bronze, {"inline": (SILVER_RULES_INLINE, GOLD_RULES_INLINE), "stored": STORED}).collect()}
    assert counts[("stored", "silver")] == want["silver_s"] and counts[("stored", "gold")] == want["gold_s"]
    assert counts[("inline", "gold")] == want["gold"]
