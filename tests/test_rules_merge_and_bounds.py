"""Rule statuses, interrupted merges, exact powers, and the bounds of samples and sketches."""

import pytest
from pyspark.sql import functions as F
from tidewater.operators import clusters, records, sketches
from tidewater.plans.refinement_jobs import validate_rules


def test_rule_statuses(spark):
    data = spark.createDataFrame([(1, "DE", 3)], "id long, country string, dropped long").select("id", "country")
    rules = [
        ("other", "a", "id > 0", "unknown_tag"), ("events", None, "id > 0", "null_name"), ("events", "b", None, "null_constraint"),
        ("events", "c", "id >", "parse_error"), ("events", "d", "id + 1", "parse_error"), ("events", "e", "max(id) > 5", "parse_error"),
        ("events", "f", "city = 'x'", "unknown_column"), ("events", "i", "dropped = 3", "unknown_column"), ("events", "g", "ID > 0", "duplicate_name"), ("events", "g", "id > 1", "duplicate_name"),
        ("events", "h", "country is not null", "ok"),
    ]
    table = spark.createDataFrame([r[:3] for r in rules], "tag string, name string, constraint string")
    assert [tuple(r) for r in validate_rules(table, {"events": data}).collect()] == rules


def test_interrupted_merge_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/merged"
    rows = lambda ids, value: spark.createDataFrame([(i, value) for i in ids], "id long, value long")
    records.merge_latest(spark, path, rows(range(50), 1), "id", ["value"], buckets=4)
    apply = records._apply_stage

    def fails(*args):
        raise RuntimeError("the cluster went away")

    monkeypatch.setattr(records, "_apply_stage", fails)
    with pytest.raises(RuntimeError):
        records.merge_latest(spark, path, rows(range(40, 60), 2), "id", ["value"])
    monkeypatch.setattr(records, "_apply_stage", apply)
    records.merge_latest(spark, path, rows([99], 3), "id", ["value"])
    found = {r["id"]: r["value"] for r in records.read_merged(spark, path).collect()}
    assert found == {i: 1 for i in range(40)} | {i: 2 for i in range(40, 60)} | {99: 3}


def test_interrupted_first_merge_is_begun_anew(spark, tmp_path):
    path = f"{tmp_path}/merged"
    batch = spark.createDataFrame([(i, i) for i in range(20)], "id long, value long")
    records.merge_latest(spark, path, batch, "id", ["value"], buckets=4)
    records._record_stage(spark, path, records.CREATING)  # as if the cluster had gone away meanwhile
    with pytest.raises(FileNotFoundError):
        records.read_merged(spark, path)
    records.merge_latest(spark, path, batch.where("id = 3"), "id", ["value"])
    assert [tuple(r) for r in records.read_merged(spark, path).select("id", "value").collect()] == [(3, 3)]


def test_merge_rewrites_only_buckets_that_change(spark, tmp_path):
    path = f"{tmp_path}/merged"
    files = lambda: {str(p.relative_to(path)) for p in (tmp_path / "merged").rglob("*.parquet")}
    batch = spark.createDataFrame([(i, 1) for i in range(50)], "id long, value long")
    records.merge_latest(spark, path, batch, "id", ["value"], buckets=4)
    before = files()
    records.merge_latest(spark, path, batch, "id", ["value"])
    assert files() == before
    records.merge_latest(spark, path, batch.where("id > 0").union(spark.createDataFrame([(0, 2)], batch.schema)), "id", ["value"])
    assert len({f.split("/")[0] for f in before - files()}) == 1
    found = {r["id"]: r["value"] for r in records.read_merged(spark, path).collect()}
    assert found == {0: 2} | {i: 1 for i in range(1, 50)}


def test_tables_that_do_not_name_their_hash_stay_whole(spark, tmp_path):
    path = f"{tmp_path}/merged"
    batch = spark.createDataFrame([(i, 1) for i in range(50)], "id long, value long")
    placed = batch.withColumn(records.BUCKET, F.pmod(F.xxhash64("id"), F.lit(4)).cast("int"))
    placed.write.partitionBy(records.BUCKET).parquet(path)
    spark.createDataFrame([(4,)], "buckets int").write.json(f"{path}__layout")
    records.merge_latest(spark, path, batch.withColumn("value", F.lit(2).cast("long")), "id", ["value"])
    assert sorted(tuple(r) for r in records.read_merged(spark, path).select("id", "value").collect()) == [(i, 2) for i in range(50)]


def test_equal_rows_are_drawn_one_by_one(spark):
    df = spark.range(1000).select(F.lit("DE").alias("country"), F.lit(1).alias("id"))
    n = sketches.stratified_sample(df, 0.1, seed=3).count()
    assert abs(n - 100) <= 4 * (1000 * 0.1 * 0.9) ** 0.5 + 1


def test_heavy_devices_on_an_even_tail(spark):
    df = spark.range(2_000_000, numPartitions=8).select(F.when(F.col("id") % 10 == 0, "hot").otherwise(F.concat(F.lit("d"), F.col("id") % 900)).alias("device_id"))
    exact = {r[0]: r[1] for r in df.groupBy("device_id").count().collect()}
    found = {r[0]: r[1] for r in sketches.heavy_hitters(df).collect()}
    assert "hot" in found and all(abs(n - exact[d]) <= 2000 for d, n in found.items())
    assert all(exact[d] >= 10_000 for d in found)


def test_every_event_type_has_a_share(spark):
    df = spark.createDataFrame([("d", "activation"), ("d", "reboot"), ("d", None), ("d", "Activation")], "device_id string, event_type string")
    (row,) = clusters.event_mix(df).collect()
    assert row["share_activation"] == 0.5 and row["share_other"] == 0.5
