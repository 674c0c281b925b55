"""Source mixes near their targets, links between texts with odd ids, and references of small languages."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import languages, mixing, quality_rules, similarity_join


def test_sources_come_near_their_targets(spark):
    rng = np.random.default_rng(0)
    # Made-up texts with a few long ones, which independent draws would make or break a source by.
    sizes = np.minimum(rng.lognormal(4, 1.3, 4000), 5000).astype(int)
    docs = spark.createDataFrame([(i, "w " * int(n), f"s{i % 7}") for i, n in enumerate(sizes)], "doc_id long, text string, source string")
    first, again = (mixing.plan_mix(docs.repartition(n)).select("document.doc_id", "document.source", "size", "target", "copies") for n in (3, 5))
    sums = first.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(sums) == 7 and all(r["taken"] == pytest.approx(r["target"], rel=0.05) for r in sums)
    assert sorted(first.collect()) == sorted(again.collect())


def test_large_classes_are_drawn_near_their_due(spark, monkeypatch):
    monkeypatch.setattr(mixing, "COUNTED_CLASS", 10)
    docs = spark.createDataFrame([(i, "one two three", "ab"[i % 2]) for i in range(20_000)], "doc_id long, text string, source string")
    sums = mixing.plan_mix(docs).groupBy("document.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert all(r["taken"] == pytest.approx(r["target"], rel=0.05) for r in sums)


def test_links_through_shared_and_missing_ids(spark):
    words = [f"w{i}" for i in range(40)]
    first, middle, last = (" ".join([*words, *more]) for more in (["a", "b"], ["a", "c"], ["d", "c"]))
    other = " ".join(f"x{i}" for i in range(40))
    similarity = Fraction(9, 10)
    # The text between two others has no id.
    rows = [(1, first), (None, middle), (3, last), (9, other)]
    found = {r["doc_id"]: r["component_id"] for r in similarity_join.similar_components(spark.createDataFrame(rows, "doc_id long, text string"), ngram=1, similarity=similarity).collect()}
    assert found == {1: 1, None: 1, 3: 1, 9: 9}
    # One id stands for two texts, each like another one.
    rows = [(5, first), (5, other), (6, middle), (7, other + " y")]
    found = similarity_join.similar_components(spark.createDataFrame(rows, "doc_id long, text string"), ngram=1, similarity=similarity).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(5, 5), (6, 5), (7, 5)}


def test_a_languages_reference_grows_with_its_words(spark):
    plain = [(i, "the river and the stone of the light is that " * 20, "en") for i in range(60)]
    distances = []
    for n in (1, 40, 50, 60, 400):  # about 10,000 words lie between 50 and 60 texts of this length
        small = [(1000 + i, "UND DER MIT " * 60, "de") for i in range(n)]
        judged = quality_rules.judge_quality(spark.createDataFrame([*plain, *small], "doc_id long, text string, lang string"))
        distances.append(judged.where("doc_id = 1000").first()["distance"])
    assert distances == sorted(distances, reverse=True) and distances[1] - distances[3] < 0.1


def test_language_models_travel_as_plain_arrays(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "the river and the stone", "en"), (2, "der fluss und der stein", "de")], "doc_id long, text string, lang string")
    sent = []
    broadcast = type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sent.append(value) or broadcast(self, value))
    assert languages.identify_languages(docs, languages.fit_languages(docs)).count() == 2
    assert [type(x) for x in sent[0]] == [list, np.ndarray, np.ndarray]
