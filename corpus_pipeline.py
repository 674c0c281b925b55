"""A corpus pipeline: documents as collected in, piece ids for training out.

Each stage takes what the stage before it kept, and its result is written to shared storage before the
next one starts, so a run survives lost executors and can be inspected stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import languages, mixing, pieces, quality_classifier, similarity_join
from tidewater.llm.storage import saved

#: Mean probability of the words' likeliest languages below which a text is in none.  A text in several
#: languages has no large share of any, but each of its words is surely in one.
LEAST_CERTAINTY = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sets ``lang`` to the language found in the text; texts in no language go."""
    model = languages.fit_languages(docs)
    found = docs.withColumn("_found", languages.language_of(docs["text"], model))
    kept = found.where((F.col("_found.lang") != languages.UNDETERMINED) & (F.col("_found.certainty") >= LEAST_CERTAINTY))
    return kept.withColumn("lang", F.col("_found.lang")).select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that neither their text nor their site speaks for."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_classifier.judge_documents(docs, labels).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar ones, and it once."""
    groups = similarity_join.similar_components(docs)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id is null").dropDuplicates(["text"]))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and thins documents until each source has its share of all words."""
    return mixing.mix_sources(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every text."""
    encoded = pieces.encode_pieces(docs.select("doc_id", "source", "lang", "text"))
    return encoded.select("doc_id", "source", "lang", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", identify_language),
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
