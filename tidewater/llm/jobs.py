"""Jobs that apply the corpus operators to whole tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import languages, licenses, mixing, packing, pieces, quality_classifier, quality_rules, scoring, similarity_join


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    planned = mixing.plan_mix(_table(spark, data_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return planned.select("document.doc_id", "size", "source_size", "target", taken, "copies")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a tenth of them is held out of training."""
    return scoring.score_texts(_table(spark, data_dir, "documents"), _fold(10) != 0)


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text and its site."""
    judged = quality_classifier.judge_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.select("document.doc_id", "host_rate", "path_rate", "quality", "kept")


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    found = similarity_join.similar_components(_table(spark, data_dir, "documents"), ngram=3, similarity=Fraction(9, 10))
    return found.withColumnRenamed("n_items", "n_shingles")


def check_document_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules on the shape of every document."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    return pieces.piece_digests(_table(spark, data_dir, "documents"))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return licenses.license_report(licenses.scan_licenses(_table(spark, data_dir, "documents")))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of training."""
    docs = _table(spark, data_dir, "documents")
    model = languages.fit_languages(docs.where(F.coalesce(_fold(4) != 2, F.lit(True))))
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    return languages.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_words")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the token ids of every document stand in training sequences."""
    found = packing.token_pieces(_table(spark, data_dir, "documents"))
    ids = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(found.select("doc_id", "piece", "start", "length", ids))
