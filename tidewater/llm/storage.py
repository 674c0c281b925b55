"""Intermediate tables of corpus jobs, written to storage that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import fresh_path


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work root and return a plan that reads it back.

    Later steps then survive lost executors and never recompute what led here."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
