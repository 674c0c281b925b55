"""Reconciliation jobs: compare the actual booking table with the expected one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import compare
from tidewater.operators.pairing import pair_by_content
from tidewater.plans.workspace import input_table


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return input_table(spark, data_dir, "amounts_expected"), input_table(spark, data_dir, "amounts_actual")


def reconcile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct booking rows whose count differs between expected and actual."""
    e, a = _pair(spark, data_dir)
    return compare.diff_exact(e, a)


def _tolerant(spark: SparkSession, data_dir: str, rtol: float, atol: float) -> DataFrame:
    e, a = _pair(spark, data_dir)
    return compare.reconcile_by_key(e, a, "id", "amount", rtol, atol, exact=("units", "booked_ts"))


def reconcile_tolerant(spark: SparkSession, data_dir: str, rtol: float = 1e-5, atol: float = 1e-8) -> DataFrame:
    """Booking ids missing, extra, duplicated or changed beyond a float tolerance."""
    out = _tolerant(spark, data_dir, rtol, atol).where(F.col("status") != "equal")
    return out.select("id", "status", "expected_amount", "actual_amount", "expected_units", "actual_units")


def reconcile_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking ids per reconciliation status, every status listed."""
    return compare.status_summary(_tolerant(spark, data_dir, 1e-5, 1e-8))


def schema_equality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field paths whose presence, position or type differs between the two booking tables."""
    e, a = _pair(spark, data_dir)
    return compare.schema_diff_frame(spark, e, a)


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, units and finite amounts per UTC day on both booking tables."""
    e, a = _pair(spark, data_dir)
    return compare.daily_totals(e, a)


def pair_unmatched_bookings(spark: SparkSession, data_dir: str, rtol: float = 1e-5, atol: float = 1e-8) -> DataFrame:
    """Bookings without a partner by id, paired by time, units and amount where that leaves one choice."""
    return pair_by_content(*_pair(spark, data_dir), rtol=rtol, atol=atol)
