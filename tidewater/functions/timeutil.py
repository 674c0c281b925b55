"""Time helpers that do not depend on the session time zone.

Timestamps are instants; these derive UTC calendar dates and hours from epoch microseconds so a
report gives the same groups whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(c: Column | str) -> Column:
    """Timestamp truncated to its UTC hour."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_text(c: Column | str) -> Column:
    """UTC date and time of a timestamp as text, down to microseconds.

    The clock time never becomes a timestamp of the session's zone, where it may not exist."""
    micros = F.unix_micros(_col(c))
    rest = F.pmod(micros, F.lit(MICROS_PER_SECOND))
    seconds = ((micros - rest) / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    clock = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)
    return F.concat(clock.cast("string"), F.lit("."), F.lpad(rest.cast("string"), 6, "0"))


def truncating_div(numerator: Column, divisor: int) -> Column:
    """Integer division rounding toward zero (``%`` keeps the dividend's sign, so the
    difference below is an exact multiple of ``divisor``)."""
    n = numerator.cast("long")
    return ((n - n % F.lit(divisor)) / F.lit(divisor)).cast("long")
