"""Normalisers for the dirty categorical columns of device events.

Raw values arrive with padding, mixed case and empty strings; reports group on these normal
forms so that ``' fr'``, ``'FR'`` and ``'Fr '`` count as one country.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import WHITESPACE_CLASS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, CR, LF, VT, FF); NULL stays NULL."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def norm_device(c: Column | str = "device_id") -> Column:
    """Device key: trimmed and lower-cased device id."""
    return F.lower(strip_ws(c))


def norm_country(c: Column | str = "country") -> Column:
    """Country code trimmed and upper-cased; the empty string becomes NULL."""
    v = F.upper(strip_ws(c))
    return F.when(v != F.lit(""), v)


def norm_event_type(c: Column | str = "event_type") -> Column:
    """Event type trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def norm_manufacturer(c: Column | str = "manufacturer") -> Column:
    """Manufacturer trimmed, inner runs of white space collapsed, lower-cased."""
    return F.lower(F.regexp_replace(strip_ws(c), f"{WHITESPACE_CLASS}+", " "))
