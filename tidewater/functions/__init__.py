"""Column expressions used across the library; all are built-in Spark functions (JVM side)."""

from tidewater.functions.normalize import (
    norm_country,
    norm_device,
    norm_event_type,
    norm_manufacturer,
    strip_ws,
)
from tidewater.functions.text import collapse_whitespace, remove_extra_spaces
from tidewater.functions.timeutil import utc_date, utc_hour

__all__ = [
    "collapse_whitespace",
    "norm_country",
    "norm_device",
    "norm_event_type",
    "norm_manufacturer",
    "remove_extra_spaces",
    "strip_ws",
    "utc_date",
    "utc_hour",
]
