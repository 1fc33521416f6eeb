"""Column expressions shared by the jobs: time buckets, the rain flag and feed decoding."""

from pluvio.functions.time import (
    hour_start,
    micros_literal,
    month_start,
    timestamp_literal,
    utc_date,
)
from pluvio.functions.rain import RAIN_PATTERN, rain_flag

__all__ = [
    "RAIN_PATTERN",
    "hour_start",
    "micros_literal",
    "month_start",
    "rain_flag",
    "timestamp_literal",
    "utc_date",
]
