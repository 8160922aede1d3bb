"""Time formats of the post log, and response latency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_TIME_FORMAT = "yyyy_MM_dd_HH_mm_ss"
"""Timestamp format of log lines and of batch (slot) names."""

_LOG_TIME_SHAPE = r"^[0-9]{4}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_log_time(text: Column | str) -> Column:
    """Parse ``yyyy_MM_dd_HH_mm_ss`` (UTC). Hour 24 means hour 00 of the next day.

    Anything else that is not a real date and time gives NULL.
    """
    c = _col(text)
    hour = F.substring(c, 12, 2)
    is_24 = hour == "24"
    as_00 = F.concat(F.substring(c, 1, 11), F.lit("00"), F.substring(c, 14, 6))
    parsed = F.try_to_timestamp(F.when(is_24, as_00).otherwise(c), F.lit(LOG_TIME_FORMAT))
    shifted = F.when(is_24, parsed + F.expr("INTERVAL 1 DAY")).otherwise(parsed)
    return F.when(c.rlike(_LOG_TIME_SHAPE), shifted)


def format_log_time(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy_MM_dd_HH_mm_ss`` in the session time zone (UTC)."""
    return F.date_format(_col(ts), LOG_TIME_FORMAT)


def latency_ms(asked_at: Column | str, answered_at: Column | str) -> Column:
    """Absolute difference in milliseconds: an answer dated before its question still counts."""
    return F.abs(F.unix_millis(_col(answered_at)) - F.unix_millis(_col(asked_at)))
