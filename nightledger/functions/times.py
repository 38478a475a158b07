"""Arithmetic on ``timestamp_ntz`` values. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# A midnight earlier than any valid date, so that offsets from it are positive.
_EPOCH_SQL = "timestamp_ntz'0000-12-31 00:00:00'"

MICROSECOND = timedelta(microseconds=1)


def date_literal(day: date | str) -> Column:
    return F.expr(f"date'{day}'")


def timestamp_literal(timestamp: date | str) -> Column:
    """Build a ``timestamp_ntz`` literal; a date is interpreted as midnight."""
    return F.expr(f"timestamp_ntz'{timestamp}'")


def interval_literal(duration: timedelta) -> Column:
    return F.expr(f"interval {duration // MICROSECOND} microseconds")


def day_of(col_name: str) -> Column:
    return F.col(col_name).cast("date")


def to_ticks(timestamp: Column, resolution: timedelta = MICROSECOND) -> Column:
    """Return the number of whole ``resolution`` intervals between ``_EPOCH_SQL`` and ``timestamp``."""
    return F.call_function(
        "div", timestamp - F.expr(_EPOCH_SQL), interval_literal(resolution)
    )


def from_ticks(microseconds: Column) -> Column:
    """Convert ticks back to a timestamp; the inverse of ``to_ticks`` at its default resolution."""
    return F.expr(_EPOCH_SQL) + interval_literal(MICROSECOND) * microseconds


def is_expired(timestamp: Column, expiry_date: Column) -> Column:
    """Check whether a document has expired: true at any time after 00:00 on its expiry date."""
    return timestamp > expiry_date.cast("timestamp_ntz")


def format_timestamp_micros(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``.

    ``date_format`` would convert through the session time zone and shift times that fall in a DST gap.
    """
    text = timestamp.cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(
        F.concat(text, F.lit(".000000"))
    )
