"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def local_text(ts: Column, zone: str, pattern: str, session_zone: str) -> Column:
    """A timestamp rendered as wall-clock text in ``zone``, whatever the session zone.

    ``from_utc_timestamp`` moves the instant to the zone's wall clock as seen
    in UTC; ``to_utc_timestamp`` with the session zone then makes the session's
    rendering show that same wall clock.
    """
    return F.date_format(F.to_utc_timestamp(F.from_utc_timestamp(ts, zone), session_zone), pattern)
