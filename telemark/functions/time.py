"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def batch_of(ts: Column, seconds: int = 30) -> Column:
    """Start, in epoch seconds, of the ``seconds``-long interval holding ``ts``.

    Intervals are aligned to the Unix epoch, start inclusive, end exclusive.
    """
    return (F.floor(F.unix_micros(ts) / F.lit(seconds * _MICROS)) * F.lit(seconds)).cast("bigint")


def batch_start(batch: Column) -> Column:
    """The timestamp of a batch given in epoch seconds."""
    return F.timestamp_seconds(batch)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    hour = 3600 * _MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(hour)) * F.lit(hour))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * _MICROS)).cast("int"))
