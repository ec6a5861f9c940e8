"""Time expressions on zone-less timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(moment: datetime | None) -> Column:
    """A zone-less time as written, whatever the zones of the machine and the session; NULL for None."""
    return F.lit(None if moment is None else moment.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 for a TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def seconds_crossed(start: Column, end: Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end``: 0.9 s to 1.1 s is 1, 1.1 s to 1.9 s is 0."""
    return F.floor(epoch_micros(end) / 1_000_000) - F.floor(epoch_micros(start) / 1_000_000)


def whole_seconds(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, rounded down."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / 1_000_000)
