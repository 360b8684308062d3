"""Epoch integers of the landing feeds as timestamps.

Event times are epoch seconds and landing times epoch milliseconds, both UTC.
The conversions are pure arithmetic, so the session time zone never shifts
a value or an hour boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_HOUR = 3_600_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_timestamp(c: str | Column) -> Column:
    return F.timestamp_seconds(_col(c))


def epoch_millis_to_timestamp(c: str | Column) -> Column:
    return F.timestamp_millis(_col(c))


def hour_start_from_millis(c: str | Column) -> Column:
    """Start of the UTC hour holding an epoch-millisecond instant."""
    ms = _col(c)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MILLIS_PER_HOUR)))
