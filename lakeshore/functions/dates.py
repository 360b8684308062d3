"""Parsing of the lake's date texts.

Dates arrive as text 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD'. Anything else,
and any text naming a day or time that does not exist (February 30, month
13, hour 25), parses to NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: a date, optionally followed by one space and a time.
DATETIME_TEXT = r"^(\d{4})-(\d{2})-(\d{2})( (\d{2}):(\d{2}):(\d{2}))?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_from_text(c: str | Column) -> Column:
    """timestamp_ntz of a date text; midnight for a bare date, NULL if invalid."""
    s = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(s, DATETIME_TEXT, i).cast("int")

    has_time = F.regexp_extract(s, DATETIME_TEXT, 4) != ""
    hour = F.when(has_time, part(5)).otherwise(F.lit(0))
    minute = F.when(has_time, part(6)).otherwise(F.lit(0))
    second = F.when(has_time, part(7)).otherwise(F.lit(0))
    parsed = F.try_make_timestamp_ntz(
        part(1), part(2), part(3), hour, minute, second.cast("decimal(16,6)")
    )
    # Spark rolls second 60 over into the next minute; as text it names no real time.
    return F.when(s.rlike(DATETIME_TEXT) & (second < 60), parsed)


def date_from_text(c: str | Column) -> Column:
    """Calendar date of a date text; NULL when the date or time is impossible."""
    return timestamp_from_text(c).cast("date")


def is_valid_datetime_text(c: str | Column) -> Column:
    """True when the text names a real date (and time, if one is given)."""
    return F.coalesce(timestamp_from_text(c).isNotNull(), F.lit(False))
