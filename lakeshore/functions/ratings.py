"""Which rating values count: the half-star scale from 0.5 to 5.0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid ratings: 0.5, 1.0, ..., 5.0.
VALID_RATINGS = tuple(x / 2 for x in range(1, 11))


def is_valid_rating(c: str | Column = "rating") -> Column:
    """True for a rating on the half-star scale; False for NULL or others."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.isin(list(VALID_RATINGS)), F.lit(False))
