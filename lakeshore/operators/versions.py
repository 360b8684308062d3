"""Picking one row per key out of repeated and re-sent records.

All pickers are aggregations, not windows: Spark combines rows map-side
before the shuffle, so a key (or a pile of exact copies) holding a large
share of the input never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def latest_by_key(
    df: DataFrame,
    keys: str | Sequence[str],
    version: str = "dt_current_timestamp",
    tiebreak_smallest: Sequence[str | Column] = (),
) -> DataFrame:
    """One row per key: the greatest ``version``; ties go to the smallest tiebreak values.

    Rows that tie on everything are exact copies, so any of them may win.
    Column order of ``df`` is kept.
    """
    key_cols = _as_list(keys)
    others = [c for c in df.columns if c not in key_cols]
    preference = F.struct(
        (-F.col(version)).alias("v"),
        *[(F.col(c) if isinstance(c, str) else c).alias(f"t{i}") for i, c in enumerate(tiebreak_smallest)],
    )
    picked = df.groupBy(*key_cols).agg(F.min_by(F.struct(*others), preference).alias("_row"))
    return picked.select(*key_cols, "_row.*").select(*df.columns)


def one_per_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """One row per key where rows sharing a key are known to be identical copies."""
    return df.dropDuplicates(_as_list(keys))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats (a file that landed twice) count once."""
    return df.distinct()
