"""Rankings: global top-k, top-k per group, dense positions and modal names.

Top-k plans as a partial per-partition top-k followed by a merge
(``TakeOrderedAndProject``); top-k per group lets Spark insert a partial
window group limit before the shuffle. Dense positions over a whole table
use a range-partitioned sort plus per-partition offsets, never a
single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import checkpoint_root

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (which must be total for a stable answer)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``; ranks have no gaps."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def sequence_number(df: DataFrame, order: Sequence[Column], name: str = "id") -> DataFrame:
    """Adds ``name`` = 1-based position of each row in ``order`` (1..n, no gaps).

    The sorted rows are checkpointed once, so the per-partition counts and
    the numbering see the same partitions; the offsets table has one row per
    partition, which bounds what is broadcast.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order).withColumn("_seq_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_seq_mid"), _ROW_BITS)
    counts = sorted_rows.groupBy(part.alias("_seq_part")).agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_seq_part", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_off"))
    numbered = sorted_rows.join(F.broadcast(offsets), part == F.col("_seq_part"))
    position = F.col("_seq_off") + F.col("_seq_mid").bitwiseAND(F.lit(_ROW_MASK)) + 1
    return numbered.select(*df.columns, position.cast("bigint").alias(name))


def modal_value(
    df: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Per key, the most frequent non-null ``value``; ties go to the smallest."""
    counted = (
        df.select(*keys, value.alias("_mode_v"))
        .filter(F.col("_mode_v").isNotNull())
        .groupBy(*keys, "_mode_v")
        .agg(F.count(F.lit(1)).alias("_mode_n"))
    )
    return counted.groupBy(*keys).agg(
        F.min_by("_mode_v", F.struct((-F.col("_mode_n")).alias("n"), F.col("_mode_v").alias("v"))).alias(name)
    )
