"""Word splitting and counting over text columns.

The split is a JVM-side regular expression; counting is a grouped count, so
frequent words are combined map-side (the combiner of a classic word count)
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions import split_words


def tokenize(df: DataFrame, column: str = "text", keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: ``keys``, 1-based ``position`` and ``token``."""
    return df.select(*keys, F.posexplode(split_words(column)).alias("_pos", "token")).select(
        *keys, (F.col("_pos") + 1).cast("int").alias("position"), "token"
    )


def word_count(df: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of each distinct word: ``word``, ``count``."""
    words = df.select(F.explode(split_words(column)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_lines(counts: DataFrame) -> DataFrame:
    """``word<TAB>count`` lines ordered by word (code-point order)."""
    return counts.orderBy("word").select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value"))
