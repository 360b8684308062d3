"""Prepares a text corpus for training, from raw documents to token ids.

Each stage takes the documents that the one before it kept and is stored
before the next one starts, so a run can be followed, and resumed, by stage.

Documents without text or with an empty one go in the first stage. Rows that
share an id and a text count as one document and stay or go together. An empty
table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import byte_bpe, decontamination, line_dedup, near_duplicates, quality
from lakeshore.llm.storage import stored


# Share of its text that a document must have for itself; the rest of a near copy is not worth keeping.
OWN_TEXT = 0.2


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, quality.trusted_documents(spark, root), lang_col="lang")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those with little else go."""
    rest = line_dedup.without_repeats(docs)
    own = F.coalesce(F.length("text") >= OWN_TEXT * F.col("n_chars"), F.lit(True))
    left = (F.col("deleted_lines") == 0) | (own & (F.btrim("text", F.lit(quality.SPACES)) != ""))
    length = F.when(F.col("deleted_lines") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return rest.filter(left).withColumn("n_chars", length.cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.clean(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def as_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of the documents, as little-endian unsigned 32-bit integers."""
    return byte_bpe.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
