"""How the values of numeric columns are spread, kept as one small sketch per landing file.

Sketches of several files merge into one that is as exact as if it had seen
all values, so a new file costs only its own size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.merge import table_exists

FRACTIONS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# Sketches of this size are off by about 0.15 % of the values, far inside the 1 % that the report promises.
SKETCH_SIZE = 2000
_SKETCHES = "table string, column string, file string, sketch binary, n long"


def numeric_columns(rows: DataFrame) -> list[str]:
    return [name for name, kind in rows.dtypes if kind in ("bigint", "double")]


def column_sketches(rows: DataFrame, table: str, file_col: str | None = "landing_file") -> DataFrame:
    """One sketch for each numeric column and file of ``rows``; a table without files is one file."""
    file = F.col(file_col) if file_col else F.lit("")
    columns = numeric_columns(rows)
    sketches = [F.expr(f"kll_sketch_agg_double(CAST(`{c}` AS DOUBLE), {SKETCH_SIZE})").alias(f"s_{c}") for c in columns]
    by_file = rows.groupBy(file.alias("file")).agg(*sketches, *[F.count(c).alias(f"n_{c}") for c in columns])
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"s_{c}").alias("sketch"), F.col(f"n_{c}").alias("n")) for c in columns]
    return by_file.select(F.lit(table).alias("table"), "file", F.inline(F.array(*entries))).select("table", "column", "file", "sketch", "n")


def add_sketches(spark: SparkSession, rows: DataFrame, table: str, path: str, file_col: str | None = "landing_file") -> None:
    """Stores sketches of the files in ``rows`` that ``path`` does not know yet."""
    if table_exists(spark, path):
        known = spark.read.schema(_SKETCHES).parquet(path).filter(F.col("table") == table).select("file").distinct()
        file = F.col(file_col) if file_col else F.lit("")
        rows = rows.withColumn("_file", file).join(known.withColumnRenamed("file", "_file"), "_file", "left_anti").drop("_file")
    column_sketches(rows, table, file_col).write.mode("append").parquet(path)


def read_quantiles(spark: SparkSession, path: str, fractions: Sequence[float] = FRACTIONS) -> DataFrame:
    """``table``, ``column``, ``fraction``, ``values`` and ``value`` from the stored sketches.

    At most ``fraction`` of a column's values, give or take 1 %, are smaller
    than ``value``. A column without values has a null value.
    """
    # Sketches without values have nothing to merge, but keep their column in the report.
    merged = (
        spark.read.schema(_SKETCHES)
        .parquet(path)
        .groupBy("table", "column")
        .agg(F.expr("kll_merge_agg_double(sketch) FILTER (WHERE n > 0)").alias("sketch"), F.sum("n").alias("values"))
    )
    ranks = ", ".join(f"{fraction!r}D" for fraction in fractions)
    found = F.when(F.col("values") > 0, F.expr(f"kll_sketch_get_quantile_double(sketch, array({ranks}))"))
    rows = merged.select("table", "column", "values", found.alias("found"))
    entries = [F.struct(F.lit(f).alias("fraction"), F.get("found", F.lit(k)).alias("value")) for k, f in enumerate(fractions)]
    return rows.select("table", "column", "values", F.inline(F.array(*entries))).select("table", "column", "fraction", "values", "value")
