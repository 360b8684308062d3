"""End-to-end jobs: landing files in, curated tables, files and databases out.

Input and output locations are arguments. Jobs replace their outputs
rather than appending to them, so a rerun gives the same result, and they
retire inputs only after their outputs are written. Retiring records the
files in the job's ledger; the landing zone's own retention policy deletes
them, so a job never removes data it did not create.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.operators.conform import conform_to, require_conforming
from lakeshore.operators.joins import enrich_reviews, movie_ratings, rows_for_keys
from lakeshore.operators.merge import merge_into, read_table, table_exists
from lakeshore.operators.relational import project_business, row_count, sql_over_views
from lakeshore.operators.words import word_count as count_words
from lakeshore.plans.quality import build_profile
from lakeshore.schemas import (
    BUSINESSES,
    ENRICHED_REVIEWS,
    MEMBERS,
    MOVIES,
    RATINGS,
    REVIEWERS,
    REVIEWS,
    SERVING_BUSINESS,
)
from lakeshore.session import fresh_dir, join_path
from lakeshore.sinks import jdbc
from lakeshore.sinks.files import write_counts, write_csv, write_table_files
from lakeshore.sources import raw
from lakeshore.sources.files import file_manifest, read_csv, read_json_batches, read_json_lines, read_text
from lakeshore.streaming.ingest import landing_stream, record_schema, run_stream

ENRICHED_REVIEWS_SQL = """
SELECT u.user_id, u.name AS "user", u.average_stars AS user_avg_stars, u.useful AS user_useful,
       u.review_count AS user_review_count, u.yelping_since,
       b.business_id, b.name AS business, b.city, b.state, b.stars AS business_stars,
       b.review_count AS business_review_count, r.useful AS review_useful, r.stars AS review_stars, r.date
FROM reviews r
JOIN businesses b ON r.business_id = b.business_id
JOIN reviewers u ON r.user_id = u.user_id
"""

ENRICHED_REVIEW_COUNT_SQL = f"SELECT count(*) AS q FROM ({ENRICHED_REVIEWS_SQL})"

BUSINESS_TO_LAKEHOUSE_SQL = "SELECT business_id, name, city, state, stars, review_count FROM businesses"

WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM reviews
) WHERE word <> '' GROUP BY word
"""

SERVING_COLUMNS = ("id", "business_id", "name", "city", "state", "stars", "review_count")


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "json":
        return read_json_lines(spark, path, schema, source_column=None)
    return spark.read.schema(schema).format(fmt).load(path)


# Review ELT --------------------------------------------------------------------------


@dataclass
class ReviewEltResult:
    profile: DataFrame
    enriched: DataFrame


def review_elt_job(
    spark: SparkSession,
    reviews_path: str,
    businesses_path: str,
    reviewers_path: str,
    output_path: str | None = None,
    input_format: str = "json",
    output_format: str = "parquet",
    profile_path: str | None = None,
) -> ReviewEltResult:
    """Reads the three review-domain datasets with declared schemas, profiles
    them, and (when ``output_path`` is given) replaces the enriched reviews
    there. With ``profile_path`` the profile (dataset, column, position,
    type, rows) is written there too, replacing an earlier one. The profile
    costs one count per input, which Parquet answers from file footers."""
    reviews = _read(spark, reviews_path, REVIEWS, input_format)
    businesses = _read(spark, businesses_path, BUSINESSES, input_format)
    reviewers = _read(spark, reviewers_path, REVIEWERS, input_format)
    profile = build_profile({"reviewers": reviewers, "businesses": businesses, "reviews": reviews})
    enriched = enrich_reviews(reviews, businesses, reviewers)
    if profile_path is not None:
        profile.write.mode("overwrite").parquet(profile_path)
    if output_path is not None:
        write_table_files(enriched, output_path, output_format)
    return ReviewEltResult(profile, enriched)


def review_elt(spark: SparkSession, root: str) -> DataFrame:
    """Enriched reviews, written as Parquet and read back."""
    out = fresh_dir(spark, "review-elt")
    review_elt_job(
        spark,
        raw.table_path(root, "reviews"),
        raw.table_path(root, "businesses"),
        raw.table_path(root, "reviewers"),
        output_path=join_path(out, "enriched_reviews"),
        input_format="parquet",
        profile_path=join_path(out, "input_profile"),
    )
    return spark.read.schema(ENRICHED_REVIEWS).parquet(join_path(out, "enriched_reviews"))


def review_elt_profile(spark: SparkSession, root: str) -> DataFrame:
    """The report on its inputs that the review job stores beside the enriched reviews."""
    out = fresh_dir(spark, "review-elt")
    review_elt_job(
        spark,
        raw.table_path(root, "reviews"),
        raw.table_path(root, "businesses"),
        raw.table_path(root, "reviewers"),
        output_path=join_path(out, "enriched_reviews"),
        input_format="parquet",
        profile_path=join_path(out, "input_profile"),
    )
    report = spark.read.parquet(join_path(out, "input_profile"))
    return report.select("dataset", F.col("position").cast("int"), "column", "type", F.col("rows").cast("bigint"))


REVIEWS_BY_STATE_SQL = """
SELECT business.state AS state, count(*) AS reviews, avg(review.stars) AS avg_stars
FROM review
JOIN business ON review.business_id = business.business_id
JOIN user ON review.user_id = user.user_id
GROUP BY business.state
"""


def sql_over_datasets(
    spark: SparkSession, root: str, statement: str = REVIEWS_BY_STATE_SQL, datasets: dict[str, str] | None = None
) -> DataFrame:
    """Runs an analyst's statement over raw tables under names of their choice.

    ``datasets`` maps the names that ``statement`` uses to raw tables.
    """
    datasets = datasets or {"review": "reviews", "business": "businesses", "user": "reviewers"}
    return sql_over_views(spark, statement, **{name: raw.raw_table(spark, root, t) for name, t in datasets.items()})


def enriched_review_count(spark: SparkSession, root: str) -> DataFrame:
    """COUNT(*) of the enriched review join, which the review job reports
    after joining; computed without materializing the 15 columns."""
    result = review_elt_job(
        spark,
        raw.table_path(root, "reviews"),
        raw.table_path(root, "businesses"),
        raw.table_path(root, "reviewers"),
        input_format="parquet",
    )
    return row_count(result.enriched, "q")


def enriched_reviews_to_database_job(
    spark: SparkSession,
    enriched: DataFrame,
    url: str,
    table: str = "fact_reviews",
    properties=None,
    read_partitions: int = 8,
) -> DataFrame:
    """Replaces the database table with the enriched reviews and reads it back.

    The read-back is split by ``user_review_count`` modulo
    ``read_partitions`` so it runs as that many parallel tasks.
    """
    jdbc.jdbc_overwrite(enriched, url, table, properties)
    back = jdbc.read_jdbc(
        spark, url, table, ENRICHED_REVIEWS.fieldNames(), properties,
        predicates=jdbc.modulo_predicates("user_review_count", read_partitions),
    )
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENRICHED_REVIEWS.fields])


def enriched_reviews_to_database(spark: SparkSession, root: str) -> DataFrame:
    """Enriched reviews published to an embedded database and read back."""
    result = review_elt_job(
        spark,
        raw.table_path(root, "reviews"),
        raw.table_path(root, "businesses"),
        raw.table_path(root, "reviewers"),
        input_format="parquet",
    )
    url = jdbc.embedded_derby_url(f"reviews_{uuid.uuid4().hex[:12]}")
    return enriched_reviews_to_database_job(spark, result.enriched, url)


# Business curation to a serving database ----------------------------------------------


def _blank_to_null(column: str):
    return F.when(F.col(column) == "", F.lit(None)).otherwise(F.col(column))


def curate_business_rows(businesses: DataFrame, cap: int = 5000) -> DataFrame:
    """The first ``cap`` business rows in landing order, numbered 1.. densely.

    The first rows are found by a partial top-k in every task and a merge of
    at most ``cap`` rows per task; only those rows are then numbered. The
    cap bounds what one task holds, as it bounds the single curated file.
    """
    order = [F.col(c).asc_nulls_last() for c in ("dt_current_timestamp", "line_no", "landing_file", "business_id")]
    first = businesses.select(
        "business_id", "name", "city", "state", "stars", "review_count", "dt_current_timestamp", "line_no",
        "landing_file",
    ).orderBy(*order).limit(cap)
    numbered = first.withColumn("id", F.row_number().over(Window.orderBy(*order)))
    projected = numbered.select(
        F.col("id").cast("bigint").alias("id"),
        "business_id",
        _blank_to_null("name").alias("name"),
        _blank_to_null("city").alias("city"),
        _blank_to_null("state").alias("state"),
        "stars",
        "review_count",
    )
    # The serving table's types and NOT NULL key: a row that does not fit
    # fails the load, as the database insert would.
    return require_conforming(conform_to(projected, SERVING_BUSINESS, not_null=("id", "business_id")))


def serving_business_ddl(url: str, table: str) -> list[str]:
    text, number = jdbc.text_type(url), jdbc.decimal_type(url)
    return [
        f"DROP TABLE {table}",
        f"CREATE TABLE {table} (id BIGINT NOT NULL PRIMARY KEY, business_id {text} NOT NULL, "
        f"name {text}, city {text}, state {text}, stars {number}, review_count INTEGER)",
    ]


class CountMismatch(RuntimeError):
    """The serving table does not hold the rows of the curated file."""


@dataclass
class BusinessLoad:
    curated_csv: str
    served: DataFrame
    source_rows: int
    target_rows: int
    retired: DataFrame | None


def business_to_database_job(
    spark: SparkSession,
    landing_path: str,
    curated_csv_path: str,
    url: str,
    table: str = "business",
    cap: int = 5000,
    batch_size: int = 10,
    ledger_path: str | None = None,
    retire: bool = False,
    properties=None,
    read_partitions: int = 8,
) -> BusinessLoad:
    """Landing JSON -> capped projection -> one headered CSV -> recreated table.

    The table is dropped and recreated with its key and NOT NULL constraint,
    then loaded from the curated CSV in ``batch_size`` row batches. Row
    counts of file and table must match before any input is retired.
    """
    landed = read_json_lines(spark, landing_path, BUSINESSES, source_column="source_file")
    curated = curate_business_rows(landed, cap)
    write_csv(curated, curated_csv_path, header=True, single_file=True)
    from_file = read_csv(spark, curated_csv_path, schema=SERVING_BUSINESS)
    jdbc.execute_statements(spark, url, serving_business_ddl(url, table), properties)
    jdbc.jdbc_append(from_file, url, table, properties, batch_size=batch_size)
    source_rows = from_file.count()
    target_rows = jdbc.jdbc_row_count(spark, url, table, properties).first()["n"]
    if source_rows != target_rows:
        raise CountMismatch(f"curated file has {source_rows} rows, table {table} has {target_rows}")
    retired = None
    if retire and ledger_path is not None:
        retired = record_retired(spark, landed.select(F.col("source_file").alias("file")), ledger_path, "business_to_database")
    served = jdbc.read_jdbc(
        spark, url, table, SERVING_COLUMNS, properties,
        partition_column="id", lower_bound=1, upper_bound=max(target_rows, 1) + 1,
        num_partitions=max(1, min(read_partitions, target_rows)),
    )
    served = served.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SERVING_BUSINESS.fields])
    return BusinessLoad(curated_csv_path, served, source_rows, target_rows, retired)


def record_retired(spark: SparkSession, files: DataFrame, ledger_path: str, job: str) -> DataFrame:
    """Adds the files a job consumed to its ledger as retired, each file once."""
    new = files.distinct()
    if table_exists(spark, ledger_path):
        known = spark.read.parquet(ledger_path).filter(F.col("job") == job).select("file")
        new = new.join(known, "file", "left_anti")
    entries = new.select("file", F.lit(job).alias("job"), F.current_timestamp().alias("retired_at"))
    entries.write.mode("append").parquet(ledger_path)
    return spark.read.parquet(ledger_path)


def reconcile_counts_of(spark: SparkSession, curated_csv_path: str, url: str, table: str, properties=None) -> DataFrame:
    """One row: curated file rows, serving table rows, and whether they match.

    Both counts are single-row aggregates; they are combined by a
    conditional sum over their union, not a join.
    """
    source = read_csv(spark, curated_csv_path, schema=SERVING_BUSINESS).agg(F.count(F.lit(1)).alias("n"))
    target = jdbc.jdbc_row_count(spark, url, table, properties)
    tagged = source.select(F.lit("source").alias("side"), "n").unionByName(
        target.select(F.lit("target").alias("side"), "n")
    )
    both = tagged.agg(
        F.sum(F.when(F.col("side") == "source", F.col("n"))).cast("bigint").alias("source_rows"),
        F.sum(F.when(F.col("side") == "target", F.col("n"))).cast("bigint").alias("target_rows"),
    )
    return both.select("source_rows", "target_rows", (F.col("source_rows") == F.col("target_rows")).alias("matched"))


# Lakehouse publish -------------------------------------------------------------------


@dataclass
class LakehousePublish:
    table_path: str
    files_read: DataFrame


def business_to_lakehouse_job(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    fmt: str = "parquet",
    input_format: str = "json",
    files_path: str | None = None,
) -> LakehousePublish:
    """Every landed business row, six columns, replacing the curated table.

    The files read, with the rows each gave, are returned and, with
    ``files_path``, stored there in place of the last run's list.
    ``fmt='delta'`` needs the Delta Lake connector on the classpath.
    """
    if input_format == "json":
        landed = read_json_lines(spark, landing_path, BUSINESSES, source_column="source_file")
    else:
        landed = spark.read.schema(BUSINESSES).format(input_format).load(landing_path).withColumn(
            "source_file", F.col("_metadata.file_name")
        )
    write_table_files(project_business(landed), table_path, fmt)
    files = landed.groupBy(F.col("source_file").alias("landing_file")).agg(F.count(F.lit(1)).alias("rows"))
    if files_path is not None:
        files.write.mode("overwrite").parquet(files_path)
        files = spark.read.parquet(files_path)
    return LakehousePublish(table_path, files)


def business_to_lakehouse(spark: SparkSession, root: str) -> DataFrame:
    """The curated business table published from the raw business table."""
    out = fresh_dir(spark, "business-lakehouse")
    business_to_lakehouse_job(spark, raw.table_path(root, "businesses"), out, "parquet", input_format="parquet")
    return spark.read.parquet(out)


# Movie ELT ------------------------------------------------------------------------------


def movie_elt_job(spark: SparkSession, movies_path: str, ratings_path: str, output_path: str) -> None:
    """Movie and rating landing feeds (JSON array files) joined on user_id, as Parquet."""
    movie_fields = [f for f in MOVIES.fields if f.name != "landing_file"]
    rating_fields = [f for f in RATINGS.fields if f.name != "landing_file"]
    movies = read_json_batches(spark, movies_path, StructType(movie_fields))
    ratings = read_json_batches(spark, ratings_path, StructType(rating_fields))
    movie_ratings(movies, ratings).write.mode("overwrite").parquet(output_path)


# Word count -----------------------------------------------------------------------------


def word_count_job(spark: SparkSession, reviews_path: str, output_path: str) -> None:
    """``word<TAB>count`` lines over every review text; refuses an existing output."""
    texts = spark.read.schema(REVIEWS).parquet(reviews_path).select("text")
    write_counts(count_words(texts, "text"), output_path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    parts = F.split(F.col("value"), "\t")
    return read_text(spark, path).select(
        F.get(parts, 0).alias("word"), F.get(parts, 1).cast("bigint").alias("count")
    )


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of all review texts, written as text lines and read back."""
    out = fresh_dir(spark, "word-count")
    word_count_job(spark, raw.table_path(root, "reviews"), out)
    return read_counts(spark, out)


# Zone promotion and upserts ----------------------------------------------------------------


PROMOTION_KEY = ("landing_file", "line_no")
RUN = "run_id"


def each_new_batch(
    spark: SparkSession, landing_path: str, schema: StructType, checkpoint_path: str, handle: Callable[[DataFrame, int], None]
) -> None:
    """Calls ``handle`` with the records of files that landed since the last call, if any.

    The checkpoint remembers which files were read. After a failure the same
    files come again under the same batch number. ``landing_file`` is the
    name of the file that a record stands in.
    """
    records = landing_stream(spark, landing_path, record_schema(schema)).select(*schema.fieldNames())
    run_stream(records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path))


def _replace_run(rows: DataFrame, path: str) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(RUN).parquet(path)


def promote_zone_job(
    spark: SparkSession,
    landing_path: str,
    processing_path: str,
    ledger_path: str,
    retire: bool = False,
    retired_path: str | None = None,
) -> int:
    """Carries newly landed business files to the processing zone.

    Only files that no earlier run read are read, so a run costs the size of
    what is new. A line read twice is promoted once. The run's rows are
    stored under their own ``run_id`` partition, and the ledger entries of
    its files are written afterwards: they are the commit. A crash before the
    commit leaves rows that readers (``read_promoted``) ignore, and the next
    run replaces them. Promoted files may be removed from the landing zone by
    whoever keeps it; this job removes none. With ``retire`` those found gone
    are noted in ``retired_path`` with the time. Returns the number of files
    promoted.
    """
    if retire and retired_path is None:
        raise ValueError("retire=True needs retired_path")
    runs: list[str] = []

    def promote(batch: DataFrame, number: int) -> None:
        run = f"run-{number:06d}"
        _replace_run(batch.dropDuplicates(list(PROMOTION_KEY)).withColumn(RUN, F.lit(run)), processing_path)
        written = spark.read.parquet(processing_path).filter(F.col(RUN) == run)
        files = written.groupBy("landing_file", RUN).agg(F.count(F.lit(1)).alias("lines"))
        _replace_run(files.withColumn("promoted_at", F.current_timestamp()), ledger_path)
        runs.append(run)

    each_new_batch(spark, landing_path, BUSINESSES, join_path(ledger_path, "_progress"), promote)
    if not table_exists(spark, ledger_path):
        return 0
    ledger = spark.read.parquet(ledger_path)
    if retire:
        promoted = ledger.select(F.col("landing_file").alias("file"))
        present = file_manifest(spark, landing_path).select(F.col("name").alias("file"))
        record_retired(spark, promoted.join(present, "file", "left_anti"), retired_path, "zone_promotion")
    return ledger.filter(F.col(RUN).isin(runs)).count()


def promotion_ledger(spark: SparkSession, ledger_path: str, retired_path: str | None = None) -> DataFrame:
    """Every promoted file with its run, lines and time, and when it was found gone from the landing zone.

    The last is null for files that still lie there, which may be removed.
    """
    promoted = spark.read.parquet(ledger_path).select("landing_file", F.col(RUN).alias("run"), "lines", "promoted_at")
    if retired_path is None or not table_exists(spark, retired_path):
        return promoted.withColumn("retired_at", F.lit(None).cast("timestamp"))
    retired = spark.read.parquet(retired_path).filter("job = 'zone_promotion'")
    return promoted.join(retired.select(F.col("file").alias("landing_file"), "retired_at"), "landing_file", "left")


def read_promoted(spark: SparkSession, processing_path: str, ledger_path: str) -> DataFrame:
    """The processing zone's committed lines (runs recorded in the ledger)."""
    if not table_exists(spark, ledger_path):
        return spark.createDataFrame([], BUSINESSES)
    committed = spark.read.parquet(ledger_path).select(RUN).distinct()
    rows = spark.read.parquet(processing_path)
    return rows_for_keys(rows, committed, RUN).select(*BUSINESSES.fieldNames())


def upsert_landed_files_job(
    spark: SparkSession,
    files: Sequence[str] | str,
    table_path: str,
    schema,
    key: Sequence[str],
    layout: str = "lines",
    tiebreak_smallest: Sequence[str] = (),
    drop: Sequence[str] = (),
    buckets: int = 16,
    ledger_path: str | None = None,
) -> int:
    """Merges landed files into a curated table keyed by ``key``; newest wins.

    ``layout`` is 'lines' (JSON Lines) or 'array' (one JSON array per file).
    With ``ledger_path``, ``files`` names a landing folder, and only files
    that no earlier run merged are read; the ledger folder remembers them. A
    crash before that only means they are merged again, which changes
    nothing. Returns the number of files merged that hold records (or -1
    without a ledger).
    """
    if ledger_path is not None:
        merged: list[int] = []

        def merge(batch: DataFrame, _: int) -> None:
            merge_into(spark, batch.drop(*drop), table_path, key, "dt_current_timestamp", tiebreak_smallest, buckets)
            merged.append(batch.select("landing_file").distinct().count())

        each_new_batch(spark, files, schema, ledger_path, merge)
        return sum(merged)
    if layout == "array":
        df = read_json_batches(spark, files, schema, source_column=None)
    else:
        df = read_json_lines(spark, files, schema, source_column=None)
    merge_into(spark, df.drop(*drop), table_path, key, "dt_current_timestamp", tiebreak_smallest, buckets)
    return -1


def business_upsert_job(spark: SparkSession, files, table_path: str, ledger_path: str | None = None) -> int:
    """Latest version of every business, merged from landed JSON Lines files."""
    return upsert_landed_files_job(
        spark, files, table_path, BUSINESSES, ["business_id"], "lines", drop=("line_no",), ledger_path=ledger_path
    )


def members_upsert_job(spark: SparkSession, files, table_path: str, ledger_path: str | None = None) -> int:
    """Latest record of every member (ties to the smallest uid), from landed JSON arrays."""
    return upsert_landed_files_job(
        spark, files, table_path, MEMBERS, ["user_id"], "array", tiebreak_smallest=("uid",), ledger_path=ledger_path
    )


def read_curated(spark: SparkSession, table_path: str, columns: Sequence[str]) -> DataFrame:
    return read_table(spark, table_path).select(*columns)
