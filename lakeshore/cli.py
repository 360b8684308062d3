"""Command line: run a report over the raw tables and store its result.

    spark-submit --py-files lakeshore.zip lakeshore/__main__.py run top_stores \\
        --root s3a://lake/raw --output s3a://lake/reports/top_stores

``list`` prints the report names. Session settings (memory, shuffle sizes,
``spark.checkpoint.dir``) come from ``spark-submit`` or ``spark-defaults``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeshore.plans import catalogue, conform, loads, pipelines, quality, segments, warehouse

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    "dim_users": warehouse.dim_users,
    "dim_business": warehouse.dim_business,
    "fact_reviews": warehouse.fact_reviews,
    "gold_reviews": warehouse.gold_reviews,
    "top_stores": warehouse.top_stores,
    "top_stores_star": warehouse.top_stores_star,
    "top_stores_by_user_id": warehouse.top_stores_by_user_id,
    "star_join": warehouse.star_join,
    "business_review_rollup": warehouse.business_review_rollup,
    "row_counts": quality.row_counts,
    "profile_datasets": quality.profile_datasets,
    "column_stats": quality.column_stats,
    "column_stats_approx": quality.column_stats_approx,
    "review_integrity_report": quality.review_integrity_report,
    "landing_file_manifest": quality.landing_file_manifest,
    "explode_keywords": catalogue.explode_keywords,
    "keyword_frequency": catalogue.keyword_frequency,
    "title_ratings": catalogue.title_ratings,
    "best_worst_titles": catalogue.best_worst_titles,
    "title_audience": catalogue.title_audience,
    "title_audience_approx": catalogue.title_audience_approx,
    "tokenize": catalogue.tokenize,
    "subscription_services": segments.subscription_services,
    "top_services": segments.top_services,
    "product_buyers": segments.product_buyers,
    "best_sellers": segments.best_sellers,
    "restaurant_customers": segments.restaurant_customers,
    "favorite_company": segments.favorite_company,
    "most_rated_restaurants": segments.most_rated_restaurants,
    "best_companies": segments.best_companies,
    "dessert_best_sellers": segments.dessert_best_sellers,
    "reviews_conform": conform.reviews_conform,
    "ratings_conform": conform.ratings_conform,
    "surrogate_key": conform.surrogate_key,
    "enriched_review_count": pipelines.enriched_review_count,
    "word_count": pipelines.word_count,
    "star_schema_load": loads.star_schema_load,
    "gold_row_count": loads.gold_row_count,
}


def parse_args(argv: Sequence[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="lakeshore", description="Lake ELT and analytics reports on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the report names")
    run = sub.add_parser("run", help="run a report and store its result")
    run.add_argument("report", choices=sorted(REPORTS))
    run.add_argument("--root", required=True, help="folder holding the raw tables as <name>.parquet")
    run.add_argument("--output", required=True, help="where to store the result (replaced if present)")
    run.add_argument("--format", default="parquet", choices=["parquet", "orc", "json", "csv"])
    return parser.parse_args(list(argv))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if args.command == "list":
        print("\n".join(sorted(REPORTS)))
        return 0
    session = spark or SparkSession.builder.appName(f"lakeshore-{args.report}").getOrCreate()
    result = REPORTS[args.report](session, args.root)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    return 0
