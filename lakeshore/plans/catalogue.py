"""Movie and music catalogue analytics: ratings, audiences and keywords.

Ratings are aggregated per title before they meet the (smaller) catalogue,
so a hot title never fans out through a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import is_valid_rating, keyword_entries, trim_spaces
from lakeshore.operators.distinct import approx_distinct
from lakeshore.operators.ranking import modal_value, sequence_number, top_k_per_group
from lakeshore.operators.versions import distinct_rows, latest_by_key
from lakeshore.operators.words import tokenize as tokenize_text
from lakeshore.plans.warehouse import current_reviews
from lakeshore.sources import raw

VALID_RATING_SQL = "rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

TITLE_RATINGS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ratings),
m AS (SELECT * FROM movies
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt_current_timestamp DESC, vote_count DESC, title ASC) = 1),
movie AS (
  SELECT 'movie' AS catalogue, m.id AS title_id, m.title AS title,
         count(*) AS ratings, avg(r.rating) AS avg_rating
  FROM r JOIN m ON r.movieid = m.id
  WHERE r.{VALID_RATING_SQL}
  GROUP BY m.id, m.title
),
a AS (SELECT DISTINCT * FROM activity WHERE kind = 'music'),
names AS (
  SELECT item_id, trim(item_name) AS nm, count(*) AS n FROM a
  WHERE item_name IS NOT NULL GROUP BY item_id, trim(item_name)
),
modal AS (
  SELECT item_id, nm FROM names
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY n DESC, nm ASC) = 1
),
music AS (
  SELECT 'music' AS catalogue, a.item_id AS title_id, any_value(modal.nm) AS title,
         count(*) AS ratings, avg(a.rating) AS avg_rating
  FROM a LEFT JOIN modal ON a.item_id = modal.item_id
  WHERE a.{VALID_RATING_SQL}
  GROUP BY a.item_id
)
SELECT * FROM movie UNION ALL SELECT * FROM music
"""

BEST_WORST_TITLES_SQL = f"""
WITH t AS ({TITLE_RATINGS_SQL}),
e AS (SELECT * FROM t WHERE ratings >= 5),
best AS (
  SELECT catalogue, 'best' AS side,
         CAST(row_number() OVER (PARTITION BY catalogue ORDER BY avg_rating DESC, ratings DESC, title_id ASC) AS INTEGER) AS rank,
         title_id, title, ratings, avg_rating FROM e
),
worst AS (
  SELECT catalogue, 'worst' AS side,
         CAST(row_number() OVER (PARTITION BY catalogue ORDER BY avg_rating ASC, ratings DESC, title_id ASC) AS INTEGER) AS rank,
         title_id, title, ratings, avg_rating FROM e
)
SELECT * FROM best WHERE rank <= 10 UNION ALL SELECT * FROM worst WHERE rank <= 10
"""

TITLE_AUDIENCE_SQL = """
SELECT kind, item_id, count(DISTINCT user_id) AS users, count(*) AS events
FROM (SELECT DISTINCT * FROM activity WHERE kind IN ('music', 'movie'))
GROUP BY kind, item_id
"""

TOKENIZE_SQL = r"""
WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY dt_current_timestamp DESC) = 1
),
pieces AS (
  SELECT review_id, list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda w: w <> '') AS words
  FROM cur
)
SELECT review_id, CAST(generate_subscripts(words, 1) AS INTEGER) AS position, unnest(words) AS token
FROM pieces
"""

# Builders ---------------------------------------------------------------------


def current_movies(movies: DataFrame) -> DataFrame:
    """(id, title) of the latest version of each movie; versions landing at the
    same time are resolved by the larger vote count, then the smaller title."""
    versions = movies.select("id", "title", "vote_count", "dt_current_timestamp")
    latest = latest_by_key(versions, "id", tiebreak_smallest=(-F.col("vote_count"), F.col("title")))
    return latest.select("id", "title")


def build_explode_keywords(keywords: DataFrame) -> DataFrame:
    """One row per keyword entry of each distinct keyword row; '[]' and
    unparseable lists give none."""
    rows = distinct_rows(keywords.select("id", "keywords", "landing_file", "user_id", "dt_current_timestamp"))
    entries = rows.select(
        F.col("id").alias("movie_id"),
        "landing_file",
        F.posexplode(keyword_entries("keywords")).alias("_pos", "_kw"),
    )
    return entries.select(
        "movie_id",
        "landing_file",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_kw.id").alias("keyword_id"),
        F.col("_kw.name").alias("keyword"),
    )


def build_keyword_frequency(entries: DataFrame) -> DataFrame:
    """Distinct movies and mentions per keyword id, ranked by movies."""
    per_keyword = entries.groupBy("keyword_id").agg(
        F.min("keyword").alias("keyword"),
        F.count_distinct("movie_id").alias("movies"),
        F.count(F.lit(1)).alias("mentions"),
    )
    ranked = sequence_number(per_keyword, [F.col("movies").desc(), F.col("keyword_id").asc_nulls_last()], "rank")
    return ranked.select("keyword_id", "keyword", "movies", "mentions", F.col("rank").cast("int").alias("rank"))


def build_title_ratings(ratings: DataFrame, movies: DataFrame, activity: DataFrame) -> DataFrame:
    """Valid-rating count and mean per movie and per music item."""
    movie_scores = (
        distinct_rows(ratings)
        .filter(is_valid_rating("rating"))
        .groupBy("movieid")
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
    )
    catalogue = current_movies(movies)
    movie_rows = movie_scores.join(catalogue, movie_scores["movieid"] == catalogue["id"]).select(
        F.lit("movie").alias("catalogue"),
        F.col("id").alias("title_id"),
        "title",
        "ratings",
        "avg_rating",
    )
    music = distinct_rows(activity.filter(F.col("kind") == "music"))
    music_scores = (
        music.filter(is_valid_rating("rating"))
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
    )
    names = modal_value(music, ["item_id"], trim_spaces("item_name"), "title")
    music_rows = music_scores.join(names, "item_id", "left").select(
        F.lit("music").alias("catalogue"),
        F.col("item_id").alias("title_id"),
        "title",
        "ratings",
        "avg_rating",
    )
    return movie_rows.unionByName(music_rows)


def build_best_worst_titles(title_ratings: DataFrame, k: int = 10, min_votes: int = 5) -> DataFrame:
    """Per catalogue, the k best and k worst titles with at least ``min_votes`` ratings."""
    eligible = title_ratings.filter(F.col("ratings") >= min_votes)
    best = top_k_per_group(
        eligible,
        ["catalogue"],
        [F.col("avg_rating").desc(), F.col("ratings").desc(), F.col("title_id").asc()],
        k,
    ).withColumn("side", F.lit("best"))
    worst = top_k_per_group(
        eligible,
        ["catalogue"],
        [F.col("avg_rating").asc(), F.col("ratings").desc(), F.col("title_id").asc()],
        k,
    ).withColumn("side", F.lit("worst"))
    return best.unionByName(worst).select(
        "catalogue",
        "side",
        F.col("rank").cast("int").alias("rank"),
        "title_id",
        "title",
        "ratings",
        "avg_rating",
    )


def build_title_audience(activity: DataFrame, approximate: bool = False) -> DataFrame:
    """Distinct users (and, when exact, distinct events) per song and movie.

    The approximate variant keeps one sketch for each title, which repeated
    rows do not change.
    """
    consumed = activity.filter(F.col("kind").isin("music", "movie"))
    if approximate:
        return approx_distinct(consumed, ["kind", "item_id"], "user_id", "users")
    consumed = distinct_rows(consumed)
    return consumed.groupBy("kind", "item_id").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")
    )


# Jobs over the raw tables ------------------------------------------------------


def explode_keywords(spark: SparkSession, root: str) -> DataFrame:
    """One row per keyword in each movie's embedded keyword list."""
    return build_explode_keywords(raw.keywords(spark, root))


def keyword_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct movies carry each keyword, most common first."""
    return build_keyword_frequency(build_explode_keywords(raw.keywords(spark, root)))


def title_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating count and mean per movie and per music title."""
    return build_title_ratings(raw.ratings(spark, root), raw.movies(spark, root), raw.activity(spark, root))


def best_worst_titles(spark: SparkSession, root: str) -> DataFrame:
    """The best- and worst-rated titles of each catalogue."""
    return build_best_worst_titles(title_ratings(spark, root))


def title_audience(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users and events per song and movie."""
    return build_title_audience(raw.activity(spark, root))


def title_audience_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per song and movie."""
    return build_title_audience(raw.activity(spark, root), approximate=True)


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Words of each current review text with their positions."""
    current = current_reviews(raw.reviews(spark, root).select("review_id", "text", "dt_current_timestamp"))
    return tokenize_text(current, "text", ("review_id",))
