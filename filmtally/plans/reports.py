"""Reports over the clean tables: analysts' SQL, and films catalogued several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.functions.numeric import finish_mean_of, mean_parts, sum_mean_parts
from filmtally.functions.text import WHITESPACE
from filmtally.operators.tables import sql_over_views
from filmtally.plans.tables import tables

#: What each occupation watches: raters, ratings, their mean and the most-rated title of each genre.
OCCUPATION_GENRES = rf"""
WITH per_movie AS (
  SELECT lower(regexp_replace(occupation, r'^{WHITESPACE}+|{WHITESPACE}+\z', '')) AS occupation, user_id, movie_id,
         count(*) AS n, sum(rating) AS total
  FROM rate JOIN usr USING (user_id)
  GROUP BY ALL
),
spread AS (SELECT p.*, genre FROM per_movie p JOIN mg USING (movie_id)),
movies AS (
  SELECT occupation, genre, movie_id, sum(n) AS n, sum(total) AS total
  FROM spread GROUP BY ALL
),
raters AS (SELECT occupation, genre, count(DISTINCT user_id) AS raters FROM spread GROUP BY ALL),
best AS (
  SELECT occupation, genre, sum(n) AS rating_rows, sum(total) AS total,
         max(struct(n, -movie_id AS neg)) AS top
  FROM movies GROUP BY ALL
)
SELECT b.occupation, b.genre, r.raters, b.rating_rows,
       floor(b.total * 10000 / b.rating_rows + 0.5D) / 10000D AS avg_rating, mv.title AS top_title
FROM best b
JOIN raters r ON r.occupation <=> b.occupation AND r.genre = b.genre
JOIN mv ON mv.movie_id = -b.top.neg
"""


def clean_tables_sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Runs SQL text over the clean tables: ``rate`` (ratings), ``mv``
    (movies), ``usr`` (users) and ``mg`` (movie genres)."""
    return sql_over_views(spark, tables(spark, data_dir), query)


def sql_occupation_genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each occupation watches, as an analyst's SQL over the clean tables."""
    return clean_tables_sql(spark, data_dir, OCCUPATION_GENRES)


def films_under_several_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films catalogued under several movie ids, by equal titles apart from
    case and outer spaces, with the mean over all their ratings. Ratings are
    added up per movie before they meet the films."""
    t = tables(spark, data_dir)
    movies = t.movies.withColumn("film", F.trim(F.lower("title"))).where("film <> ''")
    films = movies.groupBy("film").agg(
        F.sort_array(F.collect_set("movie_id")).alias("movie_ids"), F.min_by("title", "movie_id").alias("title"),
    ).where(F.size("movie_ids") > 1)
    per_movie = t.user_ratings.groupBy("movie_id").agg(*mean_parts("rating"))
    parts = films.select("*", F.explode("movie_ids").alias("movie_id")).join(per_movie, "movie_id", "left")
    return parts.groupBy("film").agg(
        F.first("movie_ids").alias("movie_ids"), F.first("title").alias("title"), *sum_mean_parts(),
    ).select(F.col("movie_ids")[0].alias("movie_id"), "title", "movie_ids",
             F.coalesce("_m_n", F.lit(0)).cast("bigint").alias("rating_count"), finish_mean_of().alias("avg_rating"))
