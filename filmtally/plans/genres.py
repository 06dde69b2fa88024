"""Genre answers: ratings fanned out by genre and what they say per user,
per gender, per year and per pair of genres. Each takes ``(spark, data_dir)``.

A rating fans out to at most 19 genre rows. Counts are taken per
(user, movie) or per movie before the fan-out wherever the answer allows, so
the join with the genre table moves one row per pair instead of one per
rating, and the hot movie's many ratings collapse before they meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmtally.functions.dates import utc_year
from filmtally.functions.text import trim_space
from filmtally.functions.numeric import finish_mean_of, mean_parts, sum_mean_parts
from filmtally.operators import answers as ops
from filmtally.plans.tables import Tables, tables


def fan_out(t: Tables) -> DataFrame:
    """Each clean rating once per genre of its movie."""
    return t.ratings.join(t.movie_genres.select("movie_id", "genre"), "movie_id").select(
        "user_id", "movie_id", "rating", "ts", "genre"
    )


def ratings_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean rating repeated once per genre of its movie."""
    return fan_out(tables(spark, data_dir))


def user_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each user rated each genre, all users."""
    t = tables(spark, data_dir)
    return ops.user_genre_counts(t.ratings, t.movie_genres)


def top_genre_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's most-rated genre, ties to the smaller name."""
    t = tables(spark, data_dir)
    return ops.top_genre(ops.user_genre_counts(t.ratings, t.movie_genres))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: fanned-out rating rows, distinct users and movies, and the
    mean rating. Ratings are dealt out by user before they fan out, so a task
    remembers its own users for each genre, not nearly all. One aggregate per
    genre takes every figure, so the ratings are read once."""
    t = tables(spark, data_dir)
    dealt = ops.genres_by_user(t.ratings, t.genre_lists, "movie_id", "rating")
    spread = dealt.withColumn("genre", F.explode(F.split("genres", ops.BETWEEN_GENRES)))
    return spread.where(F.col("genre") != ops.TOTAL_MARK).groupBy("genre").agg(
        *mean_parts("rating"),
        F.countDistinct("user_id").alias("user_count"),
        F.countDistinct("movie_id").alias("movie_count"),
    ).select(
        "genre",
        F.col("_m_n").alias("rating_rows"),
        "user_count",
        "movie_count",
        finish_mean_of().alias("avg_rating"),
    )


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies carrying each pair of genres together. A movie has at most 19
    genres, so its pairs are generated from its own small genre list."""
    mg = tables(spark, data_dir).movie_genres
    per_movie = mg.groupBy("movie_id").agg(F.array_sort(F.collect_set("genre")).alias("g"))
    pairs = per_movie.select(
        F.explode(
            F.flatten(
                F.transform(
                    "g",
                    lambda a, i: F.transform(
                        F.slice("g", i + 2, 19), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("movie_count")
    )


def gender_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender, each genre's share of the gender's genre-weighted ratings
    and its mean rating. Ratings are summed per (gender, movie) before the
    genre join."""
    t = tables(spark, data_dir)
    gender = t.users.select("user_id", F.upper(trim_space("gender")).alias("gender"))
    per_gender_movie = (
        t.ratings.join(gender, "user_id")
        .groupBy("gender", "movie_id")
        .agg(*mean_parts("rating"))
    )
    genres = t.movie_genres.select("movie_id", "genre")
    per_pair = per_gender_movie.join(genres, "movie_id").groupBy("gender", "genre").agg(*sum_mean_parts())
    # A window over the small (gender, genre) table, not a second pass.
    total = F.sum("_m_n").over(Window.partitionBy("gender"))
    return per_pair.select(
        "gender",
        "genre",
        F.col("_m_n").alias("rating_rows"),
        (F.col("_m_n") / total).alias("share"),
        finish_mean_of().alias("avg_rating"),
    )


def genre_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rating volume, mean rating and share of each genre."""
    t = tables(spark, data_dir)
    year = utc_year("ts").alias("year")
    per_movie_year = t.ratings.groupBy("movie_id", year).agg(*mean_parts("rating"))
    genres = t.movie_genres.select("movie_id", "genre")
    per_pair = per_movie_year.join(genres, "movie_id").groupBy("genre", "year").agg(*sum_mean_parts())
    total = F.sum("_m_n").over(Window.partitionBy("year"))
    return per_pair.select(
        "genre",
        F.col("year").cast("int").alias("year"),
        F.col("_m_n").alias("rating_rows"),
        finish_mean_of().alias("avg_rating"),
        (F.col("_m_n") / total).alias("share"),
    )


def movies_without_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean movies with no genre row, with their clean rating count."""
    t = tables(spark, data_dir)
    bare = t.movies.join(t.movie_genres.select("movie_id"), "movie_id", "left_anti")
    counts = t.ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    return bare.join(counts, "movie_id", "left").select(
        "movie_id", "title", F.coalesce("n", F.lit(0)).cast("bigint").alias("rating_count")
    )

