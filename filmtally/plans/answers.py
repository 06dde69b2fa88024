"""Jobs that answer the five questions of the batch workload, plus the ranking
variants. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the landed
tables, and returns a DataFrame.

Jobs whose answer is kept by key store it in a fresh keyed store below the
session's shared work folder and return the stored table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally import schemas
from filmtally.operators import answers as ops
from filmtally.plans.tables import Tables, tables
from filmtally.sources.store import KeyedStore, new_run_dir


def _stored(spark: SparkSession, name: str, answer: DataFrame) -> DataFrame:
    schema, key = schemas.ANSWER_TABLES[name]
    store = KeyedStore(spark, new_run_dir(spark, "answers"))
    store.create(name, schema, key)
    store.upsert(name, answer)
    return store.read(name)


def average_movie_ratings_of(t: Tables) -> DataFrame:
    return ops.average_movie_ratings(t.user_ratings, t.movies)


def top10_movies_of(t: Tables, k: int = 10) -> DataFrame:
    return ops.top_movies(average_movie_ratings_of(t), k)


def user_favourite_genres_of(t: Tables, min_ratings: int = 50) -> DataFrame:
    return ops.favourite_genres(t.ratings, t.genre_lists, t.users, min_ratings)


def users_under_20_of(t: Tables, age: int = 20) -> DataFrame:
    return ops.users_younger_than(t.users, age)


def scientists_30_40_of(t: Tables, occupation: str = "scientist",
                        min_age: int = 30, max_age: int = 40) -> DataFrame:
    return ops.users_by_occupation(t.users, occupation, min_age, max_age)


def average_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and rating count of every rated movie, with its title,
    stored by upsert on movie_id."""
    return _stored(spark, "average_movie_ratings", average_movie_ratings_of(tables(spark, data_dir)))


def top10_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated movies, ranked, with no minimum number of ratings,
    stored by upsert on rank."""
    return _stored(spark, "top10_movies", top10_movies_of(tables(spark, data_dir)))


def user_favourite_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active user's most-rated genre with their profile, stored by
    upsert on user_id."""
    return _stored(spark, "user_favourite_genres", user_favourite_genres_of(tables(spark, data_dir)))


def users_under_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of users younger than twenty, stored by upsert on user_id."""
    return _stored(spark, "users_under_20", users_under_20_of(tables(spark, data_dir)))


def scientists_30_40(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of scientists aged thirty to forty, stored by upsert on user_id."""
    return _stored(spark, "scientists_30_40", scientists_30_40_of(tables(spark, data_dir)))


def rank_movies_top100(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The movie ranking for a larger k, where every tie-break is used."""
    return top10_movies_of(tables(spark, data_dir), k)


def top_movies_min_support(spark: SparkSession, data_dir: str,
                           min_count: int = 20, k: int = 10) -> DataFrame:
    """The best-rated movies among those with at least ``min_count`` ratings."""
    averages = average_movie_ratings_of(tables(spark, data_dir))
    return ops.top_movies(averages.where(F.col("rating_count") >= min_count), k)


def top_movies_per_genre(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best-rated movies within each genre; a movie with several genres
    appears in each."""
    t = tables(spark, data_dir)
    averages = average_movie_ratings_of(t)
    genres = t.movie_genres.select(F.col("movie_id").cast("int").alias("movie_id"), "genre")
    ranked = ops.top_per_group(averages.join(genres, "movie_id"), "genre", ops.movie_order(), k)
    return ranked.select(
        "genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title",
        "avg_rating", "rating_count",
    )


def active_users(spark: SparkSession, data_dir: str, min_ratings: int = 50) -> DataFrame:
    """Users with at least ``min_ratings`` clean rating rows."""
    return ops.active_users(tables(spark, data_dir).ratings, min_ratings)
