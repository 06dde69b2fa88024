"""Which film people rate right after another one, for "rated next" shelves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmtally.plans.tables import tables


def followed_ratings(ratings: DataFrame, gap: int = 1800) -> DataFrame:
    """``(user_id, movie_id, next_movie_id)`` for each two different films that
    a user rated in a row, at most ``gap`` seconds apart. Films rated in the
    same second go by id; a repeated (user, movie, time) counts once.

    Ratings are put in order for each user and stretch of ``gap`` seconds, with
    a copy in the following stretch, so a heavy user is spread over many tasks."""
    rows = ratings.select("user_id", "movie_id", "ts").distinct()
    copies = rows.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("shift")).withColumn(
        "stretch", F.floor(F.col("ts") / gap) + F.col("shift"))
    order = Window.partitionBy("user_id", "stretch").orderBy("ts", "movie_id")
    before = F.lag(F.struct("movie_id", "ts")).over(order)
    return copies.withColumn("before", before).where(
        (F.col("shift") == 0) & (F.col("ts") - F.col("before.ts") <= gap) & (F.col("before.movie_id") != F.col("movie_id"))
    ).select("user_id", F.col("before.movie_id").alias("movie_id"), F.col("movie_id").alias("next_movie_id"))


def next_film_counts(followed: DataFrame) -> DataFrame:
    """``(movie_id, next_movie_id, times, users, share)``: how often one film
    follows another, for how many users, and its share of all that follow it."""
    per_user = followed.groupBy("movie_id", "next_movie_id", "user_id").agg(F.count("*").alias("n"))
    pairs = per_user.groupBy("movie_id", "next_movie_id").agg(F.sum("n").alias("times"), F.count("*").alias("users"))
    # At most one row for each film of the catalogue meets in a window.
    total = F.sum("times").over(Window.partitionBy("movie_id"))
    return pairs.withColumn("share", F.col("times") / total)


def films_rated_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of films that users rated one right after the other."""
    return next_film_counts(followed_ratings(tables(spark, data_dir).ratings))
