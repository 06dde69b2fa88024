"""Cleaning: range checks, de-duplication and orphan removal.

Range checks run before de-duplication, so an invalid line never hides a valid
one, and the survivor among conflicting rows is the smallest, which makes every
run repeatable.

Scale notes. The rating table is the only large input. Exact duplicates are
removed with a hash aggregate on all four columns (spread evenly, combined
map-side). Orphans are then removed with two semi joins on the dimension keys;
adaptive execution broadcasts a dimension when it is small at run time and
otherwise splits the partitions of hot ids (one movie or user may hold a large
share of the ratings) across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmtally.operators.parsing import USER_COLUMNS, genre_flags
from filmtally.operators.tables import smallest_per_key
from filmtally import schemas


def valid_users(parsed_users: DataFrame) -> DataFrame:
    """Profiles with ``user_id >= 1`` and ``age > 0``."""
    return parsed_users.where((F.col("user_id") >= 1) & (F.col("age") > 0))


def clean_users(parsed_users: DataFrame) -> DataFrame:
    """One profile per valid user id: the smallest by (age, gender,
    occupation, zip), text compared by code point and kept exactly."""
    return smallest_per_key(valid_users(parsed_users).select(*USER_COLUMNS), ["user_id"])


def clean_movies(parsed_movies: DataFrame) -> DataFrame:
    """One row per movie id >= 1, with the smallest title (empty is smallest)."""
    return smallest_per_key(parsed_movies.where(F.col("movie_id") >= 1).select("movie_id", "title"), ["movie_id"])


def bounded_labels(labels: DataFrame) -> DataFrame:
    """The genre label rows of the flag positions a movie line can carry.

    ``flag_index`` is unique in the label table, so this holds at most 19
    rows whatever the input, which is what makes broadcasting it safe.
    """
    return labels.where(
        F.col("flag_index").between(0, schemas.GENRE_FLAG_COUNT - 1)
    ).select("flag_index", "genre")


def movie_genres(movie_lines: DataFrame, labels: DataFrame) -> DataFrame:
    """``(movie_id, genre, title)``: one row per distinct movie and genre over
    all lines of the movie, so a movie id on two lines gets the union of their
    genres; ``title`` is the smallest title among the lines giving the pair."""
    flags = genre_flags(movie_lines)
    named = flags.join(F.broadcast(bounded_labels(labels)), "flag_index", "left").select(
        "movie_id",
        F.when(F.col("flag_index") == -1, F.lit(schemas.DEFAULT_GENRE))
        .otherwise(F.col("genre"))
        .alias("genre"),
        "title",
    )
    return (
        named.where(F.col("genre").isNotNull())
        .groupBy("movie_id", "genre")
        .agg(F.min("title").alias("title"))
    )


def in_range(ratings: DataFrame) -> DataFrame:
    """Ratings with valid ids and a rating in [1, 5]; NaN is dropped."""
    return ratings.where(
        ~F.isnan("rating")
        & (F.col("user_id") >= 1)
        & (F.col("movie_id") >= 1)
        & F.col("rating").between(1.0, 5.0)
    )


def distinct_valid(parsed_ratings: DataFrame) -> DataFrame:
    """Valid ratings, each once."""
    return in_range(parsed_ratings).dropDuplicates(["user_id", "movie_id", "rating", "ts"])


def of_known_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    return ratings.join(users.select("user_id"), "user_id", "left_semi")


def drop_orphans(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Keeps ratings whose user and movie are both in the clean tables."""
    return of_known_users(ratings, users).join(movies.select("movie_id"), "movie_id", "left_semi")


def clean_ratings(parsed_ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid, de-duplicated ratings of known users and movies. Repeat ratings
    of one movie by one user that differ in rating or time all stay."""
    return drop_orphans(distinct_valid(parsed_ratings), users, movies).select("user_id", "movie_id", "rating", "ts")
