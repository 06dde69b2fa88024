"""The five answers of the batch job and the ranking operators behind them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmtally.functions.numeric import rounded_mean

# Ranking order of movies: best mean first, then more ratings, then title by
# code point, then the smaller id so that the order is total.
def movie_order() -> list[Column]:
    return [
        F.col("avg_rating").desc(),
        F.col("rating_count").desc(),
        F.col("title").asc(),
        F.col("movie_id").asc(),
    ]


def rating_stats(ratings: DataFrame, by: str | Sequence[str] = "movie_id") -> DataFrame:
    """Mean rating (half up to 4 places) and row count per group."""
    keys = [by] if isinstance(by, str) else list(by)
    return ratings.groupBy(*keys).agg(
        rounded_mean("rating").alias("avg_rating"),
        F.count("*").alias("rating_count"),
    )


def average_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count of every rated movie with its title; unrated movies are
    absent, and so are ratings of movies that the catalogue lacks. Aggregating
    before the join means only one row per movie meets the catalogue,
    whatever the skew of the ratings."""
    stats = rating_stats(ratings)
    return stats.join(movies, "movie_id").select(
        F.col("movie_id").cast("int").alias("movie_id"),
        "title",
        "avg_rating",
        F.col("rating_count").cast("int").alias("rating_count"),
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank``; ties never
    share a rank and never extend the list.

    The limit is planned as a top-k (each partition keeps its best k, one task
    merges them), and only those k rows are numbered.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_movies(averages: DataFrame, k: int = 10) -> DataFrame:
    """The k best-rated movies, ranked, with no minimum number of ratings."""
    ranked = top_k(averages, movie_order(), k)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "movie_id",
        "title",
        "avg_rating",
        "rating_count",
    )


def top_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with a 1-based
    ``rank`` within the group. Spark plans this with a per-partition group
    limit ahead of the shuffle, so at most k rows per group and map task move."""
    keys = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def active_users(ratings: DataFrame, min_ratings: int = 50) -> DataFrame:
    """``(user_id, total_ratings)`` of users with at least ``min_ratings``
    rating rows; repeat ratings of one movie count."""
    return (
        ratings.groupBy("user_id")
        .agg(F.count("*").alias("total_ratings"))
        .where(F.col("total_ratings") >= min_ratings)
    )


def user_movie_counts(ratings: DataFrame) -> DataFrame:
    """``(user_id, movie_id, n)``: rating rows per user and movie. Taken
    before the genre fan-out so that repeat ratings cross the join once."""
    return ratings.groupBy("user_id", "movie_id").agg(F.count("*").alias("n"))


def user_genre_counts(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """``(user_id, genre, genre_count)``: each rating counts once for every
    genre of its movie."""
    pairs = user_movie_counts(ratings)
    fanned = pairs.join(movie_genres.select("movie_id", "genre"), "movie_id")
    return fanned.groupBy("user_id", "genre").agg(F.sum("n").alias("genre_count"))


def top_genre(genre_counts: DataFrame) -> DataFrame:
    """``(user_id, genre, genre_count)``: each user's most-rated genre, ties
    going to the smaller name by code point. Taken as an aggregate so that
    partial results combine before the shuffle."""
    best = F.min(F.struct((-F.col("genre_count")).alias("neg"), F.col("genre").alias("genre")))
    return (
        genre_counts.groupBy("user_id")
        .agg(best.alias("b"))
        .select("user_id", F.col("b.genre").alias("genre"), (-F.col("b.neg")).alias("genre_count"))
    )


# Marks the per-user total among genre counts; no genre name can hold it.
TOTAL_MARK = "\u0000total"
# Stands between genre names in one string; no name can hold it either.
BETWEEN_GENRES = "\u0001"


def genre_lists(movie_genres: DataFrame) -> DataFrame:
    """``(movie_id, genres)``: each movie's genres as one small array (at most
    one entry per genre flag)."""
    return movie_genres.groupBy("movie_id").agg(F.collect_list("genre").alias("genres"))


#: Tasks among which the ratings of one user are shared while they are counted by genre.
USER_SHARES = 4


def genres_by_user(ratings: DataFrame, lists: DataFrame, *keep: str) -> DataFrame:
    """``(user_id, share, genres)``: each rating with its movie's genres, after
    :data:`TOTAL_MARK`, as one string, which is small on its way between tasks.
    The columns ``keep`` of the ratings follow.

    Ratings are dealt out by user. A task that counts them by genre then holds
    counts of its own users only, not of nearly every user there is, and a
    user with very many ratings still keeps several tasks busy."""
    marked = F.concat(F.array(F.lit(TOTAL_MARK)), F.coalesce("genres", F.array().cast("array<string>")))
    share = F.pmod(F.xxhash64("movie_id"), F.lit(USER_SHARES)).cast("int")
    return ratings.join(lists, "movie_id", "left").select(
        "user_id", share.alias("share"), F.array_join(marked, BETWEEN_GENRES).alias("genres"), *keep,
    ).repartition("user_id", "share")


def counts_with_totals(ratings: DataFrame, lists: DataFrame) -> DataFrame:
    """``(user_id, genre, genre_count)`` plus one row per user whose genre is
    :data:`TOTAL_MARK` and whose count is the user's number of ratings. The
    ratings are read once: each is spread over its movie's genres and the total."""
    spread = genres_by_user(ratings, lists).select("user_id", F.explode(F.split("genres", BETWEEN_GENRES)).alias("genre"))
    return spread.groupBy("user_id", "genre").agg(F.count("*").alias("genre_count"))


def favourite_genres(
    ratings: DataFrame, lists: DataFrame, users: DataFrame, min_ratings: int = 50
) -> DataFrame:
    """Each active user's most-rated genre with their profile, given the
    :func:`genre_lists` of the movies. An active user whose movies have no genre rows is absent. One aggregate per user takes
    both the total and the best genre (ties to the smaller name)."""
    counts = counts_with_totals(ratings, lists)
    is_total = F.col("genre") == TOTAL_MARK
    per_user = counts.groupBy("user_id").agg(
        F.sum(F.when(is_total, F.col("genre_count"))).alias("total_ratings"),
        F.min(
            F.when(~is_total, F.struct((-F.col("genre_count")).alias("neg"), F.col("genre").alias("genre")))
        ).alias("best"),
    ).where((F.col("total_ratings") >= min_ratings) & F.col("best").isNotNull())
    return per_user.join(users, "user_id", "left").select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("age").cast("int").alias("age"),
        "gender",
        "occupation",
        "zip",
        F.col("total_ratings").cast("int").alias("total_ratings"),
        F.col("best.genre").alias("favourite_genre"),
        (-F.col("best.neg")).cast("int").alias("genre_count"),
    )


def _profiles(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("age").cast("int").alias("age"),
        "gender",
        "occupation",
        "zip",
    )


def users_younger_than(users: DataFrame, age: int = 20) -> DataFrame:
    """Profiles with ``age`` strictly below the limit."""
    return _profiles(users.where(F.col("age") < age))


def users_by_occupation(
    users: DataFrame, occupation: str = "scientist", min_age: int = 30, max_age: int = 40
) -> DataFrame:
    """Profiles whose lower-cased occupation equals ``occupation`` exactly
    (white space matters) and whose age lies in [min_age, max_age]. The age
    range is tested first, as it can be pushed into the scan."""
    return _profiles(
        users.where(
            F.col("age").between(min_age, max_age)
            & (F.lower(F.col("occupation")) == occupation.lower())
        )
    )
