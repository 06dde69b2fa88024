"""Declared schemas of the landed inputs, the clean tables and the stored answers."""

from __future__ import annotations

from pyspark.sql import types as T

# Names of the 19 genre flags of a movie line, in flag order. The landed
# genre_labels table carries the same list; this copy documents it and
# serves callers that have no such table.
GENRE_NAMES = (
    "unknown", "Action", "Adventure", "Animation", "Children", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror", "Musical",
    "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
)
GENRE_FLAG_COUNT = 19
# Position (1-based) of the first genre flag in a movie line.
FIRST_FLAG_FIELD = 6
DEFAULT_GENRE = "unknown"

RATING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])
MOVIE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])
USER_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
STORED_AVERAGES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("rating_count", T.IntegerType()),
])
GENRE_LABELS = T.StructType([
    T.StructField("flag_index", T.LongType()),
    T.StructField("genre", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])
MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
])
USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip", T.StringType()),
])
MOVIE_GENRES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("genre", T.StringType()),
    T.StructField("title", T.StringType()),
])

# Stored answers: 32-bit ids and counts, one key each.
AVERAGE_MOVIE_RATINGS = T.StructType([
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("rating_count", T.IntegerType()),
])
TOP_MOVIES = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("rating_count", T.IntegerType()),
])
USER_FAVOURITE_GENRES = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("total_ratings", T.IntegerType()),
    T.StructField("favourite_genre", T.StringType()),
    T.StructField("genre_count", T.IntegerType()),
])
USER_PROFILES = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip", T.StringType()),
])
WIDE_CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
])

# The five stored answers of the batch job: table name -> (schema, key).
ANSWER_TABLES = {
    "average_movie_ratings": (AVERAGE_MOVIE_RATINGS, ("movie_id",)),
    "top10_movies": (TOP_MOVIES, ("rank",)),
    "user_favourite_genres": (USER_FAVOURITE_GENRES, ("user_id",)),
    "users_under_20": (USER_PROFILES, ("user_id",)),
    "scientists_30_40": (USER_PROFILES, ("user_id",)),
}

# Clean tables as the store keeps them beside the answers, so that both can be corrected.
CLEAN_TABLES = {
    "load_clean_users": (USERS, ("user_id",)),
    "load_clean_ratings": (RATINGS, ("user_id", "movie_id", "rating", "ts")),
}
