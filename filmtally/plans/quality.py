"""Data-quality reports on the landed lines: what the cleaning sets aside and
why, conflicting and repeated records, redelivered rows, and load monitoring.
Each job takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.functions.dates import timestamp_utc_date
from filmtally.operators import cleaning, parsing
from filmtally.plans.tables import Tables, tables
from filmtally.sources.store import new_run_dir, write_table

LATE_AFTER_SECONDS = 86_400


def reason_at_sight() -> Column:
    """Why a parsed line cannot become a clean rating, as far as the line
    itself tells; null when that depends on whether its ids are known."""
    u, m, r = F.col("user_id"), F.col("movie_id"), F.col("rating")
    return (
        F.when(~F.col("readable"), "malformed")
        .when(F.isnan(r), "rating_nan")
        .when((u < 1) | (m < 1), "invalid_id")
        .when((r < 1) | (r > 5), "rating_out_of_range")
    )


def unknown_ids(t: Tables, ratings: DataFrame, column: str) -> DataFrame:
    """The distinct ids in ``column`` of ``ratings`` that the clean users or
    movies lack, written."""
    known = (t.users if column == "user_id" else t.movies).select(column)
    return write_table(ratings.select(column).distinct().join(known, column, "left_anti"),
                       new_run_dir(t.spark, f"unknown-{column}"))


def rejected_lines(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """``(file_name, line_no, line, reason)`` for every landed rating line (or
    every one of ``lines``) that cannot become a clean rating, for a reason
    other than being a duplicate; the first reason that applies wins. A line
    delivered twice appears once: copies agree on every column.

    Most reasons show in the line, and such lines meet no join. The others are
    compared with the unknown ids only. Those are few, so Spark normally
    broadcasts them after measuring them, and the text of good lines stays
    where it was read."""
    fields = parsing.rating_fields(t.rating_lines if lines is None else lines, keep=("file_name", "line_no", "line"))
    place = ["file_name", "line_no", "line"]
    at_sight = fields.select(*place, reason_at_sight().alias("reason")).where("reason is not null")
    valid = fields.where(reason_at_sight().isNull())
    users = unknown_ids(t, valid, "user_id").withColumn("_no_user", F.lit(True))
    movies = unknown_ids(t, valid, "movie_id").withColumn("_no_movie", F.lit(True))
    orphans = valid.join(users, "user_id", "left").join(movies, "movie_id", "left").where("_no_user or _no_movie")
    unknown = F.when(F.col("_no_user"), "unknown_user").otherwise("unknown_movie")
    return at_sight.unionByName(orphans.select(*place, unknown.alias("reason"))).dropDuplicates(["file_name", "line_no"])


def rejected_rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the quarantine of rating lines set aside by the
    cleaning, each with its reason, for later repair."""
    return write_table(rejected_lines(tables(spark, data_dir)), new_run_dir(spark, "quarantine"))


def orphan_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user or movie id missing from the clean tables: the distinct valid
    ratings that refer to it."""
    t = tables(spark, data_dir)
    valid = cleaning.in_range(t.parsed_ratings).distinct()
    users = t.users.select("user_id", F.lit(True).alias("_u"))
    movies = t.movies.select("movie_id", F.lit(True).alias("_m"))
    flagged = valid.join(users, "user_id", "left").join(movies, "movie_id", "left")
    missing = F.filter(
        F.array(
            F.when(F.col("_u").isNull(), F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("id"))),
            F.when(F.col("_m").isNull(), F.struct(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"))),
        ),
        lambda x: x.isNotNull(),
    )
    # One pass: a row missing both ids counts under both.
    refs = flagged.select(F.explode(missing).alias("ref")).select("ref.kind", "ref.id")
    return refs.groupBy("kind", "id").agg(F.count(F.lit(1)).alias("rating_rows"))


def conflicting_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids with several distinct valid profiles, and the profile kept."""
    t = tables(spark, data_dir)
    profiles = cleaning.valid_users(t.parsed_users).distinct()
    conflicts = profiles.groupBy("user_id").agg(F.count(F.lit(1)).alias("profile_count")).where(
        F.col("profile_count") >= 2
    )
    kept = t.users.select(
        "user_id", F.col("age").alias("kept_age"), F.col("occupation").alias("kept_occupation")
    )
    return conflicts.join(kept, "user_id")


def duplicate_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids on several catalogue lines: line and title counts, the kept
    title and the movie's genre rows."""
    t = tables(spark, data_dir)
    lines = t.parsed_movies.where(F.col("movie_id") >= 1)
    dups = lines.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.countDistinct("title").alias("title_count")
    ).where(F.col("line_count") >= 2)
    genres = t.movie_genres.groupBy("movie_id").agg(F.count(F.lit(1)).alias("genre_count"))
    kept = t.movies.select("movie_id", F.col("title").alias("kept_title"))
    return dups.join(kept, "movie_id").join(genres, "movie_id", "left").select(
        "movie_id", "line_count", "title_count", "kept_title",
        F.coalesce("genre_count", F.lit(0)).cast("bigint").alias("genre_count"),
    )


def redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed positions (file, line number) delivered more than once."""
    lines = tables(spark, data_dir).rating_lines
    return lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > 1
    )


def file_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed rating file: rows, distinct lines, unreadable lines and
    the arrival range. Positions are made distinct first (one aggregate),
    then the file totals are taken from them."""
    t = tables(spark, data_dir)
    fields = parsing.rating_fields(t.rating_lines, keep=("file_name", "line_no", "arrived_at"))
    per_line = fields.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.col("readable").cast("int")).alias("readable"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return per_line.groupBy("file_name").agg(
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("readable") == 0).alias("malformed"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )


def lateness_seconds(ts_col: str = "ts"):
    """Whole seconds from the event time ``ts`` to ``arrived_at``, rounded down."""
    return F.unix_seconds("arrived_at") - F.col(ts_col)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: readable lines, lines landing more than a day after
    their event time, and the largest lateness in seconds."""
    t = tables(spark, data_dir)
    fields = parsing.rating_fields(t.rating_lines, keep=("file_name", "line_no", "arrived_at"))
    lines = fields.where("readable").dropDuplicates(["file_name", "line_no"])
    late = lines.select(timestamp_utc_date("arrived_at").alias("arrival_date"), lateness_seconds().alias("lateness"))
    return late.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("lateness") > LATE_AFTER_SECONDS).alias("late_lines"),
        F.max("lateness").alias("max_lateness_s"),
    )
