"""Loading jobs: parse and clean the landed line tables, and the counts the
load reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that build a clean table write it under a fresh folder of the shared
work folder and return it as read back, so later steps start from the
written table instead of the whole parsing lineage.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.operators import cleaning, parsing
from filmtally.plans.tables import Tables, tables
from filmtally.sources.store import new_run_dir, write_table


def written_clean_tables(t: Tables, folder: str) -> Tables:
    """The parsed and clean tables of ``t`` written below ``folder``, as a new
    ``Tables`` whose attributes read the written files. The rating lines are
    parsed once: the parsed rows are written, and both the clean ratings and
    the load counts read them (user and movie lines are small and parsed
    again when counted)."""
    out = type(t)(t.spark, t.data_dir)
    out.__dict__["parsed_ratings"] = write_table(t.parsed_ratings, posixpath.join(folder, "parsed_ratings"))
    out.__dict__.update(users=t.users, movies=t.movies, movie_genres=t.movie_genres, genre_lists=t.genre_lists)
    ratings = cleaning.clean_ratings(out.parsed_ratings, out.users, out.movies)
    out.__dict__["ratings"] = write_table(ratings, posixpath.join(folder, "ratings"))
    return out


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows of every readable rating line, unchecked."""
    return tables(spark, data_dir).parsed_ratings


def parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie id and exact title of every readable movie line."""
    return tables(spark, data_dir).parsed_movies


def parse_user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed profile of every readable user line, unchecked."""
    return tables(spark, data_dir).parsed_users


def decode_movie_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie line decoded from Latin-1, keeping every byte."""
    return parsing.decode_movie_text(tables(spark, data_dir).movie_lines)


def load_clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the clean user table: one valid profile per id."""
    return tables(spark, data_dir).users


def load_clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the clean movie table: one title per valid id."""
    return tables(spark, data_dir).movies


def load_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns one row per movie and genre set on its lines."""
    return tables(spark, data_dir).movie_genres


def load_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the clean rating table: valid, de-duplicated
    ratings of known users and movies (orphans dropped)."""
    return write_table(tables(spark, data_dir).ratings, new_run_dir(spark, "clean-ratings"))


def row_counts(t: Tables) -> DataFrame:
    """``(relation, stage, row_count)``: raw, parsed and clean rows of each
    input, and the clean movie-genre rows. Counting raw lines reads no
    column; over written tables every count comes from file metadata."""
    stages = [
        ("ratings", "raw", t.rating_lines), ("ratings", "parsed", t.parsed_ratings),
        ("ratings", "clean", t.ratings),
        ("movies", "raw", t.movie_lines), ("movies", "parsed", t.parsed_movies),
        ("movies", "clean", t.movies),
        ("users", "raw", t.user_lines), ("users", "parsed", t.parsed_users),
        ("users", "clean", t.users),
        ("movie_genres", "clean", t.movie_genres),
    ]
    out = None
    for relation, stage, df in stages:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(relation).alias("relation"), F.lit(stage).alias("stage"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out.select("relation", "stage", F.col("row_count").cast("bigint"))


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, parsed and clean row counts of each input relation. The rating
    lines are parsed once: parsed and clean counts come from one aggregate
    over the distinct parsed rows (a distinct row is clean when valid and
    of a known user and movie)."""
    t = tables(spark, data_dir)
    known = F.col("_u").isNotNull() & F.col("_m").isNotNull()
    ratings = _rating_groups(t).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("parsed"),
        F.count_if(_valid_rating() & known).alias("clean"),
    ).select(
        F.lit("ratings").alias("relation"),
        F.expr("stack(2, 'parsed', parsed, 'clean', clean) AS (stage, row_count)"),
    )
    others = row_counts(t).where(~((F.col("relation") == "ratings") & F.col("stage").isin("parsed", "clean")))
    return others.unionByName(ratings).select("relation", "stage", F.col("row_count").cast("bigint"))


def _rating_groups(t: Tables) -> DataFrame:
    """Distinct parsed rating rows with their number of ``copies`` and
    whether their user (``_u``) and movie (``_m``) are known. The lines are
    parsed once; every load figure of the ratings is an aggregate of this."""
    grouped = t.parsed_ratings.groupBy("user_id", "movie_id", "rating", "ts").agg(
        F.count(F.lit(1)).alias("copies")
    )
    known_users = t.users.select("user_id", F.lit(True).alias("_u"))
    known_movies = t.movies.select("movie_id", F.lit(True).alias("_m"))
    return grouped.join(known_users, "user_id", "left").join(known_movies, "movie_id", "left")


def _valid_rating():
    r = F.col("rating")
    return ~F.isnan(r) & (F.col("user_id") >= 1) & (F.col("movie_id") >= 1) & r.between(1.0, 5.0)


def quality_rule_counts(t: Tables) -> DataFrame:
    """``(rule, row_count)`` for the eight input checks of the rating lines.

    The lines are parsed once. Parsed rows are grouped into distinct rows
    with their number of copies; one aggregate over those groups (joined to
    the known user and movie ids) gives every rule, and the unreadable lines
    are the raw lines (counted from file metadata) minus the parsed rows."""
    flagged = _rating_groups(t)
    u, m, r, copies = F.col("user_id"), F.col("movie_id"), F.col("rating"), F.col("copies")
    nan = F.isnan(r)
    valid = _valid_rating()

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, copies)), F.lit(0))

    per_rule = flagged.agg(
        F.coalesce(F.sum(copies), F.lit(0)).alias("parsed"),
        rows_where(u == 0).alias("user_id_zero"),
        rows_where(u < 1).alias("user_id_below_1"),
        rows_where(m < 1).alias("movie_id_below_1"),
        rows_where(nan).alias("rating_nan"),
        rows_where(~nan & ((r < 1) | (r > 5))).alias("rating_out_of_range"),
        (F.coalesce(F.sum(copies), F.lit(0)) - F.count(F.lit(1))).alias("duplicate"),
        F.count_if(valid & (F.col("_u").isNull() | F.col("_m").isNull())).alias("orphan"),
    )
    raw = t.rating_lines.agg(F.count(F.lit(1)).alias("raw"))
    parsed = per_rule.select(
        F.expr(
            "stack(7, 'user_id_zero', user_id_zero, 'user_id_below_1', user_id_below_1, "
            "'movie_id_below_1', movie_id_below_1, 'rating_nan', rating_nan, "
            "'rating_out_of_range', rating_out_of_range, 'duplicate', duplicate, 'orphan', orphan) "
            "AS (rule, row_count)"
        )
    )
    malformed = (
        raw.select(F.col("raw").alias("v"))
        .unionByName(per_rule.select((-F.col("parsed")).alias("v")))
        .agg(F.sum("v").alias("row_count"))
        .select(F.lit("malformed").alias("rule"), "row_count")
    )
    return malformed.unionByName(parsed).select("rule", F.col("row_count").cast("bigint"))


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rating lines breaking each data-quality rule."""
    return quality_rule_counts(tables(spark, data_dir))
