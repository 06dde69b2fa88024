"""The landed inputs and the clean tables built from them.

Inputs, parsed rows and clean ratings are lazy: Catalyst optimizes them with
the query that uses them, so filters and column pruning reach the Parquet
scans. Clean users, movies and genres are written on first use and read back.
They are small beside the ratings, and adaptive execution can split the
ratings of a hot user or movie only if the other side of the join comes
straight from files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from filmtally.operators import cleaning, parsing
from filmtally.operators.answers import genre_lists
from filmtally.sources import landed
from filmtally.sources.store import new_run_dir, write_table


@dataclass
class Tables:
    spark: SparkSession
    data_dir: str

    # Landed inputs.
    @cached_property
    def rating_lines(self) -> DataFrame:
        return landed.rating_lines(self.spark, self.data_dir)

    @cached_property
    def movie_lines(self) -> DataFrame:
        return landed.movie_lines(self.spark, self.data_dir)

    @cached_property
    def user_lines(self) -> DataFrame:
        return landed.user_lines(self.spark, self.data_dir)

    @cached_property
    def genre_labels(self) -> DataFrame:
        return landed.genre_labels(self.spark, self.data_dir)

    @cached_property
    def stored_averages(self) -> DataFrame:
        return landed.stored_averages(self.spark, self.data_dir)

    # Parsed rows.
    @cached_property
    def parsed_ratings(self) -> DataFrame:
        return parsing.parse_rating_lines(self.rating_lines)

    @cached_property
    def parsed_movies(self) -> DataFrame:
        return parsing.parse_movie_lines(self.movie_lines)

    @cached_property
    def parsed_users(self) -> DataFrame:
        return parsing.parse_user_lines(self.user_lines)

    def _written(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, new_run_dir(self.spark, name))

    # Clean tables.
    @cached_property
    def users(self) -> DataFrame:
        return self._written(cleaning.clean_users(self.parsed_users), "clean-users")

    @cached_property
    def movies(self) -> DataFrame:
        return self._written(cleaning.clean_movies(self.parsed_movies), "clean-movies")

    @cached_property
    def movie_genres(self) -> DataFrame:
        return self._written(cleaning.movie_genres(self.movie_lines, self.genre_labels), "movie-genres")

    @cached_property
    def genre_lists(self) -> DataFrame:
        """All genres of a movie in one row."""
        return self._written(genre_lists(self.movie_genres), "genre-lists")

    @cached_property
    def user_ratings(self) -> DataFrame:
        """Valid ratings of known users, for answers per movie: those check
        the movie once per movie, after aggregating."""
        return cleaning.of_known_users(cleaning.distinct_valid(self.parsed_ratings), self.users)

    @cached_property
    def ratings(self) -> DataFrame:
        return cleaning.clean_ratings(self.parsed_ratings, self.users, self.movies)

    @cached_property
    def written_ratings(self) -> DataFrame:
        """The clean ratings as a table of their own, for jobs that read them more than once."""
        return self._written(self.ratings, "clean-ratings")


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
