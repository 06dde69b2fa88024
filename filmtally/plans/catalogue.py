"""Answers about the movie catalogue itself: ratings by release decade.

The release date is the third field of a movie line, written ``dd-Mon-yyyy``
(two-digit day, English month abbreviation, four-digit year). A movie takes
the date of the line it keeps its title from (the smallest title, then the
smallest date, an unreadable date first). A missing or invalid date puts the
movie under a null decade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.functions.numeric import finish_mean_of, mean_parts, sum_mean_parts
from filmtally.functions.text import field
from filmtally.operators import parsing
from filmtally.plans.tables import tables

RELEASE_DATE = r"^[0-9]{2}-[A-Z][a-z]{2}-[0-9]{4}$"


def release_years(movie_lines: DataFrame) -> DataFrame:
    """``(movie_id, release_year)`` for every clean movie; the year is null
    when the kept line has no valid release date."""
    lines = parsing.movie_fields(movie_lines).where("readable AND movie_id >= 1")
    text = field(F.col("fields"), 3)
    date = F.when(text.rlike(RELEASE_DATE), F.call_function("try_to_date", text, F.lit("dd-MMM-yyyy")))
    kept = lines.groupBy("movie_id").agg(F.min(F.struct(F.col("title"), date.alias("d"))).alias("k"))
    return kept.select("movie_id", F.year("k.d").alias("release_year"))


def release_decade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release decade: clean movies, movies with ratings, rating rows and
    mean rating. Ratings are summed per movie before meeting the catalogue."""
    t = tables(spark, data_dir)
    decades = release_years(t.movie_lines).select(
        "movie_id", ((F.col("release_year") / 10).cast("int") * 10).alias("decade")
    )
    per_movie = t.ratings.groupBy("movie_id").agg(*mean_parts("rating"))
    joined = decades.join(per_movie, "movie_id", "left")
    return joined.groupBy("decade").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("_m_n").alias("rated_movies"),
        *sum_mean_parts(),
    ).select(
        F.col("decade").cast("int").alias("decade"),
        "movies",
        "rated_movies",
        F.coalesce(F.col("_m_n"), F.lit(0)).cast("bigint").alias("rating_rows"),
        finish_mean_of().alias("avg_rating"),
    )
