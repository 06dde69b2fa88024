"""Approximate answers from mergeable sketches: distinct counts (HyperLogLog)
and quantiles (Greenwald-Khanna summaries). Each job takes
``(spark, data_dir)``. A sketch is built per partition and merged, so a hot
movie or day costs no more shuffle than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.functions.dates import utc_date
from filmtally.plans.tables import tables
from filmtally.sources.store import new_run_dir, write_table

# Relative standard deviation asked of the distinct-count sketches; the
# answers must hold 5% for 95% of the groups, which is two standard deviations
# of 1%.
DISTINCT_RSD = 0.01
# A movie's sketch has up to 2**14 registers, for a standard error of 0.8%. It
# starts as a short list of hashes, so the many movies with few raters stay small.
SKETCH_BITS = 14
# Accuracy of the quantile summaries: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000


def rater_sketches(ratings: DataFrame) -> DataFrame:
    """``(movie_id, raters)``: a sketch of each movie's different users."""
    return ratings.groupBy("movie_id").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("raters"))


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per movie over the clean ratings."""
    return rater_sketches(tables(spark, data_dir).ratings).select(
        "movie_id", F.hll_sketch_estimate("raters").cast("double").alias("approx_raters")
    )


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per UTC event day."""
    r = tables(spark, data_dir).ratings
    return r.groupBy(utc_date("ts").alias("rating_date")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("approx_users")
    )


def approx_median_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """An approximate median rating per movie: one of its rating values
    whose rank is within 1/10000 of the rows of the middle."""
    r = tables(spark, data_dir).ratings
    return r.groupBy("movie_id").agg(
        F.percentile_approx("rating", 0.5, QUANTILE_ACCURACY).alias("median_rating")
    )


def approx_heavy_hitter_movies(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Movies with at least ``share`` of all clean ratings, with their counts.

    Per-movie counts are combined map-side before the shuffle, so each map
    task sends one partial count per movie it saw; the counts are then exact,
    which is within any error bound. They are written, and their sum is the total."""
    r = tables(spark, data_dir).ratings
    counts = write_table(r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("approx_count")),
                         new_run_dir(spark, "movie-counts"))
    total = counts.agg(F.sum("approx_count").alias("n")).first()["n"]
    if not total:
        return counts.where(F.lit(False)).select("movie_id", "approx_count", F.lit(0.0).alias("share"))
    return counts.where(F.col("approx_count") >= F.lit(share * total)).select(
        "movie_id", "approx_count", (F.col("approx_count") / F.lit(float(total))).alias("share")
    )
