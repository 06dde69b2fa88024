"""Each rating with the means that stood just before it, for training without looking ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmtally.functions.numeric import finish_mean_of, mean_parts, mean_parts_over
from filmtally.plans.tables import tables
from filmtally.sources.store import new_run_dir, write_table

#: Ratings of one movie or user are put in order in stretches of this many seconds.
STRETCH = 3600
PARTS = ("units", "n", "inexact", "sum")


def with_prior_mean(rows: DataFrame, ratings: DataFrame, by: str, name: str) -> DataFrame:
    """``rows`` with ``{name}_prior_count`` and ``{name}_prior_avg`` over all
    ``ratings`` of the same ``by`` with a strictly smaller ``ts``.

    Ratings are summed for each stretch of time first. Earlier stretches add
    up over these few sums, and only the ratings within one stretch are put in
    order together, so those of a much-rated movie are spread over many tasks."""
    stretch = F.floor(F.col("ts") / STRETCH).alias("stretch")
    sums = ratings.groupBy(by, stretch).agg(*mean_parts("rating", prefix="_part"))
    earlier = Window.partitionBy(by).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda part: F.max if part == "inexact" else F.sum
    before = sums.select(by, "stretch", *[total(p)(f"_part_{p}").over(earlier).alias(f"_before_{p}") for p in PARTS])
    within = Window.partitionBy(by, "stretch").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    both = rows.withColumn("stretch", stretch).join(before, [by, "stretch"]).select(
        "*", *mean_parts_over("rating", within, prefix="_within"))
    added = lambda p: F.coalesce(f"_before_{p}", F.lit(0)) + F.coalesce(f"_within_{p}", F.lit(0))
    return both.withColumns({f"_m_{p}": added(p) for p in PARTS}).select(
        *rows.columns, F.col("_m_n").alias(f"{name}_prior_count"), finish_mean_of().alias(f"{name}_prior_avg"))


def prior_means(ratings: DataFrame) -> DataFrame:
    """Written ``ratings`` with the mean of their movie, and of their user, just before each."""
    return with_prior_mean(with_prior_mean(ratings, ratings, "movie_id", "movie"), ratings, "user_id", "user")


def ratings_with_prior_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean rating with the number and mean of earlier ratings of its
    movie and by its user. Later ratings never change a row."""
    return prior_means(write_table(tables(spark, data_dir).ratings, new_run_dir(spark, "clean-ratings")))
