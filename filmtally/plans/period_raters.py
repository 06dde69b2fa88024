"""Distinct raters of any period from one stored sketch a day.

A theta sketch stands for a set of users in bounded space. Sketches of single
days merge into those of weeks, months or years, and two periods can be
intersected, which tells how many raters came back. After a day is stored, its
ratings are not read again. Merging the same users twice changes nothing, so
late lines and repeated runs are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmtally.functions.dates import utc_date
from filmtally.plans.tables import tables
from filmtally.sources.store import KeyedStore, new_run_dir, write_table

#: A sketch keeps up to 2**14 hashes (128 KB), for a standard error of 0.8%.
SKETCH_BITS = 14
DAILY_RATERS = T.StructType([T.StructField("rating_date", T.DateType()), T.StructField("raters", T.BinaryType())])
PERIODS = ("day", "week", "month", "quarter", "year")


def add_ratings(store: KeyedStore, ratings: DataFrame) -> None:
    """Merges ``ratings (user_id, ts)`` into the stored daily sketches. Only
    days that they touch are written; times outside the calendar are left out."""
    store.create("daily_raters", DAILY_RATERS, ("rating_date",))
    new = write_table(
        ratings.groupBy(utc_date("ts").alias("rating_date")).agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("raters"))
        .where("rating_date is not null"), new_run_dir(store.spark, "new-raters"))
    known = store.read("daily_raters").join(new.select("rating_date"), "rating_date", "left_semi")
    store.upsert("daily_raters", _merged(new.unionByName(known), "rating_date"))


def _merged(sketches: DataFrame, *by: str) -> DataFrame:
    return sketches.groupBy(*by).agg(F.theta_union_agg("raters", SKETCH_BITS).alias("raters"))


def raters_between(daily: DataFrame, first: str, last: str) -> int:
    """Estimated distinct raters from the day ``first`` to the day ``last``, both included."""
    days = daily.where(F.col("rating_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.theta_sketch_estimate(F.theta_union_agg("raters", SKETCH_BITS))).first()[0] or 0


def raters_of_periods(daily: DataFrame) -> DataFrame:
    """``(period, first_day, raters, returning_raters)`` of every calendar day,
    week (from Monday), month, quarter and year with ratings; those who
    return also rated in the period just before. Both are estimates."""
    starts = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.date_trunc(p, "rating_date").cast("date").alias("first_day")) for p in PERIODS]))
    spread = daily.select(starts.alias("at"), "raters").select("at.*", "raters")
    merged = write_table(_merged(spread, "period", "first_day"), new_run_dir(daily.sparkSession, "period-raters"))
    step = {"day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months", "year": "1 year"}
    following = F.coalesce(*[
        F.when(F.col("period") == p, (F.col("first_day") + F.expr(f"interval {length}")).cast("date")) for p, length in step.items()])
    before = merged.select("period", following.alias("first_day"), F.col("raters").alias("earlier"))
    both = F.theta_sketch_estimate(F.theta_intersection("raters", "earlier"))
    return merged.join(before, ["period", "first_day"], "left").select(
        "period", "first_day", F.theta_sketch_estimate("raters").alias("raters"),
        F.when(F.col("earlier").isNull(), F.lit(0)).otherwise(both).cast("bigint").alias("returning_raters"))


def raters_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the daily sketches of all clean ratings and answers every calendar period from them."""
    store = KeyedStore(spark, new_run_dir(spark, "raters"))
    add_ratings(store, tables(spark, data_dir).ratings)
    return raters_of_periods(store.read("daily_raters"))
