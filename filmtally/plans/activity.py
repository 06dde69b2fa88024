"""Rating activity over time, per movie and per user, and demographic
cohorts. Each job takes ``(spark, data_dir)``; dates and months come from
``ts`` (epoch seconds) in UTC.

Window functions run over pre-aggregated rows wherever the answer allows: a
movie's rolling counts work on its rating days (at most one row per day, a
bounded group even for the hottest movie), not on its ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmtally.functions.dates import utc_date, utc_month
from filmtally.functions.text import trim_space
from filmtally.functions.numeric import finish_mean_of, mean_parts, rounded_mean, sum_mean_parts
from filmtally.operators import answers as ops
from filmtally.plans.tables import Tables, tables
from filmtally.sources.store import new_run_dir, write_table

ACTIVE_MIN_RATINGS = 50


def _date(ts: str = "ts"):
    return utc_date(ts)


def _month(ts: str = "ts"):
    return utc_month(ts)


def daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: ratings, distinct users and movies, and mean rating."""
    r = tables(spark, data_dir).ratings
    return r.groupBy(_date().alias("rating_date")).agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.countDistinct("user_id").alias("user_count"),
        F.countDistinct("movie_id").alias("movie_count"),
        rounded_mean("rating").alias("avg_rating"),
    )


def monthly_averages(t: Tables) -> DataFrame:
    return t.ratings.groupBy("movie_id", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("rating_count"), rounded_mean("rating").alias("avg_rating")
    )


def monthly_movie_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and count of each movie per calendar month."""
    return monthly_averages(tables(spark, data_dir))


def top_movies_by_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most-rated movies of each month."""
    order = [F.col("rating_count").desc(), F.col("avg_rating").desc(), F.col("movie_id").asc()]
    ranked = ops.top_per_group(monthly_averages(tables(spark, data_dir)), "month", order, k)
    return ranked.select(
        "month", F.col("rank").cast("int").alias("rank"), "movie_id", "rating_count", "avg_rating"
    )


def movie_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: volume, distinct raters, mean, spread, first and last time."""
    r = tables(spark, data_dir).ratings
    return r.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.countDistinct("user_id").alias("rater_count"),
        rounded_mean("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.stddev_samp("rating").alias("stddev"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, distinct movies, mean, first and last time, and
    whether the user is active."""
    r = tables(spark, data_dir).ratings
    return r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.countDistinct("movie_id").alias("movie_count"),
        rounded_mean("rating").alias("avg_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ).withColumn("active", F.col("rating_count") >= ACTIVE_MIN_RATINGS)


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per movie and rating value."""
    r = tables(spark, data_dir).ratings
    return r.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("rating_rows"))


def first_rating_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped by the month of their first rating, and how many of them
    rate again 0, 1, 2, ... months later. Works on distinct (user, month)."""
    r = tables(spark, data_dir).ratings
    user_months = r.select("user_id", _month().alias("month")).distinct()
    # A user has at most one row per calendar month, so this window is small.
    joined = user_months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    after = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    return joined.groupBy("cohort_month", after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("users")
    )


def session_starts(ratings: DataFrame, gap: int = 1800) -> DataFrame:
    """``(user_id, movie_id, ts, bucket, start)``: each rating with the gap
    bucket of its time and whether it opens a session.

    A time opens a session when no earlier time of the user lies within
    ``gap`` seconds. With times bucketed by ``gap``, the nearest earlier time
    within the gap is in the same bucket or the one before, so every rating
    is also sent, as a shadow, to the next bucket; one window per (user,
    bucket) then sees each rating's predecessor. A user with a large share of
    all ratings is spread over many (user, bucket) tasks."""
    bucket = ((F.col("ts") - F.pmod(F.col("ts"), F.lit(gap))) / F.lit(gap)).cast("bigint")
    rows = ratings.select("user_id", "movie_id", "ts", bucket.alias("home"))
    copies = rows.select(
        "*", F.explode(F.array(F.lit(0), F.lit(1))).alias("shift")
    ).withColumn("bucket", F.col("home") + F.col("shift"))
    w = Window.partitionBy("user_id", "bucket").orderBy("ts", "shift")
    prev = F.lag("ts").over(w)
    flagged = copies.withColumn(
        "start", F.when(F.col("ts") - prev <= gap, F.lit(0)).otherwise(F.lit(1))
    )
    return flagged.where(F.col("shift") == 0).select("user_id", "movie_id", "ts", "bucket", "start")


def session_rows(flagged: DataFrame) -> DataFrame:
    """Adds ``session_no`` to rows flagged by :func:`session_starts`: the
    starts of the user's earlier buckets (one row per bucket, bounded by the
    time span) plus the running count of starts inside the bucket."""
    per_bucket = flagged.groupBy("user_id", "bucket").agg(F.sum("start").alias("starts"))
    earlier = Window.partitionBy("user_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "user_id", "bucket", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("offset")
    )
    running = Window.partitionBy("user_id", "bucket").orderBy(
        F.col("ts"), F.col("start").desc()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.join(offsets, ["user_id", "bucket"]).select(
        "user_id", "movie_id", "ts",
        (F.col("offset") + F.sum("start").over(running)).cast("int").alias("session_no"),
    )


def user_rating_sessions(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Each user's ratings split into sessions at gaps longer than ``gap``
    seconds; equal times never split. The flagged ratings are written once
    under the shared work folder, so the ratings are parsed and cleaned once
    although the numbering reads them twice."""
    return sessions_of(tables(spark, data_dir).ratings, gap)


def user_rating_sessions_hot_users(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """The sessions of users who hold at least 1% of all ratings, of whom
    there are at most a hundred."""
    ratings = tables(spark, data_dir).written_ratings
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    counts = write_table(counts, new_run_dir(spark, "user-counts"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    hot = counts.where(F.col("n") * 100 >= total).select("user_id")
    return sessions_of(ratings.join(F.broadcast(hot), "user_id", "left_semi"), gap)


def sessions_of(ratings: DataFrame, gap: int) -> DataFrame:
    """Sessions of each user of ``ratings``."""
    spark = ratings.sparkSession
    flagged = write_table(session_starts(ratings, gap), new_run_dir(spark, "sessions"))
    return session_rows(flagged).groupBy("user_id", "session_no").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("rating_rows"),
        F.countDistinct("movie_id").alias("movie_count"),
    )


def rolling_7day_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and rating day: that day's ratings, and the ratings and mean
    of the seven days ending that day. The window runs over per-day parts."""
    r = tables(spark, data_dir).ratings
    daily = r.groupBy("movie_id", _date().alias("rating_date")).agg(*mean_parts("rating"))
    day_no = F.datediff("rating_date", F.lit("1970-01-01"))
    w = Window.partitionBy("movie_id").orderBy(day_no).rangeBetween(-6, 0)
    rolled = daily.select(
        "movie_id",
        "rating_date",
        F.col("_m_n").alias("day_rows"),
        *[F.sum(c).over(w).alias(c) for c in ("_m_units", "_m_n", "_m_sum")],
        F.max("_m_inexact").over(w).alias("_m_inexact"),
    )
    return rolled.select(
        "movie_id", "rating_date", "day_rows",
        F.col("_m_n").alias("rows_7d"), finish_mean_of().alias("avg_7d"),
    )


def _cohort_stats(users: DataFrame, ratings: DataFrame, keys: list[str]) -> DataFrame:
    per_user = ratings.groupBy("user_id").agg(*mean_parts("rating"))
    joined = users.join(per_user, "user_id", "left")
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"),
        F.count("_m_n").alias("raters"),
        *sum_mean_parts(),
    ).select(
        *keys, "users", "raters",
        F.coalesce(F.col("_m_n"), F.lit(0)).cast("bigint").alias("rating_rows"),
        finish_mean_of().alias("avg_rating"),
    )


def occupation_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occupation (lower-cased, trimmed): users, raters, rating rows and
    mean rating. Ratings are summed per user before meeting the profiles."""
    t = tables(spark, data_dir)
    users = t.users.select("user_id", F.lower(trim_space("occupation")).alias("occupation"))
    return _cohort_stats(users, t.ratings, ["occupation"])


def age_band(age: str = "age"):
    a = F.col(age)
    return (
        F.when(a < 20, "under_20").when(a < 30, "20_29").when(a < 40, "30_39")
        .when(a < 50, "40_49").when(a < 60, "50_59").otherwise("60_plus")
    )


def age_gender_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age band and gender (upper-cased, trimmed): users, rating rows and
    mean rating."""
    t = tables(spark, data_dir)
    users = t.users.select(
        "user_id", age_band().alias("age_band"), F.upper(trim_space("gender")).alias("gender")
    )
    return _cohort_stats(users, t.ratings, ["age_band", "gender"]).drop("raters")


def user_movie_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of the user-by-movie matrix, for all users and active users.
    Both scopes come from one aggregate over the distinct (user, movie)
    pairs, each tagged with whether its user is active."""
    r = tables(spark, data_dir).ratings
    pairs = r.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.groupBy("user_id").agg((F.sum("n") >= ACTIVE_MIN_RATINGS).alias("active"))
    # Both sides start from the same pairs aggregate, whose shuffle Spark
    # reuses, so the ratings are read once.
    tagged = pairs.join(totals, "user_id")
    active = F.col("active")
    sums = tagged.agg(
        F.countDistinct("user_id").alias("users_all"),
        F.countDistinct("movie_id").alias("movies_all"),
        # Counting n (never null) keeps it in both branches, so the two read
        # the same pairs aggregate and its shuffle is reused.
        F.count("n").alias("pairs_all"),
        F.countDistinct(F.when(active, F.col("user_id"))).alias("users_active"),
        F.countDistinct(F.when(active, F.col("movie_id"))).alias("movies_active"),
        F.count(F.when(active, F.col("n"))).alias("pairs_active"),
    )
    scopes = sums.select(
        F.expr(
            "stack(2, 'all', users_all, movies_all, pairs_all, "
            "'active', users_active, movies_active, pairs_active) AS (scope, users, movies, pairs)"
        )
    )
    return scopes.select(
        "scope", "users", "movies", "pairs",
        (F.col("pairs") / (F.col("users") * F.col("movies"))).alias("density"),
    )


def repeat_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who rated one movie more than once: count, first and last time,
    and the rating at the last time (the highest if several share it)."""
    r = tables(spark, data_dir).ratings
    last = F.max(F.struct("ts", "rating"))
    return (
        r.groupBy("user_id", "movie_id")
        .agg(F.count(F.lit(1)).alias("rating_count"), F.min("ts").alias("first_ts"), last.alias("l"))
        .where(F.col("rating_count") >= 2)
        .select(
            "user_id", "movie_id", "rating_count", "first_ts",
            F.col("l.ts").alias("last_ts"), F.col("l.rating").alias("last_rating"),
        )
    )
