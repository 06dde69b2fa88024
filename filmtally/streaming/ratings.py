"""Structured Streaming jobs over rating lines as they land.

Landed rating files arrive in a folder; ``rating_line_stream`` reads them as
a stream with the declared schema. The user and movie catalogues are static
tables read once when a job starts.

* ``start_clean_sink`` parses, validates and de-duplicates the lines into a
  clean rating table (a file sink, exactly once through its checkpoint) and
  writes rejected lines with their reason to a quarantine table.
  De-duplication state spans the whole stream, so a rating seen again months
  later is still dropped.
* The ``start_*`` jobs below it read the clean table as a stream and keep
  keyed tables current. Each is a stateful aggregation (or, for favourite
  genres, a per-user state of at most one count per genre) in update mode
  whose micro-batches upsert the *absolute* values of the changed keys into
  a keyed store, so replaying a batch after a failure rewrites the same
  rows.
* ``start_late_lines_log`` appends lines that land more than a day after
  their event time.

Every job keeps its progress in its own checkpoint folder: a restart after a
stop neither loses nor counts a line twice. State that grows with the stream
is kept in RocksDB on the executors' disks, not in their memory.
"""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from filmtally import schemas
from filmtally.functions.dates import utc_date
from filmtally.functions.numeric import finish_mean_of, mean_parts
from filmtally.operators import answers as ops
from filmtally.operators import parsing
from filmtally.plans.quality import LATE_AFTER_SECONDS, lateness_seconds
from filmtally.sources.store import KeyedStore

ACTIVE_MIN_RATINGS = 50
TOTAL_MARK = ops.TOTAL_MARK


@dataclass
class Catalogue:
    """The static tables a streaming job reads once at start."""

    users: DataFrame
    movies: DataFrame
    movie_genres: DataFrame


def rating_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.RATING_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def clean_rating_stream(spark: SparkSession, clean_dir: str) -> DataFrame:
    return spark.readStream.schema(schemas.RATINGS).parquet(clean_dir)


_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
#: RocksDB with one memory limit for all the state that an executor holds.
STATE_ON_DISK = {
    _PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started meanwhile keep their state on disk, unless the session
    names another state store. The session's settings come back afterwards."""
    other = spark.conf.get(_PROVIDER, None) not in (None, STATE_ON_DISK[_PROVIDER])
    new = {} if other else {k: v for k, v in STATE_ON_DISK.items() if spark.conf.get(k, None) is None}
    try:
        for name, value in new.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in new:
            spark.conf.unset(name)


def _run(spark: SparkSession, writer, trigger_once: bool, path: str | None = None) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    with state_on_disk(spark):
        return writer.start(path) if path else writer.start()


def start_clean_sink(
    lines: DataFrame, catalogue: Catalogue, clean_dir: str, quarantine_dir: str,
    checkpoint_dir: str, trigger_once: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Starts the clean-rating sink and the quarantine of rejected lines. Files
    may land in any order: the places of all rejected lines, which are few,
    are remembered, so none is dropped for being late."""
    fields = parsing.rating_fields(lines, keep=("file_name", "line_no", "line", "arrived_at"))
    users = catalogue.users.select("user_id", F.lit(True).alias("_u"))
    movies = catalogue.movies.select("movie_id", F.lit(True).alias("_m"))
    checked = fields.join(users, "user_id", "left").join(movies, "movie_id", "left")
    u, m, r = F.col("user_id"), F.col("movie_id"), F.col("rating")
    reason = (
        F.when(~F.col("readable"), "malformed")
        .when(F.isnan(r), "rating_nan")
        .when((u < 1) | (m < 1), "invalid_id")
        .when((r < 1) | (r > 5), "rating_out_of_range")
        .when(F.col("_u").isNull(), "unknown_user")
        .when(F.col("_m").isNull(), "unknown_movie")
    )
    tagged = checked.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).select(*parsing.RATING_COLUMNS).dropDuplicates(
        list(parsing.RATING_COLUMNS)
    )
    clean_q = _run(
        clean.sparkSession, clean.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", posixpath.join(checkpoint_dir, "clean")),
        trigger_once, clean_dir,
    )
    rejected = (
        tagged.where(F.col("reason").isNotNull())
        .dropDuplicates(["file_name", "line_no"])
        .select("file_name", "line_no", "line", "reason")
    )
    quarantine_q = _run(
        rejected.sparkSession, rejected.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", posixpath.join(checkpoint_dir, "quarantine")),
        trigger_once, quarantine_dir,
    )
    return clean_q, quarantine_q


def _upserting(store: KeyedStore, table: str, schema, key, finish):
    store.create(table, schema, key)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.upsert(table, finish(batch))

    return write


def start_average_ratings(
    clean: DataFrame, catalogue: Catalogue, store: KeyedStore, checkpoint_dir: str,
    k: int = 10, trigger_once: bool = True,
) -> StreamingQuery:
    """Keeps ``average_movie_ratings`` (by movie_id) and ``top10_movies`` (by
    rank) current: each batch upserts the changed movies' full mean and
    count, then re-ranks the stored averages and replaces the ranks."""
    parts = clean.groupBy("movie_id").agg(*mean_parts("rating"))
    titles = catalogue.movies.select("movie_id", "title")
    store.create("average_movie_ratings", *schemas.ANSWER_TABLES["average_movie_ratings"])
    store.create("top10_movies", *schemas.ANSWER_TABLES["top10_movies"])

    def write(batch: DataFrame, batch_id: int) -> None:
        averages = batch.join(titles, "movie_id", "left").select(
            F.col("movie_id").cast("int").alias("movie_id"),
            "title",
            finish_mean_of().alias("avg_rating"),
            F.col("_m_n").cast("int").alias("rating_count"),
        )
        store.upsert("average_movie_ratings", averages)
        store.upsert("top10_movies", ops.top_movies(store.read("average_movie_ratings"), k))

    return _run(
        parts.sparkSession, parts.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", posixpath.join(checkpoint_dir, "averages")),
        trigger_once,
    )


def start_daily_counts(
    clean: DataFrame, store: KeyedStore, checkpoint_dir: str, trigger_once: bool = True
) -> StreamingQuery:
    """Keeps ``daily_rating_counts`` (by rating_date) current. No watermark:
    a line landing months after its event still updates its day; the state
    holds one row per calendar day."""
    parts = clean.groupBy(utc_date("ts").alias("rating_date")).agg(*mean_parts("rating"))
    schema = "rating_date date, rating_rows bigint, avg_rating double"

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "rating_date", F.col("_m_n").alias("rating_rows"), finish_mean_of().alias("avg_rating")
        )

    write = _upserting(store, "daily_rating_counts", _schema(schema), ("rating_date",), finish)
    return _run(
        parts.sparkSession, parts.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", posixpath.join(checkpoint_dir, "daily")),
        trigger_once,
    )


def start_daily_counts_watermark(
    clean: DataFrame, out_dir: str, checkpoint_dir: str, delay: str = "3 days",
    trigger_once: bool = True,
) -> StreamingQuery:
    """Appends one final row per event day once the event-time high-water
    mark is ``delay`` past the day's end; lines arriving after that are
    dropped, which keeps the state to the open days only."""
    events = clean.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    days = events.groupBy(F.window("event_time", "1 day")).agg(*mean_parts("rating"))
    out = days.select(
        utc_date(F.unix_seconds(F.col("window.start"))).alias("rating_date"),
        F.col("_m_n").alias("rating_rows"),
        finish_mean_of().alias("avg_rating"),
    )
    return _run(
        out.sparkSession, out.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", posixpath.join(checkpoint_dir, "daily_watermark")),
        trigger_once, out_dir,
    )


def start_user_activity(
    clean: DataFrame, store: KeyedStore, checkpoint_dir: str, trigger_once: bool = True
) -> StreamingQuery:
    """Keeps ``user_activity`` (by user_id): rating count, latest rating time
    and whether the user is active."""
    agg = clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_ratings"), F.max("ts").alias("last_ts")
    )
    schema = "user_id bigint, total_ratings bigint, last_ts bigint, active boolean"

    def finish(batch: DataFrame) -> DataFrame:
        return batch.withColumn("active", F.col("total_ratings") >= ACTIVE_MIN_RATINGS)

    write = _upserting(store, "user_activity", _schema(schema), ("user_id",), finish)
    return _run(
        agg.sparkSession, agg.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", posixpath.join(checkpoint_dir, "activity")),
        trigger_once,
    )


FAVOURITE_STATE = "genres array<string>, counts array<bigint>, total bigint"
FAVOURITE_OUT = "user_id bigint, total_ratings bigint, favourite_genre string, genre_count bigint"


def fold_genre_counts(min_ratings: int):
    """The per-user state update of :func:`start_favourite_genres`: adds a
    batch's genre rows to the user's counts and emits the user's favourite
    once they have ``min_ratings`` ratings. Only pandas is used, so the
    function travels to executors by value."""

    def update(key, batches, state):
        if state.exists:
            genres, counts, total = state.get
            tally = dict(zip(genres, counts))
        else:
            tally, total = {}, 0
        for pdf in batches:
            seen = pdf["genre"].value_counts()
            for genre, n in seen.items():
                if genre == TOTAL_MARK:
                    total += int(n)
                else:
                    tally[genre] = tally.get(genre, 0) + int(n)
        state.update((list(tally), [tally[g] for g in tally], total))
        if total >= min_ratings and tally:
            best = min(tally, key=lambda g: (-tally[g], g))
            yield pd.DataFrame({
                "user_id": [key[0]], "total_ratings": [total],
                "favourite_genre": [best], "genre_count": [tally[best]],
            })

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return update


def start_favourite_genres(
    clean: DataFrame, catalogue: Catalogue, store: KeyedStore, checkpoint_dir: str,
    min_ratings: int = ACTIVE_MIN_RATINGS, trigger_once: bool = True,
) -> StreamingQuery:
    """Keeps ``user_favourite_genres`` (by user_id) current.

    Each rating is spread over its movie's genres plus a mark that counts the
    user's total. A per-user state (at most one count per genre) folds in
    each batch and emits the users whose favourite may have changed, once
    they reach ``min_ratings``; only those users are upserted."""
    genres = ops.genre_lists(catalogue.movie_genres)
    spread = clean.join(genres, "movie_id", "left").select(
        "user_id",
        F.explode(
            F.concat(F.array(F.lit(TOTAL_MARK)), F.coalesce("genres", F.array().cast("array<string>")))
        ).alias("genre"),
    )
    favourites = spread.groupBy("user_id").applyInPandasWithState(
        fold_genre_counts(min_ratings), FAVOURITE_OUT, FAVOURITE_STATE, "update",
        GroupStateTimeout.NoTimeout,
    )
    store.create("user_favourite_genres", *schemas.ANSWER_TABLES["user_favourite_genres"])
    profiles = catalogue.users

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(profiles, "user_id", "left").select(
            F.col("user_id").cast("int").alias("user_id"),
            F.col("age").cast("int").alias("age"),
            "gender", "occupation", "zip",
            F.col("total_ratings").cast("int").alias("total_ratings"),
            "favourite_genre",
            F.col("genre_count").cast("int").alias("genre_count"),
        )
        store.upsert("user_favourite_genres", rows)

    return _run(
        favourites.sparkSession, favourites.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", posixpath.join(checkpoint_dir, "favourites")),
        trigger_once,
    )


def start_late_lines_log(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger_once: bool = True
) -> StreamingQuery:
    """Appends each readable line that lands more than a day after its event
    time, once per landed position even when delivered twice or out of order."""
    fields = parsing.rating_fields(lines, keep=("file_name", "line_no", "arrived_at"))
    late = (
        fields.where("readable")
        .withColumn("lateness_s", lateness_seconds())
        .where(F.col("lateness_s") > LATE_AFTER_SECONDS)
        .dropDuplicates(["file_name", "line_no"])
        .select("file_name", "line_no", "user_id", "movie_id", "ts", "lateness_s")
    )
    return _run(
        late.sparkSession, late.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", posixpath.join(checkpoint_dir, "late")),
        trigger_once, out_dir,
    )


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)
