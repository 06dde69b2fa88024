"""Jobs around the stored results: merging new averages into a previously
stored table, finding what a merge changes or leaves behind, and exporting
answers as wide-column cells. Each takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally import schemas
from filmtally.operators import cells as cell_ops
from filmtally.plans import answers
from filmtally.plans.batch import compute_answers
from filmtally.plans.tables import Tables, tables
from filmtally.sources.store import WIDE_KEY, KeyedStore, new_run_dir

TOP_MOVIE_CELLS = ("movie_id", "title", "avg_rating", "rating_count")
FAVOURITE_GENRE_CELLS = ("age", "occupation", "total_ratings", "favourite_genre", "genre_count")


def _new_averages(t: Tables) -> DataFrame:
    """The fresh per-movie averages in the stored table's types."""
    return answers.average_movie_ratings_of(t).select(
        F.col("movie_id").cast("bigint").alias("movie_id"), "title", "avg_rating", "rating_count"
    )


def merge_averages(spark: SparkSession, stored: DataFrame, new: DataFrame, root: str) -> KeyedStore:
    """Seeds a keyed store at ``root`` with ``stored`` and upserts ``new`` into
    it by movie_id; every stored movie not in ``new`` keeps its row."""
    store = KeyedStore(spark, root)
    store.create("stored_averages", schemas.STORED_AVERAGES, ("movie_id",))
    store.upsert("stored_averages", stored)
    store.upsert("stored_averages", new)
    return store


def upsert_average_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previously stored per-movie table after merging the new averages
    into it by movie_id; stale rows of other movies stay unchanged."""
    t = tables(spark, data_dir)
    store = merge_averages(spark, t.stored_averages, _new_averages(t), new_run_dir(spark, "merge"))
    return store.read("stored_averages")


def stale_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows that a new run does not refresh, and whether the movie is
    still in the catalogue."""
    t = tables(spark, data_dir)
    fresh = _new_averages(t).select("movie_id")
    catalogue = t.movies.select("movie_id", F.lit(True).alias("in_catalogue"))
    return (
        t.stored_averages.join(fresh, "movie_id", "left_anti")
        .join(catalogue, "movie_id", "left")
        .select(
            "movie_id", "title", "avg_rating", "rating_count",
            F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
        )
    )


def changed_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per new movie average: the stored values, the new ones, and whether
    the movie is new, changed or the same."""
    t = tables(spark, data_dir)
    new = _new_averages(t)
    old = t.stored_averages.select(
        "movie_id",
        F.col("title").alias("old_title"),
        F.col("avg_rating").alias("old_avg"),
        F.col("rating_count").alias("old_count"),
        F.lit(True).alias("_stored"),
    )
    joined = new.join(old, "movie_id", "left")
    same = (
        (F.col("old_avg") == F.col("avg_rating"))
        & (F.col("old_count") == F.col("rating_count"))
        & F.coalesce(F.col("old_title") == F.col("title"), F.lit(False))
    )
    change = (
        F.when(F.col("_stored").isNull(), F.lit("new"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(
        "movie_id",
        "old_avg",
        F.col("avg_rating").alias("new_avg"),
        "old_count",
        F.col("rating_count").alias("new_count"),
        change.alias("change"),
    )


def _stored_cells(spark: SparkSession, table: str, cells: DataFrame) -> DataFrame:
    store = KeyedStore(spark, new_run_dir(spark, "wide"))
    store.create(table, schemas.WIDE_CELLS, WIDE_KEY)
    store.upsert(table, cells)
    return store.read(table)


def top10_cells(t: Tables, k: int = 10) -> DataFrame:
    return cell_ops.to_wide_cells(answers.top10_movies_of(t, k), "rank", "rank_", TOP_MOVIE_CELLS)


def export_top10_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked top ten as wide-column cells keyed ``rank_<rank>``, stored
    in the wide table ml_top10_movies."""
    return _stored_cells(spark, "ml_top10_movies", top10_cells(tables(spark, data_dir)))


def export_favourite_genre_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active user's favourite genre as wide-column cells keyed
    ``user_<id>``, stored in the wide table ml_fav_genres."""
    fav = answers.user_favourite_genres_of(tables(spark, data_dir))
    cells = cell_ops.to_wide_cells(fav, "user_id", "user_", FAVOURITE_GENRE_CELLS)
    return _stored_cells(spark, "ml_fav_genres", cells)


def scan_wide_cells(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """All cells of the first ``limit`` row keys, in byte order, of the
    exported top-ten cells."""
    return cell_ops.scan_first_rows(top10_cells(tables(spark, data_dir)), limit)


def export_answer_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five answers flattened into one long table of text cells."""
    return answer_cells(compute_answers(tables(spark, data_dir)))


def answer_cells(answers_by_name: dict[str, DataFrame]) -> DataFrame:
    """Answers, by table name, as one long table of text cells."""
    out = None
    for name, df in answers_by_name.items():
        _, key = schemas.ANSWER_TABLES[name]
        part = cell_ops.to_text_cells(df, name, key[0])
        out = part if out is None else out.unionByName(part)
    return out


def upsert_wide_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """A wide table holding the top-20 cells after the top-10 cells are
    written over it: cells with the same coordinates are replaced, ranks 11
    to 20 stay."""
    t = tables(spark, data_dir)
    store = KeyedStore(spark, new_run_dir(spark, "wide"))
    store.create("ml_top10_movies", schemas.WIDE_CELLS, WIDE_KEY)
    store.upsert("ml_top10_movies", top10_cells(t, 20))
    store.upsert("ml_top10_movies", top10_cells(t, 10))
    return store.read("ml_top10_movies")
