"""Corrections to a store that holds clean users, clean ratings and the five
answers: users who asked to be forgotten, and corrected profiles.

Only what a correction can change is computed again. Answers per user lose or
change that user's row, means are taken anew for the movies whose ratings
changed, and the top list is ranked anew from the stored means.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmtally import schemas
from filmtally.operators import answers as ops
from filmtally.operators.cleaning import valid_users
from filmtally.plans.batch import BatchParams, BatchResult
from filmtally.plans.storage import answer_cells
from filmtally.sources.store import KeyedStore

STORED_TABLES = schemas.CLEAN_TABLES | schemas.ANSWER_TABLES
USER_TABLES = [name for name, (_, key) in STORED_TABLES.items() if "user_id" in key]


def store_clean_tables(result: BatchResult) -> KeyedStore:
    """Adds the clean users and ratings of a batch run to its store."""
    for name, rows in (("load_clean_users", result.clean.users), ("load_clean_ratings", result.clean.ratings)):
        result.store.create(name, *schemas.CLEAN_TABLES[name])
        result.store.upsert(name, rows)
    return result.store


def remove_users(store: KeyedStore, users: DataFrame, k: int = BatchParams.k) -> None:
    """Deletes the users of ``users (user_id)`` from every stored table and
    brings the means and ranks up to date. Older versions stay."""
    ratings, averages = store.read("load_clean_ratings"), store.read("average_movie_ratings")
    touched = ratings.join(users, "user_id", "left_semi").select("movie_id").distinct()
    for name in USER_TABLES:
        store.delete(name, users)
    left = store.read("load_clean_ratings").join(touched, "movie_id", "left_semi")
    means = ops.average_movie_ratings(left, averages.select("movie_id", "title"))
    store.delete("average_movie_ratings", touched.join(left, "movie_id", "left_anti"))
    store.upsert("average_movie_ratings", means)
    store.replace("top10_movies", ops.top_movies(store.read("average_movie_ratings"), k))


def table_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """``table_name, rows_before, rows_after, deleted_keys, changed_rows`` of one
    stored table, from one aggregate over both versions."""
    schema, key = STORED_TABLES[name]
    others = [F.col(c) for c in schema.names if c not in key]
    both = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    rows = both.groupBy(*key).agg(
        F.count_if(~F.col("_new")).alias("old"), F.count_if(F.col("_new")).alias("new"),
        F.count_distinct(F.struct(F.lit(0), *others)).alias("different"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return rows.agg(
        total("old").alias("rows_before"), total("new").alias("rows_after"),
        F.count_if((F.col("old") > 0) & (F.col("new") == 0)).alias("deleted_keys"),
        F.count_if((F.col("old") > 0) & (F.col("new") > 0) & (F.col("different") > 1)).alias("changed_rows"),
    ).select(F.lit(name).alias("table_name"), "*")


def forget_users(store: KeyedStore, users: DataFrame, k: int = BatchParams.k) -> DataFrame:
    """Erases ``users (user_id)`` from a store and returns what changed in each
    table. Files of older versions are removed once the new ones are stored;
    if others wrote some, the run fails and names them, as it may not remove
    them. Forgetting the same users again changes nothing."""
    before = {name: store.read(name) for name in STORED_TABLES}
    remove_users(store, users, k)
    changes = reduce(DataFrame.unionByName, [table_changes(n, old, store.read(n)) for n, old in before.items()])
    rows = changes.collect()  # one for each table
    left = [folder for name in STORED_TABLES for folder in store.purge(name)]
    if left:
        raise RuntimeError(f"older versions written by others may still hold these users: {left}")
    return store.spark.createDataFrame(rows, changes.schema)


def correct_profiles(store: KeyedStore, profiles: DataFrame, params: BatchParams = BatchParams()) -> DataFrame:
    """Applies corrected ``profiles`` (columns of the clean users) of stored
    users and returns every answer cell that changed: ``table_name, row_key,
    qualifier, old_value, new_value``.

    A user whose new profile is invalid is removed with all ratings. Applying
    the same profiles again changes nothing."""
    before = answer_cells({name: store.read(name) for name in schemas.ANSWER_TABLES})
    known = profiles.join(store.read("load_clean_users"), "user_id", "left_semi")
    valid = valid_users(known)
    remove_users(store, known.join(valid, "user_id", "left_anti").select("user_id"), params.k)
    store.upsert("load_clean_users", valid)
    favourites = store.read("user_favourite_genres")
    columns = [c for c in favourites.columns if c == "user_id" or c not in valid.columns]
    store.upsert("user_favourite_genres", favourites.select(*columns).join(valid, "user_id"))
    for name, cohort in (
        ("users_under_20", ops.users_younger_than(valid, params.age_limit)),
        ("scientists_30_40", ops.users_by_occupation(valid, params.occupation, params.min_age, params.max_age)),
    ):
        store.delete(name, valid.join(cohort, "user_id", "left_anti").select("user_id"))
        store.upsert(name, cohort)
    after = answer_cells({name: store.read(name) for name in schemas.ANSWER_TABLES})
    cell = ["table_name", "row_key", "qualifier"]
    both = before.withColumnRenamed("value", "old_value").join(after.withColumnRenamed("value", "new_value"), cell, "full")
    return both.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(*cell, "old_value", "new_value")
