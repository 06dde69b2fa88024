"""The keyed store: upsert semantics, idempotence, crash safety and the
wide-cell export and scan."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from filmtally import schemas
from filmtally.operators import cells
from filmtally.sources.store import KeyedStore

SCHEMA = "k int, v string"


@pytest.fixture()
def store(spark):
    return KeyedStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_by_key_and_keeps_others(spark, store):
    schema = spark.createDataFrame([], SCHEMA).schema
    store.create("t", schema, ("k",))
    store.create("t", schema, ("k",))  # creating twice is harmless
    store.upsert("t", spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    new = spark.createDataFrame([(2, "c"), (3, "d")], SCHEMA)
    store.upsert("t", new)
    store.upsert("t", new)
    assert rows(store.read("t")) == [(1, "a"), (2, "c"), (3, "d")]


def test_a_small_write_rewrites_only_its_bucket(spark, store):
    schema = spark.createDataFrame([], SCHEMA).schema
    store.create("t", schema, ("k",))
    store.upsert("t", spark.createDataFrame([(i, "a") for i in range(200)], SCHEMA))
    store.upsert("t", spark.createDataFrame([(7, "b")], SCHEMA))
    parts = [name for name in os.listdir(os.path.join(store.root, "t", "v-000001", "rows")) if "=" in name]
    assert len(parts) == 1
    assert rows(store.read("t")) == [(i, "b" if i == 7 else "a") for i in range(200)]
    store.upsert("t", spark.createDataFrame([], SCHEMA))
    assert store.read("t").count() == 200 and store.stored_schema("t").names == ["k", "v"]


def test_null_keys_are_rejected(spark, store):
    schema = spark.createDataFrame([], SCHEMA).schema
    store.create("t", schema, ("k",))
    with pytest.raises(Exception):
        store.upsert("t", spark.createDataFrame([(None, "x")], SCHEMA))
    assert rows(store.read("t")) == []


def test_a_write_that_stopped_is_ignored(spark, store):
    schema = spark.createDataFrame([], SCHEMA).schema
    store.create("t", schema, ("k",))
    store.upsert("t", spark.createDataFrame([(1, "a")], SCHEMA))
    # Files of a later write that never committed.
    spark.createDataFrame([(1, "zzz")], SCHEMA).write.parquet(os.path.join(store.root, "t", "v-000001"))
    assert rows(store.read("t")) == [(1, "a")]
    store.upsert("t", spark.createDataFrame([(2, "b")], SCHEMA))
    assert rows(store.read("t")) == [(1, "a"), (2, "b")]


def test_cells_and_byte_order_scan(spark):
    top = spark.createDataFrame(
        [(r, 100 + r, f"t{r}", 5.0 if r == 1 else 3.8783, r) for r in range(1, 11)],
        "rank int, movie_id int, title string, avg_rating double, rating_count int",
    )
    wide = cells.to_wide_cells(top, "rank", "rank_", ("movie_id", "title", "avg_rating", "rating_count"))
    assert wide.count() == 40
    values = {(r.row_key, r.qualifier): r.value for r in wide.collect()}
    assert values[("rank_1", "avg_rating")] == "5.0" and values[("rank_2", "avg_rating")] == "3.8783"
    scanned = cells.scan_first_rows(wide, 5).collect()
    order = sorted({(r.row_pos, r.row_key) for r in scanned})
    assert [k for _, k in order] == ["rank_1", "rank_10", "rank_2", "rank_3", "rank_4"]
    assert len(scanned) == 20


def test_null_fields_give_no_cell(spark):
    df = spark.createDataFrame([(1, None, 2.0)], "id int, a string, b double")
    got = cells.to_wide_cells(df, "id", "user_", ("a", "b")).collect()
    assert [(r.row_key, r.qualifier, r.value) for r in got] == [("user_1", "b", "2.0")]


def test_wide_cell_store_schema():
    assert [f.name for f in schemas.WIDE_CELLS] == ["row_key", "family", "qualifier", "value"]


def test_store_reads_keep_declared_types(spark, store):
    schema, key = schemas.ANSWER_TABLES["users_under_20"]
    store.create("users_under_20", schema, key)
    df = spark.createDataFrame([(1, 19, "F", "student", "01234")], schema)
    store.upsert("users_under_20", df.withColumn("user_id", F.col("user_id").cast("bigint")))
    back = store.read("users_under_20")
    assert back.schema == schema and back.first().zip == "01234"


def test_drop_then_create_starts_empty(spark, store):
    schema = spark.createDataFrame([], SCHEMA).schema
    store.create("t", schema, ("k",))
    store.upsert("t", spark.createDataFrame([(1, "a")], SCHEMA))
    assert store.tables() == ["t"]
    store.drop("t")
    store.drop("t")  # dropping an absent table is harmless
    assert store.tables() == []
    store.create("t", schema, ("k",))
    assert rows(store.read("t")) == []
    store.upsert("t", spark.createDataFrame([(2, "b")], SCHEMA))
    assert rows(store.read("t")) == [(2, "b")]


def test_repeated_keys_in_one_write_keep_one_row(spark, store):
    schema = spark.createDataFrame([], SCHEMA).schema
    store.create("t", schema, ("k",))
    store.upsert("t", spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], SCHEMA))
    got = rows(store.read("t"))
    assert got == [(1, "b"), (2, "c")]
