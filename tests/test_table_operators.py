"""The small table operators on made-up rows."""

import math

from pyspark.sql import types as T

from filmtally.operators import tables as ops
from filmtally.plans.tables import tables

from .conftest import data_dir


def test_drop_incomplete_removes_nulls_and_nan(spark):
    df = spark.createDataFrame([(1, 2.0), (None, 1.0), (2, math.nan), (3, None)], "a int, b double")
    assert [tuple(r) for r in ops.drop_incomplete(df).collect()] == [(1, 2.0)]


def test_smallest_per_key_is_repeatable(spark):
    df = spark.createDataFrame([(1, 30, "b"), (1, 25, "z"), (1, 25, "a"), (2, 1, "x")], "k int, a int, s string")
    got = sorted(tuple(r) for r in ops.smallest_per_key(df, ["k"]).collect())
    assert got == [(1, 25, "a"), (2, 1, "x")]


def test_conform_orders_and_casts(spark):
    df = spark.createDataFrame([("t", 7)], "title string, movie_id bigint")
    schema = T.StructType([T.StructField("movie_id", T.IntegerType()), T.StructField("title", T.StringType())])
    out = ops.conform(df, schema)
    assert out.schema == schema and tuple(out.first()) == (7, "t")


def test_preview_in_key_order(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    assert [r.k for r in ops.preview(df, ["k"], 2, "k").collect()] == [1, 2]


def test_sql_over_views_matches_dataframe_answer(spark):
    t = tables(spark, data_dir("sf0.01"))
    by_sql = ops.sql_over_views(spark, t, "SELECT user_id FROM usr WHERE age < 20")
    assert sorted(r.user_id for r in by_sql.collect()) == sorted(
        r.user_id for r in t.users.where("age < 20").collect()
    )


def test_cached_releases_frames(spark):
    df = spark.range(10)
    with ops.cached(df) as (kept,):
        assert kept.is_cached
    assert not df.is_cached
