"""Jobs whose result SQL cannot state, checked against brute-force versions
computed in plain Python over the same clean tables."""

import math
import re
import unicodedata
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from filmtally.plans import graph, search, sketches
from filmtally.plans.tables import tables

from .conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def ratings_pd(spark, folder):
    return tables(spark, folder).ratings.toPandas()


def test_components_match_union_find(spark, folder, ratings_pd):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in zip(ratings_pd.user_id, ratings_pd.movie_id):
        a, b = find(("user", u)), find(("movie", m))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {}
    for nodes in members.values():
        label = min(i for kind, i in nodes if kind == "user")
        for kind, i in nodes:
            want[(kind, i)] = label
    got = {(r.kind, r.id): r.component for r in graph.rater_components(spark, folder).collect()}
    assert got == want


def test_distinct_raters_within_bounds(spark, folder, ratings_pd):
    exact = ratings_pd.groupby("movie_id").user_id.nunique()
    got = {r.movie_id: r.approx_raters for r in sketches.approx_distinct_raters_per_movie(spark, folder).collect()}
    assert set(got) == set(exact.index)
    within = sum(abs(got[m] - n) <= 0.05 * n for m, n in exact.items())
    assert within >= 0.95 * len(exact)
    assert all(0.95 <= got[m] <= 1.05 for m, n in exact.items() if n == 1)


def test_sketches_of_few_raters_are_small(spark):
    rows = spark.range(30).selectExpr("id % 10 AS movie_id", "id AS user_id")
    assert all(len(r.raters) < 200 for r in sketches.rater_sketches(rows).collect())


def test_distinct_users_per_day_within_bounds(spark, folder, ratings_pd):
    day = pd.to_datetime(ratings_pd.ts, unit="s", utc=True).dt.date
    exact = ratings_pd.assign(day=day).groupby("day").user_id.nunique()
    got = {r.rating_date: r.approx_users for r in sketches.approx_distinct_users_per_day(spark, folder).collect()}
    assert set(got) == set(exact.index)
    assert sum(abs(got[d] - n) <= 0.05 * n for d, n in exact.items()) >= 0.95 * len(exact)


def test_median_rank_error(spark, folder, ratings_pd):
    got = {r.movie_id: r.median_rating for r in sketches.approx_median_rating_per_movie(spark, folder).collect()}
    for movie, values in ratings_pd.groupby("movie_id").rating:
        v, n = got[movie], len(values)
        assert v in set(values)
        assert (values <= v).sum() >= 0.49 * n and (values >= v).sum() >= 0.49 * n


def test_heavy_hitters(spark, folder, ratings_pd):
    n = len(ratings_pd)
    counts = ratings_pd.groupby("movie_id").size()
    got = {r.movie_id: r.approx_count for r in sketches.approx_heavy_hitter_movies(spark, folder).collect()}
    assert {m for m, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[m] >= 0.009 * n and abs(c - counts[m]) <= 0.001 * n for m, c in got.items())


def _python_words(title):
    folded = "".join(
        c for c in unicodedata.normalize("NFD", title.lower()) if not unicodedata.combining(c)
    )
    return re.findall(r"[^\W_]+", folded)


def test_title_index_matches_python(spark, folder):
    movies = tables(spark, folder).movies.collect()
    want = defaultdict(list)
    for row in movies:
        for pos, word in enumerate(_python_words(row.title), start=1):
            want[(word, row.movie_id)].append(pos)
    got = {(r.word, r.movie_id): list(r.positions) for r in search.title_search_index(spark, folder).collect()}
    assert got == dict(want)


def test_accent_folding_examples(spark):
    df = spark.createDataFrame([("Café Noël Ñandú Ørsted",)], "t string")
    got = df.select(search.fold(F.col("t")).alias("f")).first().f
    assert got == "cafe noel nandu ørsted"


def test_a_long_chain_is_one_component(spark):
    chain = [(i, i) for i in range(1, 301)] + [(i + 1, i) for i in range(1, 300)] + [(900, 900)]
    got = graph.component_labels(spark.createDataFrame(chain, "user_id long, movie_id long")).collect()
    assert len(got) == 602
    assert all(r.component == (900 if r.id == 900 else 1) for r in got)
