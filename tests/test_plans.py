"""Properties of the physical plans: no Python per row, pruned scans, a
top-k for the ranking, and one pass over the rating lines."""

import contextlib
import io

import pytest

from filmtally.plans import activity, answers, genres, loading, sketches
from filmtally.plans.tables import tables

from .conftest import data_dir


def plan_text(df):
    df.collect()  # let adaptive execution settle the final plan
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue().split("Initial Plan")[0]


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark, data_dir("sf0.01"))


@pytest.mark.parametrize(
    "build",
    [
        lambda t: answers.average_movie_ratings_of(t),
        lambda t: answers.top10_movies_of(t),
        lambda t: answers.user_favourite_genres_of(t),
        lambda t: answers.users_under_20_of(t),
        lambda t: answers.scientists_30_40_of(t),
    ],
)
def test_answers_run_without_python(t, build):
    plan = plan_text(build(t))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_rating_scan_reads_only_the_line(t):
    plan = plan_text(answers.average_movie_ratings_of(t))
    scans = [line for line in plan.splitlines() if "rating_lines.parquet" in line]
    assert scans and all("ReadSchema: struct<line:string>" in line for line in scans)


def test_top_ten_is_a_top_k(t):
    plan = plan_text(answers.top10_movies_of(t))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job",
    [
        answers.user_favourite_genres,
        genres.genre_rating_stats,
        genres.gender_genre_preferences,
        activity.user_movie_matrix_stats,
        activity.first_rating_cohorts,
    ],
)
def test_rating_lines_read_once(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.01")) if job is not answers.user_favourite_genres
                     else answers.user_favourite_genres_of(tables(spark, data_dir("sf0.01"))))
    assert plan.count("rating_lines.parquet") == 1


def test_genre_statistics_deal_ratings_out_by_user(spark):
    plan = plan_text(genres.genre_rating_stats(spark, data_dir("sf0.01")))
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line and "share#" in line]
    assert len(dealt) == 1


@pytest.mark.parametrize(
    "job",
    [
        sketches.approx_heavy_hitter_movies,
        activity.user_rating_sessions_hot_users,
    ],
)
def test_jobs_with_several_passes_read_written_tables(spark, job):
    assert "rating_lines.parquet" not in plan_text(job(spark, data_dir("sf0.01")))


def test_quality_counts_parse_once(spark):
    plan = plan_text(loading.quality_counts(spark, data_dir("sf0.01")))
    # One scan parses the lines; the raw count reads no column.
    parsing_scans = [
        line for line in plan.splitlines()
        if "rating_lines.parquet" in line and "ReadSchema: struct<line:string>" in line
    ]
    assert len(parsing_scans) == 1


def test_sessions_partition_by_user_and_time_bucket(t):
    from filmtally.plans.activity import session_starts

    plan = plan_text(session_starts(t.ratings))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("user_id" in w and "bucket" in w for w in windows)


def test_movie_means_combine_before_the_shuffle(t):
    plan = plan_text(answers.average_movie_ratings_of(t))
    lines = plan.splitlines()
    partial = [i for i, line in enumerate(lines) if "partial_sum" in line and "movie_id" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(movie_id" in line]
    # Printed top-down: the exchange sits above (before) the partial aggregate.
    assert partial and exchanges and min(exchanges) < max(partial)
