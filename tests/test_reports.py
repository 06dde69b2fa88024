"""Reports and jobs compared with plain Python or with another job's answer."""

from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from filmtally.functions.dates import utc_date
from filmtally.plans import activity, batch, reports
from filmtally.plans.tables import tables
from filmtally.sources.landed import read_text_lines
from filmtally.operators.parsing import parse_movie_lines

from .conftest import data_dir


def half_up(total, n):
    return int(total * 10000 / n + 0.5) / 10000


def test_occupation_genre_report(spark):
    folder = data_dir("sf0.001")
    t = tables(spark, folder)
    job = {r.user_id: r.occupation.strip().lower() for r in t.users.collect()}
    titles = {r.movie_id: r.title for r in t.movies.collect()}
    genres = defaultdict(list)
    for r in t.movie_genres.collect():
        genres[r.movie_id].append(r.genre)
    groups = defaultdict(list)
    for r in t.ratings.collect():
        for genre in genres[r.movie_id]:
            groups[job[r.user_id], genre].append(r)
    want = set()
    for (occupation, genre), rows in groups.items():
        movies = [r.movie_id for r in rows]
        top = min(set(movies), key=lambda m: (-movies.count(m), m))
        want.add((occupation, genre, len({r.user_id for r in rows}), len(rows),
                  half_up(sum(r.rating for r in rows), len(rows)), titles[top]))
    assert {tuple(r) for r in reports.sql_occupation_genre_report(spark, folder).collect()} == want


def test_films_under_several_ids(spark):
    folder = data_dir("sf0.01")
    t = tables(spark, folder)
    ratings = defaultdict(list)
    for r in t.ratings.collect():
        ratings[r.movie_id].append(r.rating)
    films = defaultdict(dict)
    for r in t.movies.collect():
        if r.title.lower().strip(" "):
            films[r.title.lower().strip(" ")][r.movie_id] = r.title
    want = {}
    for ids in films.values():
        if len(ids) > 1:
            given = [x for i in ids for x in ratings[i]]
            want[min(ids)] = (ids[min(ids)], sorted(ids), len(given), half_up(sum(given), len(given)) if given else None)
    got = {r.movie_id: tuple(r)[1:] for r in reports.films_under_several_ids(spark, folder).collect()}
    assert got == want


def test_hot_users_have_the_same_sessions(spark):
    folder = data_dir("sf0.001")
    counts = {r.user_id: r["count"] for r in tables(spark, folder).ratings.groupBy("user_id").count().collect()}
    hot = {u for u, n in counts.items() if 100 * n >= sum(counts.values())}
    want = {tuple(r) for r in activity.user_rating_sessions(spark, folder).collect() if r.user_id in hot}
    assert hot and {tuple(r) for r in activity.user_rating_sessions_hot_users(spark, folder).collect()} == want


def test_altered_tables_show_in_the_comparison(spark):
    name = "average_movie_ratings"
    rows = [(1, "a", 3.5, 2), (2, "b", 4.0, 1)]
    schema = "movie_id int, title string, avg_rating double, rating_count int"
    answer = spark.createDataFrame(rows, schema)
    check = lambda stored: tuple(batch.compare_tables(name, answer, stored).first())[1:]
    assert check(answer) == (0, 0, True)
    assert check(spark.createDataFrame(rows[:1], schema)) == (1, 0, True)
    assert check(spark.createDataFrame([*rows, (3, "c", 1.0, 1)], schema)) == (0, 1, True)
    assert check(answer.withColumn("rating_count", F.col("rating_count").cast("long"))) == (0, 0, False)


@pytest.mark.parametrize("seconds, date", [(0, "1970-01-01"), (1_600_000_000_000_000, None), (-1, "1969-12-31")])
def test_dates_beyond_the_calendar_are_null(spark, seconds, date):
    got = spark.createDataFrame([(seconds,)], "ts long").select(utc_date("ts").cast("string")).first()[0]
    assert got == date


def test_latin1_movie_files_keep_their_accents(spark, tmp_path):
    flags = "|".join(["0"] * 19)
    (tmp_path / "u.item").write_bytes(f"1|Amélie ø|01-Jan-2001||http://x|{flags}\r\n".encode("latin-1"))
    rows = parse_movie_lines(read_text_lines(spark, str(tmp_path), None)).collect()
    assert [(r.movie_id, r.title) for r in rows] == [(1, "Amélie ø")]
