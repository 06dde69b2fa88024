"""Parsing and cleaning on small hand-built line tables with dirty rows.

Every row below is made up for the test; expected results are derived by
hand from the cleaning rules.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from filmtally import schemas
from filmtally.operators import answers, cleaning, parsing

T0 = dt.datetime(2020, 1, 1)

RATING_TEXT = [
    "1\t1\t5\t100",          # kept
    "1\t1\t5\t100",          # exact duplicate
    "1\t1\t3\t200",          # kept: a repeat rating
    "1\t2\t4\t100\textra",   # kept: extra field ignored
    "2\t2\t4.5\t100",        # kept: fractional
    "2\t3\t1\t100",          # kept: lower bound
    "2\t1\t0\t100",          # below range
    "2\t1\t6\t100",          # above range
    "2\t1\tnan\t100",        # parses, then dropped as NaN
    "0\t1\t3\t100",          # invalid id
    "9\t1\t3\t100",          # unknown user
    "1\t9\t3\t100",          # unknown movie
    "1\t1\t3",               # malformed: short
    "1.0\t1\t3\t100",        # malformed: id is not an integer
]

MOVIE_TEXT = [
    "1|Alpha||||0|1|0|0|0|0|0|0|1|0|0|0|0|0|0|0|0|0|0",  # Action and Drama
    "2|Café||||0|0|0|0|0|1|0|0|0|0|0|0|0|0|0|0|0|0|0",   # Comedy; accented title
    "3|||||0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0",        # empty title; default genre
    "4|Cut||||0|1",                                      # short line keeps Action
    "5|Bare",                                            # no genre rows
    "x|Bad",                                             # malformed
    "0|Zero",                                            # invalid id
]

USER_TEXT = [
    "1|19|F|student|01234",     # under 20; leading zero
    "2|20|M|writer|A1B2C",      # not under 20
    "3|30|F|Scientist|11111",   # lower bound; mixed case
    "4|40|M|scientist|22222",   # upper bound
    "5|41|M|scientist|33333",   # too old
    "6|35|F|scientist |44444",  # trailing space: no match
    "7|0|M|none|55555",         # invalid age
    "8|25|M|artist",            # malformed: short
]


@pytest.fixture(scope="module")
def landed(spark):
    ratings = spark.createDataFrame(
        [("r.data", i + 1, text, T0) for i, text in enumerate(RATING_TEXT)], schemas.RATING_LINES
    )
    movies = spark.createDataFrame(
        [("m.item", i + 1, bytearray(text.encode("latin-1"))) for i, text in enumerate(MOVIE_TEXT)],
        schemas.MOVIE_LINES,
    )
    users = spark.createDataFrame(
        [("u.user", i + 1, text) for i, text in enumerate(USER_TEXT)], schemas.USER_LINES
    )
    labels = spark.createDataFrame(list(enumerate(schemas.GENRE_NAMES)), schemas.GENRE_LABELS)
    return ratings, movies, users, labels


@pytest.fixture(scope="module")
def clean(landed):
    ratings, movies, users, labels = landed
    u = cleaning.clean_users(parsing.parse_user_lines(users))
    m = cleaning.clean_movies(parsing.parse_movie_lines(movies))
    r = cleaning.clean_ratings(parsing.parse_rating_lines(ratings), u, m)
    g = cleaning.movie_genres(movies, labels)
    return r, m, u, g


def test_parsed_row_counts(landed):
    ratings, movies, users, _ = landed
    assert parsing.parse_rating_lines(ratings).count() == 12
    assert parsing.parse_movie_lines(movies).count() == 6
    assert parsing.parse_user_lines(users).count() == 7


def test_clean_row_counts(clean):
    r, m, u, _ = clean
    assert (r.count(), m.count(), u.count()) == (5, 5, 6)


def test_movie_genres(clean):
    g = clean[3]
    got = sorted((row.movie_id, row.genre) for row in g.collect())
    assert got == [(1, "Action"), (1, "Drama"), (2, "Comedy"), (3, "unknown"), (4, "Action")]


def test_accented_title_is_kept(clean):
    titles = {row.movie_id: row.title for row in clean[1].collect()}
    assert titles[2] == "Café" and titles[3] == ""


def test_average_movie_ratings(clean):
    r, m, _, _ = clean
    got = sorted(tuple(row) for row in answers.average_movie_ratings(r, m).collect())
    assert got == [(1, "Alpha", 4.0, 2), (2, "Café", 4.25, 2), (3, "", 1.0, 1)]


def test_top_movies_order(clean):
    r, m, _, _ = clean
    top = answers.top_movies(answers.average_movie_ratings(r, m), 10)
    assert [row.movie_id for row in top.orderBy("rank").collect()] == [2, 1, 3]


def test_favourite_genres_with_ties(clean):
    r, m, u, g = clean
    fav = {row.user_id: (row.total_ratings, row.favourite_genre, row.genre_count)
           for row in answers.favourite_genres(r, answers.genre_lists(g), u, 2).collect()}
    assert fav == {1: (3, "Action", 2), 2: (2, "Comedy", 1)}
    assert set(row.user_id for row in answers.favourite_genres(r, answers.genre_lists(g), u, 3).collect()) == {1}


def test_user_cohorts(clean):
    u = clean[2]
    assert [row.user_id for row in answers.users_younger_than(u, 20).collect()] == [1]
    got = sorted(row.user_id for row in answers.users_by_occupation(u).collect())
    assert got == [3, 4]


def test_conflicting_user_lines_keep_smallest_valid(spark):
    # One user id with ages 0, 31 and 25: the invalid line never hides the others.
    lines = spark.createDataFrame(
        [("u", 1, "1|0|M|x|1"), ("u", 2, "1|31|M|x|1"), ("u", 3, "1|25|M|x|1")], schemas.USER_LINES
    )
    u = cleaning.clean_users(parsing.parse_user_lines(lines)).collect()
    assert [(row.user_id, row.age) for row in u] == [(1, 25)]


def test_half_way_mean_rounds_up(spark):
    # 800 ratings that sum to 829: the exact mean 1.03625 rounds to 1.0363.
    rows = [(1, 1, 2.0, i) for i in range(29)] + [(1, 1, 1.0, 1000 + i) for i in range(771)]
    df = spark.createDataFrame(rows, schemas.RATINGS)
    got = answers.rating_stats(df).first()
    assert (got.avg_rating, got.rating_count) == (1.0363, 800)


def test_ties_fall_to_the_smaller_movie_id(spark):
    averages = spark.createDataFrame(
        [(7, "Same", 4.0, 3), (5, "Same", 4.0, 3)],
        "movie_id int, title string, avg_rating double, rating_count int",
    )
    assert [row.movie_id for row in answers.top_movies(averages).orderBy("rank").collect()] == [5, 7]


def test_narrowing_an_id_past_32_bits_fails(spark):
    df = spark.createDataFrame([(1, 3_000_000_000, 4.0, 1)], schemas.RATINGS)
    movies = spark.createDataFrame([(3_000_000_000, "t")], schemas.MOVIES)
    with pytest.raises(Exception):
        answers.average_movie_ratings(df, movies).collect()


def test_field_grammar(spark):
    cases = ["+5", " 7 ", "7.0", "x12", "12a", "", "99999999999999999999", "\xa07"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    from filmtally.functions.text import integer_field, number_field

    got = [r.v for r in df.select(integer_field("s").alias("v")).collect()]
    assert got == [5, 7, None, None, None, None, None, 7]
    nums = ["4.5", "1e0", ".5", "nan", "-inf", "3d", "0x10", "1_0"]
    df = spark.createDataFrame([(c,) for c in nums], "s string")
    got = [r.v for r in df.select(number_field("s").alias("v")).collect()]
    assert got[:3] == [4.5, 1.0, 0.5] and got[3] != got[3] and got[4] == float("-inf")
    assert got[5:] == [None, None, None]


def test_trailing_carriage_return_and_null_lines(spark):
    lines = spark.createDataFrame(
        [("r", 1, "1\t2\t3\t4\r", T0), ("r", 2, None, T0), ("r", 3, "", T0)], schemas.RATING_LINES
    )
    rows = parsing.parse_rating_lines(lines).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 3.0, 4)]


def test_latin1_decoding_keeps_every_byte(spark):
    raw = bytes(range(256))
    lines = spark.createDataFrame([("m", 1, bytearray(raw)), ("m", 2, None)], schemas.MOVIE_LINES)
    got = {r.line_no: r.text for r in parsing.decode_movie_text(lines).collect()}
    assert got[1].encode("latin-1") == raw and got[2] == ""


def test_rating_counts_sum_to_clean_rows(clean):
    r, m, _, _ = clean
    total = answers.average_movie_ratings(r, m).agg(F.sum("rating_count")).first()[0]
    assert total == r.count()
