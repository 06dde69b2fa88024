"""Results stay exact when one user, one movie and one group of identical
copies each hold about a third of the rating lines."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from filmtally import schemas
from filmtally.operators import answers, cleaning, parsing
from filmtally.plans.activity import session_rows, session_starts

T0 = dt.datetime(2020, 1, 1)


def made_up_lines():
    # Made-up ratings: user 7 and movie 50 are hot, and one rating line is
    # delivered hundreds of times.
    rng = random.Random(5)
    lines = []
    for i in range(900):
        lines.append(f"7\t{rng.randrange(1, 40)}\t{rng.randrange(1, 6)}\t{1_000_000 + 13 * i}")
    for i in range(900):
        lines.append(f"{rng.randrange(1, 30)}\t50\t{rng.randrange(1, 6)}\t{2_000_000 + 17 * i}")
    lines += ["3\t4\t5\t3000000"] * 900
    for i in range(300):
        lines.append(f"{rng.randrange(1, 30)}\t{rng.randrange(1, 60)}\t{rng.choice([1, 2, 3, 4, 5, 4.5])}\t{4_000_000 + i}")
    return lines


def test_skewed_lines_give_exact_answers(spark):
    text = made_up_lines()
    ratings = spark.createDataFrame([("r", i, s, T0) for i, s in enumerate(text)], schemas.RATING_LINES)
    users = spark.createDataFrame([("u", u, f"{u}|30|F|x|00001") for u in range(1, 31)], schemas.USER_LINES)
    movie_text = [f"{m}|M{m}||||" + "|".join("1" if i == m % 19 else "0" for i in range(19)) for m in range(1, 61)]
    movies = spark.createDataFrame(
        [("m", m, bytearray(s.encode("latin-1"))) for m, s in enumerate(movie_text)], schemas.MOVIE_LINES
    )
    labels = spark.createDataFrame(list(enumerate(schemas.GENRE_NAMES)), schemas.GENRE_LABELS)
    u = cleaning.clean_users(parsing.parse_user_lines(users))
    m = cleaning.clean_movies(parsing.parse_movie_lines(movies))
    g = cleaning.movie_genres(movies, labels)
    r = cleaning.clean_ratings(parsing.parse_rating_lines(ratings), u, m)

    clean = set()
    for s in text:
        a, b, c, d = s.split("\t")
        clean.add((int(a), int(b), float(c), int(d)))
    assert r.count() == len(clean)

    per_movie = defaultdict(list)
    for a, b, c, d in clean:
        per_movie[b].append(c)

    def half_up(values):
        mean = Decimal(sum(Decimal(str(v)) for v in values)) / len(values)
        return float(mean.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))

    got = {row.movie_id: (row.avg_rating, row.rating_count) for row in answers.average_movie_ratings(r, m).collect()}
    assert got == {mid: (half_up(v), len(v)) for mid, v in per_movie.items()}

    genre_of = {mid: schemas.GENRE_NAMES[mid % 19] for mid in range(1, 61)}
    per_user = defaultdict(Counter)
    for a, b, c, d in clean:
        per_user[a][genre_of[b]] += 1
    want = {}
    for user, counts in per_user.items():
        if sum(counts.values()) >= 50:
            best = min(counts, key=lambda k: (-counts[k], k))
            want[user] = (sum(counts.values()), best, counts[best])
    fav = {row.user_id: (row.total_ratings, row.favourite_genre, row.genre_count)
           for row in answers.favourite_genres(r, answers.genre_lists(g), u, 50).collect()}
    assert fav == want

    times = defaultdict(set)
    for a, b, c, d in clean:
        times[a].add(d)
    want_sessions = {}
    for user, ts in times.items():
        ordered = sorted(ts)
        want_sessions[user] = 1 + sum(1 for x, y in zip(ordered, ordered[1:]) if y - x > 1800)
    sessions = session_rows(session_starts(r)).groupBy("user_id").agg({"session_no": "max"}).collect()
    assert {row.user_id: row["max(session_no)"] for row in sessions} == want_sessions


def test_few_tasks_count_the_genres_of_one_user(spark):
    ratings = spark.range(0, 4000, numPartitions=8).selectExpr("id % 50 as user_id", "id div 50 as movie_id")
    lists = spark.range(40).selectExpr("id as movie_id", "array('Drama', 'War') as genres")
    dealt = answers.genres_by_user(ratings, lists).withColumn("task", F.spark_partition_id())
    tasks = [row.n for row in dealt.groupBy("user_id").agg(F.countDistinct("task").alias("n")).collect()]
    assert len(tasks) == 50 and max(tasks) <= answers.USER_SHARES < 8
    counts = {(r.user_id, r.genre): r.genre_count for r in answers.counts_with_totals(ratings, lists).collect()}
    assert counts == {(u, g): n for u in range(50) for g, n in ((answers.TOTAL_MARK, 80), ("Drama", 40), ("War", 40))}
