"""Distinct and returning raters from stored sketches, against exact sets."""

import datetime as dt
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from filmtally.plans import period_raters
from filmtally.plans.tables import tables
from filmtally.sources.store import KeyedStore, new_run_dir

from .conftest import data_dir


def start(period, day):
    month = {"month": day.month, "quarter": (day.month - 1) // 3 * 3 + 1, "year": 1}
    if period in month:
        return day.replace(month=month[period], day=1)
    return day - dt.timedelta(days=day.weekday() if period == "week" else 0)


def test_periods_match_exact_sets(spark):
    ratings = tables(spark, data_dir("sf0.01")).written_ratings
    store = KeyedStore(spark, new_run_dir(spark, "raters-test"))
    early = ratings.where("user_id % 3 = 0 or ts % 2 = 0")
    period_raters.add_ratings(store, early)
    period_raters.add_ratings(store, ratings.where("not (user_id % 3 = 0 or ts % 2 = 0)"))  # more users of the same days
    daily = store.read("daily_raters")
    once = {(r.period, r.first_day): r for r in period_raters.raters_of_periods(daily).collect()}
    period_raters.add_ratings(store, early)  # a repeated run
    assert {tuple(r) for r in period_raters.raters_of_periods(store.read("daily_raters")).collect()} == {
        tuple(r) for r in once.values()}

    exact = defaultdict(set)
    pairs = ratings.select("user_id", F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")).alias("day")).distinct().collect()
    for user, day in pairs:
        for period in period_raters.PERIODS:
            exact[period, start(period, day)].add(user)
    assert set(once) == set(exact)
    for (period, day), users in exact.items():
        earlier = exact.get((period, start(period, day - dt.timedelta(days=1))), set())
        got = once[period, day]
        assert got.raters == pytest.approx(len(users), rel=0.03)
        assert got.returning_raters == pytest.approx(len(users & earlier), abs=0.03 * len(users | earlier))
    days = sorted({day for _, day in pairs})[3:40]
    got = period_raters.raters_between(daily, str(days[0]), str(days[-1]))
    assert got == pytest.approx(len({u for u, d in pairs if days[0] <= d <= days[-1]}), rel=0.03)
    assert period_raters.raters_between(daily, "1800-01-01", "1800-01-02") == 0


def test_large_sets_stay_within_the_error(spark):
    store = KeyedStore(spark, new_run_dir(spark, "raters-large"))
    # 200,000 users on each of two days, half of them on both.
    days = spark.range(200_000).selectExpr("id as user_id", "0L as ts").unionAll(
        spark.range(100_000, 300_000).selectExpr("id as user_id", "86400L as ts"))
    period_raters.add_ratings(store, days)
    got = {(r.period, str(r.first_day)): r for r in period_raters.raters_of_periods(store.read("daily_raters")).collect()}
    assert got["day", "1970-01-02"].raters == pytest.approx(200_000, rel=0.03)
    assert got["month", "1970-01-01"].raters == pytest.approx(300_000, rel=0.03)
    assert got["day", "1970-01-02"].returning_raters == pytest.approx(100_000, rel=0.06)
