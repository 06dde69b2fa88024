"""Erased users and corrected profiles, against a full run without or with them."""

import os
import posixpath

import pytest
from pyspark.sql import functions as F

from filmtally import schemas
from filmtally.plans import corrections
from filmtally.plans.batch import run_batch
from filmtally.plans.storage import answer_cells
from filmtally.plans.tables import tables
from filmtally.sources.store import new_run_dir

from .conftest import data_dir


def stored_run(spark, source):
    run = new_run_dir(spark, "test")
    return corrections.store_clean_tables(run_batch(spark, source, posixpath.join(run, "store"), posixpath.join(run, "work")))


def with_users(spark, change):
    """The landed tables with other clean users, as if their lines had been different."""
    source = tables(spark, data_dir("sf0.001"))
    users = source.users
    source.__dict__["users"] = source._written(change(users), "other-users")
    return users, source


def rows(store, name):
    return sorted(map(tuple, store.read(name).collect()))


@pytest.fixture()
def store(spark):
    return stored_run(spark, data_dir("sf0.001"))


def test_forgotten_users_leave_no_trace(spark, store):
    asked = F.col("user_id") % 9 == 4
    users, without = with_users(spark, lambda u: u.where(~asked))
    asked = users.where(asked).select("user_id").cache()
    before = {name: rows(store, name) for name in corrections.STORED_TABLES}
    report = {r.table_name: r for r in corrections.forget_users(store, asked).collect()}
    expected = stored_run(spark, without)
    for name, (schema, key) in corrections.STORED_TABLES.items():
        after = rows(store, name)
        assert after == rows(expected, name), name
        by_key = lambda found: {tuple(r[schema.names.index(k)] for k in key): r for r in found}
        old, new = by_key(before[name]), by_key(after)
        changed = sum(old[k] != new[k] for k in old.keys() & new.keys())
        assert tuple(report[name])[1:] == (len(old), len(new), len(old.keys() - new.keys()), changed), name
    for folder, _, files in os.walk(store.root):  # no file of an older version either
        for file in files:
            if file.endswith(".parquet"):
                found = spark.read.parquet(os.path.join(folder, file))
                assert "user_id" not in found.columns or not found.join(asked, "user_id").count(), folder
    again = corrections.forget_users(store, asked).collect()
    assert all(r.rows_before == r.rows_after and not r.deleted_keys and not r.changed_rows for r in again)


def test_corrected_profiles_reach_every_answer(spark, store):
    younger = lambda users: users.withColumn("age", F.when(F.col("user_id") % 4 == 1, F.col("age") - 20).otherwise(F.col("age")))
    users, corrected = with_users(spark, lambda u: younger(u).where("age > 0"))
    cells = lambda s: {tuple(r)[:3]: r.value for r in answer_cells({n: s.read(n) for n in schemas.ANSWER_TABLES}).collect()}
    old = cells(store)
    profiles = younger(users).where("user_id % 4 = 1").cache()
    changes = {tuple(r)[:3]: (r.old_value, r.new_value) for r in corrections.correct_profiles(store, profiles).collect()}
    expected = stored_run(spark, corrected)
    for name in corrections.STORED_TABLES:
        assert rows(store, name) == rows(expected, name), name
    new = cells(expected)
    assert changes and changes == {c: (old.get(c), new.get(c)) for c in old.keys() | new.keys() if old.get(c) != new.get(c)}
    assert corrections.correct_profiles(store, profiles).count() == 0


def test_older_versions_of_others_are_named(spark, store):
    from filmtally.sources.store import KeyedStore

    asked = store.read("load_clean_users").limit(1).select("user_id").cache()
    with pytest.raises(RuntimeError, match="load_clean_ratings"):
        corrections.forget_users(KeyedStore(spark, store.root), asked)
