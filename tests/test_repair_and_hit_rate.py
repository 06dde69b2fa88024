"""Replayed quarantine lines and recommendations, against plain Python."""

import tempfile

from filmtally.plans import  repair
from filmtally.plans.quality import rejected_lines
from filmtally.plans.tables import Tables, tables
from filmtally.sources.store import write_table

from .conftest import data_dir


def test_replay_adds_each_rating_once(spark):
    t = Tables(spark, "")
    t.__dict__["users"] = write_table(spark.createDataFrame([(1,), (12,)], "user_id long"), tempfile.mkdtemp() + "/u")
    t.__dict__["movies"] = write_table(spark.createDataFrame([(5,)], "movie_id long"), tempfile.mkdtemp() + "/m")
    # Made-up broken lines.
    lines = ["12.0\t5\t3\t100", "12.00 \t5.0\t3\t100", "1.0\t5\t4\t7", "99.0\t5\t4\t7", "1.5\t5\t4\t7", None, "1\t5.0\t9\t7"]
    landed = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    quarantine = rejected_lines(t, landed)
    assert quarantine.count() == 7
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    clean = spark.createDataFrame([(1, 5, 4.0, 7)], "user_id long, movie_id long, rating double, ts long")
    clean.write.parquet(f"{folder}/clean")
    got = [tuple(r)[1:] for r in repair.replay_quarantine(t, quarantine, f"{folder}/clean", f"{folder}/kept").orderBy("line_no").collect()]
    assert got == [
        (0, "added", None), (1, "duplicate", None), (2, "duplicate", None), (3, "rejected", "unknown_user"),
        (4, "rejected", "malformed"), (5, "rejected", "malformed"), (6, "rejected", "rating_out_of_range")]
    assert {r.line for r in spark.read.parquet(f"{folder}/kept").collect()} == set(lines[3:])
    assert spark.read.parquet(f"{folder}/clean").count() == 2
    again = repair.replay_quarantine(t, quarantine, f"{folder}/clean", f"{folder}/kept2")
    assert again.where("outcome = 'added'").count() == 0 and spark.read.parquet(f"{folder}/clean").count() == 2
