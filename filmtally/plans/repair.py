"""Repair of quarantined rating lines."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.functions.text import WHITESPACE, line_text, split_fields
from filmtally.operators import cleaning, parsing
from filmtally.plans.quality import reason_at_sight, rejected_lines
from filmtally.plans.tables import Tables, tables
from filmtally.sources.store import new_run_dir, write_table

PLACE = ("file_name", "line_no")


def whole_ids(line: Column | str = "line") -> Column:
    """A rating line whose user and movie ids have lost a decimal part of
    zeros, so ``12.0`` becomes ``12``; nothing else changes."""
    return F.array_join(F.transform(split_fields(line_text(line), "\t"), lambda part, i: F.when(
        i < 2, F.regexp_replace(part, rf"\.0+(?={WHITESPACE}*\z)", "")).otherwise(part)), "\t")


def replay_quarantine(t: Tables, quarantine: DataFrame, clean_path: str, kept_path: str) -> DataFrame:
    """Repairs and judges ``quarantine (file_name, line_no, line)`` anew.

    Recovered ratings are appended to the clean ratings at ``clean_path``, each
    once, and lines that are still rejected are written to ``kept_path`` as
    they landed, with their present reason. Returns ``file_name, line_no,
    outcome, reason``: 'added'; 'duplicate' if the clean table or an earlier
    quarantined line has the rating; or 'rejected'. A second replay finds every
    recovered rating in the clean table and adds nothing."""
    spark, rating = t.spark, list(parsing.RATING_COLUMNS)
    repaired = quarantine.select(*PLACE, whole_ids().alias("line"))
    fields = parsing.rating_fields(repaired, keep=PLACE)
    valid = cleaning.drop_orphans(fields.where("readable").where(reason_at_sight().isNull()), t.users, t.movies)
    valid = write_table(valid.select(*PLACE, *rating), new_run_dir(spark, "repaired-ratings"))

    # One row per rating, so that many copies of one line do not meet in a task.
    first = valid.groupBy(*rating).agg(F.min(F.struct(*PLACE)).alias("_first"))
    clean = spark.read.parquet(clean_path)
    new = write_table(first.join(clean, rating, "left_anti"), new_run_dir(spark, "recovered-ratings"))
    is_first = F.coalesce(F.struct(*PLACE).eqNullSafe(F.col("_first")), F.lit(False))
    outcome = F.when(F.col("_first").isNotNull() & is_first, "added").otherwise("duplicate")
    recovered = valid.join(new, rating, "left").select(*PLACE, outcome.alias("outcome"), F.lit(None).cast("string").alias("reason"))

    still = rejected_lines(t, repaired)
    outcomes = write_table(recovered.unionByName(still.select(*PLACE, F.lit("rejected").alias("outcome"), "reason")),
                           new_run_dir(spark, "replay"))
    same_place = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in PLACE]
    quarantine.alias("a").join(outcomes.where("outcome = 'rejected'").alias("b"), same_place).select(
        "a.file_name", "a.line_no", "a.line", "b.reason").write.parquet(kept_path)
    new.select(*rating).write.mode("append").parquet(clean_path)
    return outcomes


def replay_quarantined_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean ratings and the quarantine, then replays the
    quarantine; what became of each quarantined line."""
    t, run = tables(spark, data_dir), new_run_dir(spark, "repair")
    clean = posixpath.join(run, "clean-ratings")
    write_table(t.ratings, clean)
    quarantine = write_table(rejected_lines(t), posixpath.join(run, "quarantine"))
    return replay_quarantine(t, quarantine, clean, posixpath.join(run, "quarantine-after"))
