"""The batch job: load and clean the landed lines, answer the five questions,
store each answer by key, read every stored table back and verify it.

The job is safe to rerun on the same store. Every write is an upsert by key
committed as a new table version, so a run that stopped part-way (some
answers stored, one write half done) is finished by simply running again: the
store ends equal to the answers, with nothing cleared first.
"""

from __future__ import annotations

import logging
import posixpath
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmtally import schemas
from filmtally.operators.tables import conform
from filmtally.plans import answers
from filmtally.plans.loading import row_counts, written_clean_tables
from filmtally.plans.tables import Tables, tables
from filmtally.sources.store import KeyedStore, new_run_dir, write_table

log = logging.getLogger("filmtally.batch")


@dataclass(frozen=True)
class BatchParams:
    min_ratings: int = 50
    age_limit: int = 20
    occupation: str = "scientist"
    min_age: int = 30
    max_age: int = 40
    k: int = 10


def compute_answers(t: Tables, params: BatchParams = BatchParams()) -> dict[str, DataFrame]:
    """The five answers as lazy DataFrames, keyed by stored table name."""
    return {
        "average_movie_ratings": answers.average_movie_ratings_of(t),
        "top10_movies": answers.top10_movies_of(t, params.k),
        "user_favourite_genres": answers.user_favourite_genres_of(t, params.min_ratings),
        "users_under_20": answers.users_under_20_of(t, params.age_limit),
        "scientists_30_40": answers.scientists_30_40_of(
            t, params.occupation, params.min_age, params.max_age
        ),
    }


def _conformed(name: str, df: DataFrame) -> DataFrame:
    schema, _ = schemas.ANSWER_TABLES[name]
    return conform(df, schema)


def compare_tables(name: str, expected: DataFrame, stored: DataFrame, found: StructType | None = None) -> DataFrame:
    """``(table_name, missing_rows, extra_rows, schema_ok)`` for one table;
    ``found`` is the schema its files have, by default that of ``stored``.

    Rows are compared by column name with multiplicity, ignoring row and
    column order: both sides are counted per distinct row in one aggregate,
    so the comparison is a single shuffle whatever the table size."""
    schema, _ = schemas.ANSWER_TABLES[name]
    want = {(f.name, f.dataType) for f in schema}
    schema_ok = {(f.name, f.dataType) for f in found or stored.schema} == want
    cols = [f.name for f in schema]
    tagged = _conformed(name, expected).select(*cols, F.lit(1).alias("_side")).unionByName(
        stored.select(*[F.col(c) for c in cols]).select(*cols, F.lit(-1).alias("_side"))
    )
    per_row = tagged.groupBy(*cols).agg(
        F.count_if(F.col("_side") == 1).alias("_a"), F.count_if(F.col("_side") == -1).alias("_s")
    )
    return per_row.agg(
        F.coalesce(F.sum(F.greatest(F.col("_a") - F.col("_s"), F.lit(0))), F.lit(0)).alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(F.col("_s") - F.col("_a"), F.lit(0))), F.lit(0)).alias("extra_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        F.col("missing_rows").cast("bigint"),
        F.col("extra_rows").cast("bigint"),
        F.lit(schema_ok).alias("schema_ok"),
    )


def verify_store(store: KeyedStore, computed: dict[str, DataFrame]) -> DataFrame:
    """Read-back check of every stored answer, one row per table."""
    parts = [compare_tables(n, df, store.read(n), store.stored_schema(n)) for n, df in computed.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_counts(store: KeyedStore, names) -> DataFrame:
    """``(table_name, row_count)`` of stored tables, as read back."""
    parts = [
        store.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("bigint"))


def merged_report(store: KeyedStore, computed: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count, kept_rows, matches)`` of a store that held rows
    before the run: rows read back, those whose key no answer has, and whether
    all others equal the answer."""
    parts = []
    for name, answer in computed.items():
        stored = write_table(store.read(name), new_run_dir(store.spark, f"read-back-{name}"))
        keys, on = conform(answer, store.schema(name)).select(*store.key(name)), list(store.key(name))
        check = compare_tables(name, answer, stored.join(keys, on, "left_semi"), store.stored_schema(name))
        counts = stored.join(keys.withColumn("_new", F.lit(1)), on, "left").agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("_new").isNull()).alias("kept_rows"))
        parts.append(counts.withColumn("table_name", F.lit(name)).join(check, "table_name").select(
            "table_name", "row_count", "kept_rows",
            ((F.col("missing_rows") == 0) & (F.col("extra_rows") == 0) & F.col("schema_ok")).alias("matches")))
    return reduce(DataFrame.unionByName, parts)


@dataclass
class BatchResult:
    store: KeyedStore
    clean: Tables
    answers: dict[str, DataFrame]


def run_batch(
    spark: SparkSession,
    source: str | Tables,
    store: str | KeyedStore,
    work_dir: str,
    params: BatchParams = BatchParams(),
    verify: bool = True,
) -> BatchResult:
    """Runs the whole job over a data folder, or over other inputs given as
    ``Tables``, against a store or the store at a path.

    Clean tables are written below ``work_dir`` first (that cuts the lineage,
    so a lost executor recomputes from the written files, and each answer
    reads them instead of re-parsing the lines). Answers are upserted one by
    one; when ``verify`` is set every stored table is read back and compared
    with its answer, and a difference raises.
    """
    t = tables(spark, source) if isinstance(source, str) else source
    clean = written_clean_tables(t, posixpath.join(work_dir, "clean"))
    for row in row_counts(clean).collect():  # ten rows
        log.info("rows %s %s: %d", row.relation, row.stage, row.row_count)

    if isinstance(store, str):
        store = KeyedStore(spark, store)
    for name, (schema, key) in schemas.ANSWER_TABLES.items():
        store.create(name, schema, key)

    # Each answer is kept while it is stored and compared with the read-back
    # copy, so it is computed once; a lost cached block is recomputed from
    # the written clean tables.
    computed = {name: df.persist() for name, df in compute_answers(clean, params).items()}
    for name, df in computed.items():
        store.upsert(name, df)

    if verify:
        bad = [r for r in verify_store(store, computed).collect()  # five rows
               if r.missing_rows or r.extra_rows or not r.schema_ok]
        for df in computed.values():
            df.unpersist()
        if bad:
            raise RuntimeError(f"stored answers differ from the computed ones: {bad}")
    return BatchResult(store, clean, computed)


def ratings_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job into an empty store; ``(table_name, row_count)``
    of every stored table as read back."""
    run = new_run_dir(spark, "batch")
    result = run_batch(spark, data_dir, posixpath.join(run, "store"), posixpath.join(run, "work"))
    return stored_counts(result.store, schemas.ANSWER_TABLES)


def read_back_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the batch job into an empty store and reports, per stored table,
    answer rows missing from the store, stored rows not in the answer, and
    whether the stored schema is the table's."""
    run = new_run_dir(spark, "batch")
    result = run_batch(
        spark, data_dir, posixpath.join(run, "store"), posixpath.join(run, "work"), verify=False
    )
    report = verify_store(result.store, result.answers)
    rows = report.collect()  # five rows, one per table
    for df in result.answers.values():
        df.unpersist()
    return spark.createDataFrame(rows, report.schema)


def resume_report(store: KeyedStore, computed: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count, matches)`` after a run: the rows read back and
    whether the stored table equals the answer exactly."""
    check = verify_store(store, computed)
    counts = stored_counts(store, computed)
    return counts.join(check, "table_name").select(
        "table_name",
        "row_count",
        ((F.col("missing_rows") == 0) & (F.col("extra_rows") == 0) & F.col("schema_ok")).alias(
            "matches"
        ),
    )
