"""Small table operators shared by the jobs: completeness, keyed
de-duplication, schema conformance, ordering and previews, SQL over the clean
tables, and keeping tables cached for reuse."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Views under which the clean tables are exposed to SQL.
CLEAN_VIEWS = {"ratings": "rate", "movies": "mv", "users": "usr", "movie_genres": "mg"}


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no null and, in floating-point columns, no NaN."""
    floats = [f.name for f in df.schema if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    out = df.dropna(how="any")
    for c in floats:
        out = out.where(~F.isnan(c))
    return out


def smallest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by the other columns, compared in
    column order. A plain aggregate, so partial minimums combine before the
    shuffle and the survivor is the same on every run."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    return df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in rest]
    ).select(*df.columns)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, by name and in its order, cast to its
    types. Narrowing to a 32-bit integer fails on overflow (ANSI mode)
    instead of wrapping."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def sort_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*keys)


def preview(df: DataFrame, columns: Sequence[str], n: int, key: str | Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows of ``columns``, in key order when a key is given
    (planned as a top-k, not a full sort)."""
    out = df.select(*columns)
    if key is not None:
        out = sort_by_key(out, key)
    return out.limit(n)


def register_clean_views(tables, views: dict[str, str] = CLEAN_VIEWS) -> None:
    """Exposes the clean tables of ``tables`` to SQL as temporary views."""
    for attr, view in views.items():
        getattr(tables, attr).createOrReplaceTempView(view)


def sql_over_views(spark: SparkSession, tables, query: str) -> DataFrame:
    """Runs ``query`` with the clean tables registered as views (``rate``,
    ``mv``, ``usr``, ``mg``); Catalyst plans it like the DataFrame code."""
    register_clean_views(tables)
    return spark.sql(query)


@contextmanager
def cached(*frames: DataFrame) -> Iterator[tuple[DataFrame, ...]]:
    """Keeps ``frames`` cached while the block runs and releases them after.
    A lost cached block is recomputed from the frame's plan."""
    kept = tuple(df.persist() for df in frames)
    try:
        yield kept
    finally:
        for df in kept:
            df.unpersist()

