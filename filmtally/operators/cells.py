"""Wide-column cells: rows exported as ``(row_key, family, qualifier, value)``
text cells, and scans of the first row keys in byte order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmtally.functions.numeric import cell_text


def _text_columns(df: DataFrame, columns: Sequence[str]) -> list:
    types = dict(df.dtypes)
    return [cell_text(c, types[c]).alias(c) for c in columns]


def to_wide_cells(
    df: DataFrame, key: str, prefix: str, columns: Sequence[str], family: str = "info"
) -> DataFrame:
    """One cell per row and column of ``columns``: ``row_key`` is ``prefix``
    followed by the key in decimal, ``qualifier`` the column name and
    ``value`` the field as text. A null field gives no cell."""
    texts = df.select(
        F.concat(F.lit(prefix), F.col(key).cast("string")).alias("row_key"),
        *_text_columns(df, columns),
    )
    cells = texts.unpivot("row_key", list(columns), "qualifier", "value")
    return cells.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value"
    )


def to_text_cells(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """``(table_name, row_key, qualifier, value)`` for every non-key column of
    ``df``: a long table of text cells that different stores can be compared
    on. A null field gives no cell."""
    others = [c for c in df.columns if c != key]
    texts = df.select(F.col(key).cast("string").alias("row_key"), *_text_columns(df, others))
    cells = texts.unpivot("row_key", others, "qualifier", "value")
    return cells.where(F.col("value").isNotNull()).select(
        F.lit(table_name).alias("table_name"), "row_key", "qualifier", "value"
    )


def scan_first_rows(cells: DataFrame, limit: int = 5) -> DataFrame:
    """All cells of the first ``limit`` distinct row keys in byte order
    (``rank_10`` sorts before ``rank_2``), with ``row_pos`` the 1-based
    position of the row key. ``limit`` counts row keys, not cells.

    The keys are cut to ``limit`` with a top-k before they are numbered, so
    at most ``limit`` keys meet the cells again; that bound is what makes
    broadcasting them safe."""
    keys = cells.select("row_key").distinct().orderBy(F.col("row_key").cast("binary")).limit(limit)
    numbered = keys.withColumn(
        "row_pos", F.row_number().over(Window.orderBy(F.col("row_key").cast("binary")))
    )
    return cells.join(F.broadcast(numbered), "row_key").select(
        F.col("row_pos").cast("int").alias("row_pos"), "row_key", "family", "qualifier", "value"
    )
