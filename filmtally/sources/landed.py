"""Readers for the landed inputs: line tables stored as Parquet, and raw text files.

Every reader declares its schema, so no inference job runs and a file with a
drifted schema fails loudly instead of silently changing types.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally import schemas
from filmtally.functions.text import decode_latin1

_TABLES = {
    "rating_lines": schemas.RATING_LINES,
    "movie_lines": schemas.MOVIE_LINES,
    "user_lines": schemas.USER_LINES,
    "stored_averages": schemas.STORED_AVERAGES,
    "genre_labels": schemas.GENRE_LABELS,
}


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table of ``data_dir`` with its declared schema."""
    return spark.read.schema(_TABLES[name]).parquet(table_path(data_dir, name))


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_lines")


def user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_lines")


def stored_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_averages")


def genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genre_labels")


def read_text_lines(spark: SparkSession, path: str, encoding: str | None = "ISO-8859-1") -> DataFrame:
    """Scans delimited text files one row per line, as ``(file_name, line)``.
    Without an ``encoding``, lines are bytes, as the movie parser takes them.

    Spark's text reader keeps the raw bytes of each line without checking
    them, and ignores an encoding option; the bytes are therefore decoded
    here with ``encoding`` (Latin-1 keeps every accented byte).
    """
    raw = spark.read.format("text").load(path)
    data = F.col("value").cast("binary")
    if encoding is None:
        line = data
    elif encoding.upper().replace("_", "-") in ("ISO-8859-1", "LATIN-1", "LATIN1"):
        line = decode_latin1(data)
    else:
        line = F.coalesce(F.decode(data, encoding), F.lit(""))
    return raw.select(F.input_file_name().alias("file_name"), line.alias("line"))
