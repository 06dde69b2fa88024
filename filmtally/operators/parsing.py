"""Parsing of landed lines into typed rows.

A line that lacks a needed field or holds a field that does not convert gives
no row, silently; extra fields are ignored and quotes mean nothing. Parsing
is a narrow projection plus a filter, so it runs in the scan's stage and
needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmtally import schemas
from filmtally.functions.text import (
    decode_latin1,
    field,
    integer_field,
    line_text,
    number_field,
    split_fields,
    strip_trailing_cr,
    trim_space,
)

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")
USER_COLUMNS = ("user_id", "age", "gender", "occupation", "zip")


def _evaluate_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Projects ``columns`` behind a one-row generator.

    Catalyst inlines a plain projection into the filters and projections
    above it, so a split line would be split again for every field that
    reads it, and again for the filter that checks the fields. A generator
    is not inlined: each expression here is evaluated once per row.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def rating_fields(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The parsed fields of the rating lines and ``readable`` (the line
    yields a row), plus the input columns named in ``keep``. Only the
    columns asked for are read from the scan."""
    keep = [F.col(c) for c in keep]
    split = _evaluate_once(lines, *keep, split_fields(line_text("line"), "\t").alias("_parts"))
    parts = F.col("_parts")
    return _evaluate_once(
        split,
        *keep,
        integer_field(field(parts, 1)).alias("user_id"),
        integer_field(field(parts, 2)).alias("movie_id"),
        number_field(field(parts, 3)).alias("rating"),
        integer_field(field(parts, 4)).alias("ts"),
    ).withColumn(
        "readable",
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("ts").isNotNull(),
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Tab-separated ``user_id, movie_id, rating, ts`` rows, one per readable
    line, with no range checks and no check that the ids are known (0, 6,
    negatives and NaN pass)."""
    return rating_fields(lines).where("readable").select(*RATING_COLUMNS)


def decode_movie_text(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, text)``: each movie line's bytes as ISO-8859-1
    text, nothing trimmed; a null line becomes ''."""
    return lines.select("file_name", "line_no", decode_latin1("line").alias("text"))


def _movie_parts(line: Column | str = "line") -> Column:
    return split_fields(strip_trailing_cr(decode_latin1(line)), "|")


def movie_fields(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Movie lines with ``movie_id``, ``title``, the split ``fields`` and
    ``readable`` (at least two fields and an integer id)."""
    keep = [F.col(c) for c in keep]
    split = _evaluate_once(lines, *keep, _movie_parts().alias("fields"))
    parts = F.col("fields")
    return _evaluate_once(
        split,
        *keep,
        parts.alias("fields"),
        integer_field(field(parts, 1)).alias("movie_id"),
        field(parts, 2).alias("title"),
    ).withColumn("readable", F.col("movie_id").isNotNull() & F.col("title").isNotNull())


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """``(movie_id, title)`` per readable movie line, title kept exactly."""
    return movie_fields(lines).where("readable").select("movie_id", "title")


def user_fields(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """User lines with the five parsed profile fields and ``readable``."""
    keep = [F.col(c) for c in keep]
    split = _evaluate_once(lines, *keep, split_fields(line_text("line"), "|").alias("_parts"))
    parts = F.col("_parts")
    return _evaluate_once(
        split,
        *keep,
        integer_field(field(parts, 1)).alias("user_id"),
        integer_field(field(parts, 2)).alias("age"),
        field(parts, 3).alias("gender"),
        field(parts, 4).alias("occupation"),
        field(parts, 5).alias("zip"),
    ).withColumn(
        "readable",
        F.col("user_id").isNotNull() & F.col("age").isNotNull() & F.col("zip").isNotNull(),
    )


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """``(user_id, age, gender, occupation, zip)`` per readable user line;
    text kept exactly, so conflicting lines for one id give several rows."""
    return user_fields(lines).where("readable").select(*USER_COLUMNS)


def genre_flags(movie_lines: DataFrame) -> DataFrame:
    """``(movie_id, title, flag_index)`` for every set genre flag of every
    readable movie line with ``movie_id >= 1``; ``flag_index`` is -1 for the
    default genre of a complete line with no flag set.

    Flag i is field 6+i. It is set when present and equal to '1' after
    trimming white space. A short line contributes only the flags it has.
    """
    first = schemas.FIRST_FLAG_FIELD
    count = schemas.GENRE_FLAG_COUNT
    parsed = movie_fields(movie_lines).where("readable AND movie_id >= 1")
    flags = F.slice("fields", first, count)
    set_flags = F.filter(
        F.transform(flags, lambda flag, i: F.when(trim_space(flag) == "1", i)),
        lambda i: i.isNotNull(),
    )
    complete = F.size("fields") >= first + count - 1
    indexes = F.when(complete & (F.size(set_flags) == 0), F.array(F.lit(-1))).otherwise(
        set_flags
    )
    return parsed.select("movie_id", "title", F.explode(indexes).alias("flag_index")).withColumn(
        "flag_index", F.col("flag_index").cast("bigint")
    )
