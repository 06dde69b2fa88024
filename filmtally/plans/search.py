"""A word index of movie titles for case- and accent-insensitive look-ups."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.plans.tables import tables

# Words are maximal runs of Unicode letters and decimal digits.
WORD = r"[\p{L}\p{Nd}]+"


@lru_cache(maxsize=1)
def accent_folding() -> tuple[str, str]:
    """``(from, to)`` strings for ``translate``: every character whose
    canonical decomposition is one base character plus combining marks maps
    to that base character (é to e, ñ to n). Characters without such a
    decomposition, like ø, are left alone. Built from the Unicode database,
    not written out by hand."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def fold(c):
    """Lower-cases, then removes accents by canonical decomposition."""
    src, dst = accent_folding()
    return F.translate(F.lower(c), src, dst)


def title_words(movies: DataFrame) -> DataFrame:
    """``(word, movie_id, positions)``: every folded word of every title with
    the sorted 1-based positions at which it occurs."""
    words = movies.select(
        "movie_id", F.posexplode(F.regexp_extract_all(fold(F.col("title")), F.lit(WORD), 0)).alias("pos", "word")
    )
    return words.groupBy("word", "movie_id").agg(
        F.array_sort(F.collect_list((F.col("pos") + 1).cast("int"))).alias("positions")
    )


def title_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word index of the clean movie titles, case- and accent-insensitive."""
    return title_words(tables(spark, data_dir).movies)
