"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph (a line; lines are also cut at sentence ends, so that a text
without line breaks has several) is hashed to a vector of ``LANES`` bits, and
a document's fingerprint is the sum of its paragraphs' vectors modulo 2^32 with
their number. The order of paragraphs does not matter, and a paragraph is
inserted or deleted by adding or subtracting its vector. The difference of two
fingerprints tells how much the texts differ, without the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 64
#: Likeness needs each lane's distance from half the paragraphs, so this must
#: stay far above the number of paragraphs in a text.
MODULUS = 1 << 32
PARAGRAPH_END = r"\n|(?<=[.!?]) "


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per distinct ``keys`` with ``paragraphs`` (their number) and
    ``lanes`` (the summed vectors modulo 2^32).

    Empty paragraphs do not count; a null or empty text has no paragraphs and
    zeros. Rows that repeat the same keys add up like one text."""
    parts = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), PARAGRAPH_END), lambda p: p != "")
    hashed = texts.select(*keys, F.explode_outer(parts).alias("_part")).select(
        *keys, F.when(F.col("_part").isNotNull(), F.xxhash64("_part")).alias("_hash"))
    sums = [F.sum(F.shiftright("_hash", i).bitwiseAND(F.lit(1).cast("long"))).alias(f"_{i}") for i in range(LANES)]
    lanes = F.array(*[(F.coalesce(f"_{i}", F.lit(0)) % MODULUS).cast("long") for i in range(LANES)])
    summed = hashed.groupBy(*keys).agg(F.count("_hash").alias("paragraphs"), *sums)
    return summed.select(*keys, "paragraphs", lanes.alias("lanes"))


def add(a: Column, b: Column) -> Column:
    """Lanes of the paragraphs of both texts together."""
    return F.zip_with(a, b, lambda x, y: (x + y) % MODULUS)


def subtract(a: Column, b: Column) -> Column:
    """Lanes of the first text's paragraphs without the second's."""
    return F.zip_with(a, b, lambda x, y: (x - y + MODULUS) % MODULUS)


def as_text(paragraphs: Column, lanes: Column) -> Column:
    """A fingerprint as hexadecimal digits: the paragraph count and each lane."""
    digits = lambda value, width: F.lpad(F.hex(value.cast("long")), width, "0")
    return F.lower(F.concat(digits(paragraphs, 16), F.array_join(F.transform(lanes, lambda x: digits(x, 8)), "")))


def _squares(paragraphs: Column, lanes: Column) -> Column:
    """Estimated sum of squared paragraph multiplicities behind summed lanes.

    A lane counts about half of the paragraphs. Twice its distance from half
    is a sum of one random sign per paragraph, whose expected square is the
    sought sum. The distance is taken modulo 2^32, around zero."""
    half = F.floor(paragraphs / 2)
    distance = lambda x: F.pmod(x - half + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2
    odd = F.pmod(paragraphs, F.lit(2))
    square = lambda x: F.pow(distance(x) * 2 - odd, F.lit(2.0))
    return F.aggregate(lanes, F.lit(0.0), lambda total, x: total + square(x)) / LANES


def likeness(a: str, b: str) -> Column:
    """Likeness of two fingerprints from 0 (nothing in common) to 1 (equal).

    ``a`` and ``b`` are the prefixes of their ``paragraphs`` and ``lanes``
    columns. The estimate is twice the shared part of both texts' paragraphs;
    two texts without paragraphs are equal."""
    n = [F.col(f"{x}paragraphs") for x in (a, b)]
    v = [F.col(f"{x}lanes") for x in (a, b)]
    apart = _squares(n[0] - n[1], subtract(*v))
    both = reduce(lambda x, y: x + y, map(_squares, n, v))
    return F.when((n[0] == n[1]) & (v[0] == v[1]), 1.0).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(both - apart, both))))
