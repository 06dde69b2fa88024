"""Aggregate and scalar expressions for numbers shown in answers."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_parts(c: Column | str, places: int = 4, prefix: str = "_m") -> list[Column]:
    """Aggregates from which :func:`finish_mean` rebuilds an exact rounded
    mean: the sum in units of 10**-places, the count, whether some value had
    more decimals, and the plain floating-point sum. They add up across
    groups, so a mean can be taken over pre-aggregated rows or a window."""
    names = ("units", "n", "inexact", "sum")
    return [p.alias(f"{prefix}_{n}") for p, n in zip(_parts(c, places), names)]


def mean_parts_over(c: Column | str, window: WindowSpec, places: int = 4, prefix: str = "_m") -> list[Column]:
    """:func:`mean_parts` of the rows in a window."""
    return [p.over(window).alias(f"{prefix}_{n}") for p, n in zip(_parts(c, places), ("units", "n", "inexact", "sum"))]


def _parts(c: Column | str, places: int) -> list[Column]:
    c = _col(c)
    unit = float(10**places)
    units = F.round(c * F.lit(unit))
    return [
        F.sum(units.cast("bigint")),
        F.count(c),
        F.max((units / F.lit(unit) != c).cast("int")),
        F.sum(c),
    ]


def finish_mean(units: Column, n: Column, inexact: Column, total: Column, places: int = 4) -> Column:
    """The mean rounded half up to ``places`` decimals from summed parts.

    With every value a multiple of 10**-places the units sum is exact, and
    so is the rounding: the half-way case is judged on the exact mean (829/800
    gives 1.0363). Otherwise the floating-point mean is rounded. An empty
    group gives null."""
    unit = 10**places
    remainder = F.pmod(units, n)
    floor_q = (units - remainder) / n  # exact integer quotient
    bump = F.when(remainder * 2 >= n, F.lit(1)).otherwise(F.lit(0))
    exact = (F.round(floor_q) + bump) / F.lit(float(unit))
    return (
        F.when((n == 0) | n.isNull(), F.lit(None).cast("double"))
        .when(inexact > 0, F.round(total / n, places))
        .otherwise(exact)
    )


def rounded_mean(c: Column | str, places: int = 4) -> Column:
    """Aggregate: the mean of ``c`` rounded half up to ``places`` decimals,
    the half-way case judged on the exact mean (see :func:`finish_mean`).
    Nulls are ignored. It stays a plain aggregate, so Spark still combines
    partial sums before the shuffle."""
    units, n, inexact, total = _parts(c, places)
    return finish_mean(units, n, inexact, total, places)


def finish_mean_of(prefix: str = "_m", places: int = 4) -> Column:
    """:func:`finish_mean` over the columns written by :func:`mean_parts`."""
    return finish_mean(
        F.col(f"{prefix}_units"), F.col(f"{prefix}_n"), F.col(f"{prefix}_inexact"),
        F.col(f"{prefix}_sum"), places,
    )


def sum_mean_parts(prefix: str = "_m") -> list[Column]:
    """Aggregates that add up parts written by :func:`mean_parts`."""
    return [
        F.sum(f"{prefix}_units").alias(f"{prefix}_units"),
        F.sum(f"{prefix}_n").alias(f"{prefix}_n"),
        F.max(f"{prefix}_inexact").alias(f"{prefix}_inexact"),
        F.sum(f"{prefix}_sum").alias(f"{prefix}_sum"),
    ]


def cell_text(c: Column | str, data_type: str) -> Column:
    """A field as wide-column cell text: integers in decimal, doubles in their
    shortest round-trip form with at least one decimal place (5.0, 3.8783),
    strings unchanged. Null stays null, so it yields no cell."""
    c = _col(c)
    if data_type in ("double", "float"):
        text = c.cast("string")
        # Spark writes 1.0E7 for large magnitudes; spell those out plainly.
        plain = F.when(
            text.contains("E") & (F.abs(c) >= 1) & (F.abs(c) < 1e16)
            & (c == F.floor(c)),
            F.concat(c.cast("decimal(38,0)").cast("string"), F.lit(".0")),
        )
        return F.when(F.isnan(c) | c.isNull(), text).otherwise(
            F.coalesce(plain, text)
        )
    return c.cast("string")
