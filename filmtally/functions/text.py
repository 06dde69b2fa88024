"""Column expressions that turn landed text lines into typed fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() knows it: the ASCII blanks and
# controls 0x1c-0x1f plus the Unicode space separators.
WHITESPACE = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

_INTEGER = rf"^{WHITESPACE}*([+-]?[0-9]+){WHITESPACE}*\z"
_DECIMAL = (
    rf"^{WHITESPACE}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
    rf"{WHITESPACE}*\z"
)
_SPECIAL = rf"^{WHITESPACE}*([+-]?)((?i:nan|inf|infinity)){WHITESPACE}*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_latin1(c: Column | str) -> Column:
    """Bytes decoded as ISO-8859-1 (every byte one character); null becomes ''."""
    return F.coalesce(F.decode(_col(c).cast("binary"), "ISO-8859-1"), F.lit(""))


def strip_trailing_cr(c: Column | str) -> Column:
    """Removes one carriage return at the very end of the text, if present."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def line_text(c: Column | str) -> Column:
    """A landed text line ready to split: null counts as empty, one trailing CR removed."""
    return strip_trailing_cr(F.coalesce(_col(c), F.lit("")))


def split_fields(c: Column | str, sep: str) -> Column:
    """Splits on a literal separator, keeping empty and trailing fields."""
    return F.split(_col(c), _regex_literal(sep), -1)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in sep)


def field(fields: Column, position: int) -> Column:
    """1-based field of a split line, or null when the line is too short."""
    return F.get(fields, position - 1)


def trim_space(c: Column | str) -> Column:
    """Removes surrounding white space (tabs and Unicode blanks included)."""
    return F.regexp_replace(_col(c), rf"^{WHITESPACE}+|{WHITESPACE}+\z", "")


# ASCII white space that both Python's int()/float() and Spark's casts trim.
_ASCII_SPACE = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f"
_INTEGER_CHARS = "0123456789+-" + _ASCII_SPACE
_DECIMAL_CHARS = "0123456789.eE+-" + _ASCII_SPACE


def _only(c: Column, chars: str) -> Column:
    """True when every character of ``c`` is one of ``chars``."""
    return F.translate(c, chars, "") == ""


def integer_field(c: Column | str) -> Column:
    """A 64-bit integer written as decimal digits with an optional sign and
    optional surrounding white space; null for anything else ('12.0', 'x12',
    an empty field or a value that overflows).

    Fields made only of digits, signs and ASCII blanks go straight to Spark's
    cast, whose grammar is the same on that alphabet; only other fields (say,
    with a no-break space) take the slower regular expression."""
    c = _col(c)
    return F.when(_only(c, _INTEGER_CHARS), c.try_cast("bigint")).otherwise(
        F.regexp_extract(c, _INTEGER, 1).try_cast("bigint")
    )


def number_field(c: Column | str) -> Column:
    """A decimal number read as double. Accepts '4.5', '1e0', '.5', 'nan',
    'inf' and 'infinity' in any case; rejects Java-only forms such as '3d'.

    As for integers, plain fields use Spark's cast directly and only other
    fields take the regular expressions."""
    c = _col(c)
    sign = F.regexp_extract(c, _SPECIAL, 1)
    word = F.lower(F.regexp_extract(c, _SPECIAL, 2))
    special = (
        F.when(word == "nan", F.lit(float("nan")))
        .when(sign == "-", F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    slow = F.when(c.rlike(_SPECIAL), special).otherwise(
        F.regexp_extract(c, _DECIMAL, 1).try_cast("double")
    )
    return F.when(_only(c, _DECIMAL_CHARS), c.try_cast("double")).otherwise(slow)
