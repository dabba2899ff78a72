"""Parsing loosely typed text fields into canonical values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends: the Unicode White_Space characters
# (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000) and the ASCII information separators
# U+001C-U+001F that Python's str.strip() also removes.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A finite decimal number: optional sign, digits, optional fraction, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def quoted(name: str) -> Column:
    """Column by exact name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind (a character-set
    trim, no regular expression)."""
    return F.trim(text, F.lit(WHITE_SPACE))


def normalized(text: Column) -> Column:
    """Stripped and lower-cased text, the form synonyms are looked up in."""
    return F.lower(strip_space(text))


def parse_decimal(text: Column) -> Column:
    """The double value of a finite decimal number written as text, else null."""
    cleaned = strip_space(text)
    value = F.when(cleaned.rlike(_DECIMAL), cleaned.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def canonical_level(text: Column, synonyms: dict) -> Column:
    """Map a raw answer to its canonical level through ``synonyms``; null when
    the stripped, lower-cased text is not an accepted spelling."""
    key = normalized(text)
    mapping = F.create_map(*[F.lit(v) for pair in synonyms.items() for v in pair])
    return F.try_element_at(mapping, key)


def first_matching_name(names: list[str], wanted: list[str]) -> tuple[str, bool]:
    """The first name whose stripped, lower-cased form is in ``wanted``, else the
    first name; plus whether a name matched. Works on a schema, runs no job."""
    if not names:
        raise ValueError("a table without columns has no target")
    for name in names:
        if str(name).strip().lower() in wanted:
            return name, True
    return names[0], False
