"""Text cleaning expressions. Lengths are measured in code points."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

KeepSide = Literal["tail", "head"]


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` alone would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_non_empty(column_name: str) -> Column:
    """Return a filter condition that the column is neither null nor empty."""
    return F.col(column_name) != ""


def is_valid_reference(reference: Column) -> Column:
    """Check that an alert reference has at least two characters, excluding trailing spaces."""
    return F.length(F.rtrim(reference)) > 1


def reporter_name(notification_from: Column) -> Column:
    """Extract ``Name`` from ``Name (CODE)``. Return null if the parenthesis is missing or is the first character."""
    paren_pos = F.instr(notification_from, "(")
    return F.when(paren_pos > 1, F.left(notification_from, paren_pos - 2))


def normalize_name(name: Column) -> Column:
    """Lowercase a name and trim trailing spaces, to match a case-insensitive SQL collation."""
    return F.lower(F.rtrim(name))


def truncate_text(text: Column, limit: int, keep: KeepSide = "tail") -> Column:
    """Split a string longer than ``limit`` at that position and keep one side. The tail may still exceed the limit."""
    if keep == "head":
        return F.substring(text, 1, limit)
    if keep == "tail":
        return F.when(
            F.length(text) > limit, F.substr(text, F.lit(limit + 1))
        ).otherwise(text)
    raise ValueError(f"keep must be 'tail' or 'head', not {keep!r}")


def pad_or_truncate(text: Column, width: int, pad_char: str = "x") -> Column:
    """Truncate or left-pad a string to ``width``. Nulls and empty strings are left unchanged."""
    # lpad gives the same result, but copies the padding one character at a time.
    fixed_width = F.concat(
        F.repeat(F.lit(pad_char), width - F.length(text)), F.substring(text, 1, width)
    )
    return F.when(text != "", fixed_width).otherwise(text)
