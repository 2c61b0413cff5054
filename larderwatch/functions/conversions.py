"""Parse dates and numbers from strings. Invalid input becomes null, regardless of the session's ANSI settings."""

from __future__ import annotations

import math
import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _anchor_pattern(pattern: str) -> str:
    """Anchor a regex to the whole string, ignoring surrounding spaces. ``$`` would also accept a trailing newline."""
    return rf"\A *+{pattern} *+\z"


def day_month_year(text: Column, separator: str = "/") -> Column:
    """Parse a valid day-month-year date with a one- or two-digit day and month and a four-digit year."""
    pattern = _anchor_pattern(
        re.escape(separator).join([r"(\d{1,2})", r"(\d{1,2})", r"(?!0000)(\d{4})"])
    )
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "$3-$2-$1").try_cast("date"),
    )


def parse_four_digit_year(text: Column) -> Column:
    """Parse a year of exactly four digits."""
    return F.when(text.rlike(_anchor_pattern(r"\d{4}")), text.try_cast("int"))


def finite_number(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent as a finite double."""
    number = text.try_cast("double")
    is_decimal = text.rlike(
        _anchor_pattern(r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?")
    )
    return F.when(is_decimal & (F.abs(number) < math.inf), number)


def parse_measured_level(text: Column) -> Column:
    """Parse a laboratory measurement: digits with an optional fractional part after a decimal point or comma."""
    return F.when(
        text.rlike(_anchor_pattern(r"\d++(?:[.,]\d++)?")),
        F.translate(text, ",", ".").try_cast("double"),
    )


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null so that aggregations ignore it."""
    return F.when(~F.isnan(number), number)


def iso_date(value: str | date) -> date:
    """Parse a job parameter given as a date or a ``YYYY-MM-DD`` string. Raise ``ValueError`` for other formats."""
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", str(value), re.ASCII):
        raise ValueError(f"expected a date as YYYY-MM-DD, not {value!r}")
    return date.fromisoformat(str(value))
