"""Parsing rules for whole numbers and money held as text.

Both parsers take already trimmed text and return a value column and a flag
column, so a validator can report *negative* before *invalid* without
parsing twice.  Everything is a built-in expression: no Python runs per row.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.schema import MONEY_TYPE

# Sign, ASCII digits, and single underscores between digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+(_[0-9]+)*$"
# Sign, digits with an optional point and fraction, optional exponent.
MONEY_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Signed infinity in any letter case.
MONEY_INFINITY_PATTERN = r"^[+-]?(?i)(inf|infinity)$"


@cache
def digit_translation() -> tuple[str, str]:
    """Map every non-ASCII decimal digit (Unicode category Nd) to its ASCII digit."""
    source, target = [], []
    for code in range(0x80, 0x110000):
        ch = chr(code)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            source.append(ch)
            target.append(str(value))
    return "".join(source), "".join(target)


def ascii_digits(text: Column) -> Column:
    """Rewrite decimal digits of any script as ASCII digits.

    Pure ASCII text (as many bytes as characters) is passed through untouched.
    """
    source, target = digit_translation()
    return F.when(F.length(text) == F.octet_length(text), text).otherwise(F.translate(text, source, target))


def parse_integer(text: Column) -> tuple[Column, Column, Column]:
    """Parse trimmed integer text.

    Returns ``(value, well_formed, negative)``: ``value`` is the int, or null
    when the text is malformed or above the 32-bit range; ``negative`` is true
    for well-formed text below zero of any magnitude.
    """
    normalized = ascii_digits(text)
    well_formed = F.coalesce(normalized.rlike(INTEGER_PATTERN), F.lit(False))
    digits = F.regexp_replace(normalized, "_", "")
    negative = well_formed & digits.rlike(r"^-0*[1-9]")
    value = F.when(well_formed, digits.try_cast("int"))
    return value, well_formed, negative


def parse_money(text: Column) -> tuple[Column, Column, Column]:
    """Parse trimmed money text; digits of any script count, and underscores are ignored.

    Returns ``(value, well_formed, negative)``.  The sign is judged on the
    text before rounding, so ``-0.001`` and ``-Infinity`` are negative while
    ``-0.00`` is not.  ``value`` is rounded half away from zero to cents and
    is null for NaN, infinities and amounts of 10^10 or more after rounding.
    """
    text = F.replace(ascii_digits(text), F.lit("_"), F.lit(""))
    is_number = F.coalesce(text.rlike(MONEY_NUMBER_PATTERN), F.lit(False))
    is_infinite = F.coalesce(text.rlike(MONEY_INFINITY_PATTERN), F.lit(False))
    well_formed = is_number | is_infinite
    mantissa = F.regexp_extract(text, r"^[+-]?([0-9.]*)", 1)
    negative = text.startswith("-") & (is_infinite | (is_number & mantissa.rlike("[1-9]")))
    value = F.when(is_number, text.try_cast(MONEY_TYPE))
    return value, well_formed, negative
