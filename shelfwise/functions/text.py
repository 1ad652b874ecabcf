"""Text cleaning expressions for raw extract cells."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def trim_characters() -> str:
    """Characters stripped from both ends of a cell.

    The rule is Python's ``str.isspace``: Unicode white space plus the
    information separators U+001C to U+001F.  No such character lies above
    U+3000, so the scan stops there.
    """
    return "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def strip_cell(cell: Column | str) -> Column:
    """Trim a cell; a null cell stays null."""
    return F.trim(F.col(cell) if isinstance(cell, str) else cell, F.lit(trim_characters()))


def cell_text(cell: Column | str) -> Column:
    """Trimmed cell text, with a null cell read as the empty string."""
    return F.coalesce(strip_cell(cell), F.lit(""))


def is_untrimmed(text: Column | str) -> Column:
    """True when text starts or ends with a character that trimming removes."""
    col = F.col(text) if isinstance(text, str) else text
    return strip_cell(col) != col


def reason_codes(reasons: Column | str) -> Column:
    """Split a stored, comma-joined reason list into its codes."""
    col = F.col(reasons) if isinstance(reasons, str) else reasons
    return F.split(col, ",")


def html_escape(text: Column | str) -> Column:
    """Escape ``&``, ``<``, ``>``, ``"`` and ``'`` for HTML, ampersand first."""
    col = F.col(text) if isinstance(text, str) else text
    col = F.replace(col, F.lit("&"), F.lit("&amp;"))
    col = F.replace(col, F.lit("<"), F.lit("&lt;"))
    col = F.replace(col, F.lit(">"), F.lit("&gt;"))
    col = F.replace(col, F.lit('"'), F.lit("&quot;"))
    return F.replace(col, F.lit("'"), F.lit("&#x27;"))
