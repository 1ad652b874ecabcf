"""Display formats for report rows and exported documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(amount: Column | str) -> Column:
    """``$`` and the amount with comma thousands and two decimals: ``$1,666.00``, ``$-1,234.50``."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.concat(F.lit("$"), F.format_number(col, 2))


def exact_money_string(amount: Column | str) -> Column:
    """Exact two-decimal text of a decimal amount, such as ``30.10`` or ``-4.50``."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return col.cast("decimal(38,2)").cast("string")


def two_decimals(value: Column | str) -> Column:
    """Fixed two-decimal text of a number, such as ``2.50``."""
    col = F.col(value) if isinstance(value, str) else value
    return F.format_string("%.2f", col)
