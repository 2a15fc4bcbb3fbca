"""Price helpers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def tick_decimals(tick: float) -> int:
    """Number of decimals a tick is written with: 2 for 0.05 and 0.25, none for 1."""
    return max(0, -Decimal(repr(tick)).normalize().as_tuple().exponent)


def round_to_tick(price: Column | str, tick: float = 0.05) -> Column:
    """Snap a price to the tick grid, halves to even.

    The quotient price / tick is rounded to the nearest integer (halves to
    even), multiplied back and rounded to the tick's decimals, which matches
    Python's ``round(x / tick) * tick`` on doubles.
    """
    col = F.col(price) if isinstance(price, str) else price
    return F.bround(F.rint(col / F.lit(tick)) * F.lit(tick), tick_decimals(tick))
