"""Decimal rounding of double measures."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Binary doubles carry noise below about 15 significant digits; a mean such
# as 1.485 is stored as 1.48499999... Rounding first at this many places
# recovers the decimal value before the half-away-from-zero rounding.
DECIMAL_GUARD_PLACES = 10


def round_half_up(c: Column, places: int) -> Column:
    """Rounds to ``places`` decimals, half away from zero on the decimal value."""
    return F.round(F.round(c, DECIMAL_GUARD_PLACES), places)
