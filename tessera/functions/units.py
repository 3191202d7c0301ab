"""Unit conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenths_celsius_to_fahrenheit(tenths: Column | str, scale: int = 2) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit: x * 0.1 * 1.8 + 32, rounded.

    The exact result has at most two decimals, so rounding only removes binary noise.
    """
    c = F.col(tenths) if isinstance(tenths, str) else tenths
    return F.round(c * 0.1 * 1.8 + 32.0, scale)
