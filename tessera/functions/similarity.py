"""Similarity scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def guarded_cosine(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Σxy / (√Σx² × √Σy²), and 0 when the divisor is 0 or NULL."""
    den = F.sqrt(sum_xx.cast("double")) * F.sqrt(sum_yy.cast("double"))
    return F.when(den != 0, sum_xy.cast("double") / den).otherwise(F.lit(0.0))
