"""Keyed summaries: means, exact money totals and extreme readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mean_by_key(df: DataFrame, key: str | Sequence[str], value: str, mean_col: str = "mean",
                count_col: str | None = None, scale: int | None = None,
                rounded_col: str | None = None) -> DataFrame:
    """Arithmetic mean of the non-NULL `value`s per key (NULL when there are none).

    With `scale`, also adds `rounded_col`: the mean rounded half away from zero to `scale`
    places. Spark's round works on the decimal form of the double, so 41/40 gives 1.03.
    Optionally adds the number of rows per key as `count_col`.
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs = [F.avg(value).alias(mean_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    if scale is not None:
        out = out.withColumn(rounded_col or f"{mean_col}_{scale}dp", F.round(mean_col, scale))
    return out


def total_by_key(df: DataFrame, key: str, amount: str, total_col: str = "total",
                 precision: int = 18, scale: int = 2) -> DataFrame:
    """Exact total of `amount` per key, summed as decimal(precision, scale).

    Each amount is converted to a decimal before summing, so 0.10 + 0.20 is exactly 0.30;
    the total is NULL when every amount of the key is NULL. Overflow of the declared
    precision raises rather than wrapping.
    """
    dec = f"decimal({precision},{scale})"
    return df.groupBy(key).agg(F.sum(F.col(amount).cast(dec)).cast(dec).alias(total_col))


def valid_readings(df: DataFrame, value: str = "value", missing: int = -9999) -> DataFrame:
    """Readings with a value that is present and not the `missing` marker."""
    return df.where(F.col(value).isNotNull() & (F.col(value) != missing))


def extreme_reading(df: DataFrame, element: str, which: str, key: str = "station_id",
                    element_col: str = "element", value: str = "value",
                    out_col: str = "extreme", missing: int = -9999) -> DataFrame:
    """Per key, the lowest (`which="min"`) or highest reading of one exact element code.

    The element match is exact and case-sensitive. The filter sits below the aggregate, so it
    is pushed into the Parquet scan and only matching rows reach the partial aggregate.
    """
    agg = F.min if which == "min" else F.max
    rows = valid_readings(df.where(F.col(element_col) == element), value, missing)
    return rows.groupBy(key).agg(agg(value).alias(out_col))


def extremes_by_substring(df: DataFrame, low_code: str = "TMIN", high_code: str = "TMAX",
                          key: str = "station_id", element_col: str = "element",
                          value: str = "value", missing: int = -9999) -> DataFrame:
    """Per key, the lowest reading whose element contains `low_code` and the highest whose
    element contains `high_code` (case-sensitive substrings), in one pass over the data.

    Either result is NULL when the key has no reading of that kind.
    """
    is_low = F.col(element_col).contains(low_code)
    is_high = F.col(element_col).contains(high_code)
    rows = valid_readings(df.where(is_low | is_high), value, missing)
    return rows.groupBy(key).agg(
        F.min(F.when(is_low, F.col(value))).alias("low"),
        F.max(F.when(is_high, F.col(value))).alias("high"))
