"""Clean raw station readings into one row per station and day, and keep mergeable summaries of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("TMAX", "TMIN", "TAVG", "PRCP", "SNOW", "SNWD")
MISSING = -9999


def with_reason(readings: DataFrame) -> DataFrame:
    """Readings with `reason`: why a row can't be used, or NULL if it can.

    The first that holds counts: "unknown element", "impossible date", "missing value", "failed quality check".
    """
    day = F.try_to_date(F.lpad(F.col("obs_date").cast("string"), 8, "0"), "yyyyMMdd")
    known = F.upper(F.trim("element")).isin(*MEASURES)
    return readings.withColumn("reason", F.when(~F.coalesce(known, F.lit(False)), "unknown element")
                               .when(day.isNull() | F.col("station_id").isNull(), "impossible date")
                               .when(F.col("value").isNull() | (F.col("value") == MISSING), "missing value")
                               .when(F.col("q_flag").isNotNull(), "failed quality check"))


def daily(readings: DataFrame) -> DataFrame:
    """One row per station and day of usable readings, with a column per measure, NULL where there is none.

    Of several values the lowest counts for TMIN and the highest for the others. Temperatures and rain are
    turned from tenths into whole units. The values are combined on each partition before the shuffle.
    """
    def best(element: str) -> Column:
        value = F.when(F.upper(F.trim("element")) == element, F.col("value"))
        return F.min(value) if element == "TMIN" else F.max(value)

    day = F.to_date(F.lpad(F.col("obs_date").cast("string"), 8, "0"), "yyyyMMdd")
    return readings.groupBy("station_id", day.alias("obs_day")).agg(
        (best("TMAX") / 10).alias("tmax_c"), (best("TMIN") / 10).alias("tmin_c"), (best("TAVG") / 10).alias("tavg_c"),
        (best("PRCP") / 10).alias("prcp_mm"), best("SNOW").cast("int").alias("snow_mm"), best("SNWD").cast("int").alias("snow_depth_mm"))


def yearly_summaries(days: DataFrame, value: str = "tmax_c", k: int = 400) -> DataFrame:
    """A quantile sketch and the number of days for each station, year and month: (station_id, month, n_days, sketch, year).

    Sketches (KLL) of any years can be merged; with `k` at 400 a quantile's rank is off by about 0.7 %.
    """
    return (days.where(F.col(value).isNotNull())
            .groupBy("station_id", F.month("obs_day").alias("month"), F.year("obs_day").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.kll_sketch_agg_double(value, F.lit(k)).alias("sketch"))
            .select("station_id", "month", "n_days", "sketch", "year"))


def usual_values(summaries: DataFrame, shares: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Quantiles per station and month over all years: (station_id, month, n_days, p10, p50, p90), from summaries alone."""
    merged = summaries.groupBy("station_id", "month").agg(
        F.sum("n_days").alias("n_days"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("station_id", "month", "n_days", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(f"p{round(100 * share)}") for share in shares])
