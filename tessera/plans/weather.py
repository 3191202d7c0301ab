"""Station readings: extremes, totals, clean days and usual temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.units import tenths_celsius_to_fahrenheit
from tessera.operators import readings
from tessera.operators.summaries import extreme_reading, extremes_by_substring
from tessera.session import scratch_path
from tessera.tables import read_table

READING = ("station_id", "element", "value")


def station_lowest_tmin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest TMIN reading per station, in tenths of °C and in °F, coldest first."""
    obs = read_table(spark, tables_dir, "weather_obs", *READING)
    low = extreme_reading(obs, "TMIN", "min", out_col="lowest_tenths")
    return (low.withColumn("lowest_f", tenths_celsius_to_fahrenheit("lowest_tenths"))
            .orderBy("lowest_tenths", "station_id"))


def station_highest_tmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest TMAX reading per station, in tenths of °C and in °F, in ascending order."""
    obs = read_table(spark, tables_dir, "weather_obs", *READING)
    high = extreme_reading(obs, "TMAX", "max", out_col="highest_tenths")
    return (high.withColumn("highest_f", tenths_celsius_to_fahrenheit("highest_tenths"))
            .orderBy("highest_tenths", "station_id"))


def station_temperature_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, lowest TMIN and highest TMAX, matching element codes by substring."""
    obs = read_table(spark, tables_dir, "weather_obs", *READING)
    ext = extremes_by_substring(obs)
    return ext.select(
        "station_id",
        F.col("low").alias("lowest_tenths"),
        tenths_celsius_to_fahrenheit("low").alias("lowest_f"),
        F.col("high").alias("highest_tenths"),
        tenths_celsius_to_fahrenheit("high").alias("highest_f"))


STATION_LOWEST_TMIN_SQL = """
SELECT station_id, min(value) AS lowest_tenths,
       round(min(value) * 0.1 * 1.8 + 32, 2)::DOUBLE AS lowest_f
FROM weather_obs WHERE element = 'TMIN' AND value IS NOT NULL AND value <> -9999
GROUP BY station_id ORDER BY lowest_tenths, station_id
"""

STATION_HIGHEST_TMAX_SQL = """
SELECT station_id, max(value) AS highest_tenths,
       round(max(value) * 0.1 * 1.8 + 32, 2)::DOUBLE AS highest_f
FROM weather_obs WHERE element = 'TMAX' AND value IS NOT NULL AND value <> -9999
GROUP BY station_id ORDER BY highest_tenths, station_id
"""

STATION_TEMPERATURE_EXTREMES_SQL = """
SELECT station_id,
       min(CASE WHEN contains(element, 'TMIN') THEN value END) AS lowest_tenths,
       round(min(CASE WHEN contains(element, 'TMIN') THEN value END) * 0.1 * 1.8 + 32, 2)::DOUBLE
         AS lowest_f,
       max(CASE WHEN contains(element, 'TMAX') THEN value END) AS highest_tenths,
       round(max(CASE WHEN contains(element, 'TMAX') THEN value END) * 0.1 * 1.8 + 32, 2)::DOUBLE
         AS highest_f
FROM weather_obs
WHERE (contains(element, 'TMIN') OR contains(element, 'TMAX'))
  AND value IS NOT NULL AND value <> -9999
GROUP BY station_id
"""


def station_monthly_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total precipitation (tenths of mm) and reading count per station and month.

    Only exact 'PRCP' readings count; NULL values, the -9999 missing marker and readings that
    failed a quality check (any q_flag) are left out. Repeated rows count each time.
    """
    obs = read_table(spark, tables_dir, "weather_obs", "station_id", "obs_date", "element",
                     "value", "q_flag")
    rows = obs.where((F.col("element") == "PRCP") & F.col("value").isNotNull()
                     & (F.col("value") != -9999)
                     & (F.col("q_flag").isNull() | (F.trim("q_flag") == "")))
    return (rows.groupBy("station_id", (F.col("obs_date") / 100).cast("int").alias("month"))
            .agg(F.sum("value").cast("bigint").alias("total_tenths_mm"),
                 F.count(F.lit(1)).alias("n_readings"))
            .orderBy("station_id", "month"))


STATION_MONTHLY_PRECIPITATION_SQL = """
SELECT station_id, CAST(obs_date // 100 AS INT) AS month,
       CAST(sum(value) AS BIGINT) AS total_tenths_mm, count(*) AS n_readings
FROM weather_obs
WHERE element = 'PRCP' AND value IS NOT NULL AND value <> -9999
  AND (q_flag IS NULL OR trim(q_flag) = '')
GROUP BY station_id, obs_date // 100 ORDER BY station_id, month
"""


def station_daily_weather(spark: SparkSession, tables_dir: str, rejected_path: str | None = None) -> DataFrame:
    """One row per station and day with a column per measure, in °C and mm.

    Readings that can't be used are written to `rejected_path` with all their columns and a reason (default: a new folder
    `rejected-readings-...` under the shared checkpoint folder).
    """
    obs = readings.with_reason(read_table(spark, tables_dir, "weather_obs"))
    obs.where("reason IS NOT NULL").write.parquet(rejected_path or scratch_path(spark, "rejected-readings"))
    return readings.daily(obs.where("reason IS NULL"))


def station_temperature_quantiles(spark: SparkSession, tables_dir: str, summaries_path: str | None = None) -> DataFrame:
    """Days and usual daily highs (10 %, 50 % and 90 % quantiles) of each station and calendar month, over all years.

    The days are summed up by year in small sketches, written to `summaries_path` in a folder per year (default: a new
    folder under the shared checkpoint folder), and the result is merged from those. Writing another year, or one year
    again, touches only its own folder; `readings.usual_values` then needs no days.
    """
    path = summaries_path or scratch_path(spark, "temperature-summaries")
    obs = readings.with_reason(read_table(spark, tables_dir, "weather_obs")).where("reason IS NULL")
    highs = readings.daily(obs.where(F.upper(F.trim("element")) == "TMAX"))
    add_years(readings.yearly_summaries(highs), path)
    return readings.usual_values(spark.read.parquet(path))


def add_years(summaries: DataFrame, path: str) -> None:
    """Store yearly summaries, in place of those of the same years; other years stay as they are."""
    summaries.write.option("partitionOverwriteMode", "dynamic").partitionBy("year").mode("overwrite").parquet(path)


_USABLE = """
SELECT station_id, upper(trim(element, ' ')) AS e, CAST(try_strptime(lpad(CAST(obs_date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS obs_day, value
FROM weather_obs
WHERE upper(trim(element, ' ')) IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNOW', 'SNWD') AND value <> -9999 AND q_flag IS NULL
  AND try_strptime(lpad(CAST(obs_date AS VARCHAR), 8, '0'), '%Y%m%d') IS NOT NULL
"""

STATION_DAILY_WEATHER_SQL = f"""
SELECT station_id, obs_day,
       max(value) FILTER (e = 'TMAX') / 10 AS tmax_c, min(value) FILTER (e = 'TMIN') / 10 AS tmin_c,
       max(value) FILTER (e = 'TAVG') / 10 AS tavg_c, max(value) FILTER (e = 'PRCP') / 10 AS prcp_mm,
       max(value) FILTER (e = 'SNOW') AS snow_mm, max(value) FILTER (e = 'SNWD') AS snow_depth_mm
FROM ({_USABLE}) GROUP BY station_id, obs_day
"""
