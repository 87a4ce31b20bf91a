"""Weather readings: clean readings, hourly means over both stations and daily means of hours.

Times are unpadded ``HHmm`` text (``51`` is 00:51, ``951`` is 09:51). Measures are trimmed and
read as numbers; ``M`` (missing) and ``T`` (trace) are not numbers and are skipped. By default a
blank visibility enters the hourly mean as 9999, the established convention of these tables; ``visibility_fill=None``
skips it like any other missing value instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.dates import day_from_compact, hour_from_compact_time
from citygrid.functions.text import is_blank, to_number
from citygrid.operators.aggregate import rollup_means, sort_chronological
from citygrid.sources.tables import read_raw

TABLE = "weather_readings"

# Stand-in value for a blank visibility reading in the hourly means.
VISIBILITY_FILL = 9999.0

MEANS = {"mean_Spd": "wind", "mean_Visb": "visibility", "mean_Temp": "temperature",
         "mean_Prec": "precipitation"}
FEATURES = list(MEANS)


def day_column() -> F.Column:
    """obs_date read as yyyyMMdd."""
    return day_from_compact("obs_date")


def _typed_columns(visibility_fill: float | None) -> list[F.Column]:
    visibility = to_number("visibility")
    if visibility_fill is not None:
        visibility = F.when(is_blank("visibility"), F.lit(float(visibility_fill))).otherwise(visibility)
    return [F.col("station_id"),
            day_column().alias("day"),
            hour_from_compact_time("obs_time").alias("hour"),
            to_number("wind_speed").alias("wind"),
            visibility.alias("visibility"),
            to_number("temperature").alias("temperature"),
            to_number("precipitation").alias("precipitation")]


def clean(raw: DataFrame, visibility_fill: float | None = None) -> DataFrame:
    """One typed reading per raw row, repeats kept; missing measures are NULL.

    With ``visibility_fill`` a visibility that is NULL or blank takes that value instead.
    """
    return raw.select(*_typed_columns(visibility_fill))


def hourly(raw: DataFrame, visibility_fill: float | None = VISIBILITY_FILL) -> DataFrame:
    """Mean wind, visibility, temperature and precipitation per (day, hour), both stations."""
    return clean(raw, visibility_fill).groupBy("day", "hour").agg(
        *[F.avg(c).alias(name) for name, c in MEANS.items()])


def station_hourly(raw: DataFrame) -> DataFrame:
    """The means of :func:`hourly` for each station apart, with the number of readings behind them
    and of those whose blank visibility was filled."""
    return (raw.select(*_typed_columns(VISIBILITY_FILL), is_blank("visibility").alias("blank"))
            .groupBy("station_id", "day", "hour")
            .agg(*[F.avg(c).alias(name) for name, c in MEANS.items()], F.count(F.lit(1)).alias("readings"),
                 F.count_if("blank").alias("filled_Visb")))


def daily(raw: DataFrame, visibility_fill: float | None = VISIBILITY_FILL) -> DataFrame:
    """Unweighted mean of the day's hourly means (a mean of means), the unknown hour included."""
    return rollup_means(hourly(raw, visibility_fill), ["day"], FEATURES)


def run_clean(spark: SparkSession, location: str) -> DataFrame:
    return clean(read_raw(spark, location, TABLE))


def run_hourly(spark: SparkSession, location: str) -> DataFrame:
    return sort_chronological(hourly(read_raw(spark, location, TABLE)), ["day", "hour"])


def run_station_hourly(spark: SparkSession, location: str) -> DataFrame:
    """Do the stations agree, hour by hour?"""
    return station_hourly(read_raw(spark, location, TABLE))


def run_hourly_unfilled(spark: SparkSession, location: str) -> DataFrame:
    return sort_chronological(hourly(read_raw(spark, location, TABLE), visibility_fill=None),
                              ["day", "hour"])


def run_daily(spark: SparkSession, location: str) -> DataFrame:
    return sort_chronological(daily(read_raw(spark, location, TABLE)), ["day"])


# DuckDB statement stating what hourly returns, over a view named weather_readings.
HOURLY_SQL = """
WITH c AS (
  SELECT try_strptime(obs_date, '%Y%m%d')::DATE AS day,
    CASE WHEN regexp_full_match(obs_time, '[0-9]{1,4}') THEN CAST(obs_time AS INTEGER) // 100 END AS hour,
    try_cast(trim(wind_speed) AS DOUBLE) AS wind,
    CASE WHEN visibility IS NULL OR trim(visibility) = '' THEN 9999.0
         ELSE try_cast(trim(visibility) AS DOUBLE) END AS visibility,
    try_cast(trim(temperature) AS DOUBLE) AS temperature,
    try_cast(trim(precipitation) AS DOUBLE) AS precipitation
  FROM weather_readings
)
SELECT day, hour, avg(wind) AS mean_Spd, avg(visibility) AS mean_Visb,
       avg(temperature) AS mean_Temp, avg(precipitation) AS mean_Prec
FROM c GROUP BY day, hour
"""

# DuckDB statement stating what hourly returns with the visibility fill turned off.
HOURLY_UNFILLED_SQL = HOURLY_SQL.replace(
    "CASE WHEN visibility IS NULL OR trim(visibility) = '' THEN 9999.0\n         ELSE try_cast(trim(visibility) AS DOUBLE) END",
    "try_cast(trim(visibility) AS DOUBLE)")

# DuckDB statement stating what daily returns: the plain mean of the day's hourly means.
DAILY_SQL = f"""
SELECT day, avg(mean_Spd) AS mean_Spd, avg(mean_Visb) AS mean_Visb, avg(mean_Temp) AS mean_Temp,
       avg(mean_Prec) AS mean_Prec
FROM ({HOURLY_SQL}) h GROUP BY day
"""

# DuckDB statement stating what clean returns: one row per raw row, no fill.
CLEAN_SQL = """
SELECT station_id, try_strptime(obs_date, '%Y%m%d')::DATE AS day,
  CASE WHEN regexp_full_match(obs_time, '[0-9]{1,4}') THEN CAST(obs_time AS INTEGER) // 100 END AS hour,
  CASE WHEN isnan(try_cast(trim(wind_speed, ' \t\n\r\v\f') AS DOUBLE)) THEN NULL ELSE try_cast(trim(wind_speed, ' \t\n\r\v\f') AS DOUBLE) END AS wind,
  CASE WHEN isnan(try_cast(trim(visibility, ' \t\n\r\v\f') AS DOUBLE)) THEN NULL ELSE try_cast(trim(visibility, ' \t\n\r\v\f') AS DOUBLE) END AS visibility,
  CASE WHEN isnan(try_cast(trim(temperature, ' \t\n\r\v\f') AS DOUBLE)) THEN NULL ELSE try_cast(trim(temperature, ' \t\n\r\v\f') AS DOUBLE) END AS temperature,
  CASE WHEN isnan(try_cast(trim(precipitation, ' \t\n\r\v\f') AS DOUBLE)) THEN NULL ELSE try_cast(trim(precipitation, ' \t\n\r\v\f') AS DOUBLE) END AS precipitation
FROM weather_readings
"""
