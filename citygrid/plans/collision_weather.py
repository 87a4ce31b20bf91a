"""The weather at the moment of each collision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.dates import minute_number
from citygrid.functions.text import to_number
from citygrid.operators.asof import join_last_reading
from citygrid.operators.versions import latest_versions
from citygrid.plans import collisions, weather
from citygrid.sources.tables import read_raw

ZONES = "weather_zones"
MAX_MINUTES = 180
MEASURES = ["wind", "visibility", "temperature", "precipitation"]


def crash_moment() -> Column:
    """crash_date with crash_time (``H:mm``) on the wall clock; NULL if either is unreadable."""
    clock = F.when(F.col("crash_time").rlike("^[0-9]{1,2}:[0-9]{2}$"), F.lpad("crash_time", 5, "0"))
    return F.concat(collisions.day_column().cast("string"), F.lit(" "), clock).try_cast("timestamp_ntz")


def reading_moment() -> Column:
    """obs_date with obs_time, whose leading zeros are missing; NULL if either is unreadable."""
    digits = F.when(F.col("obs_time").rlike("^[0-9]{1,4}$"), F.lpad("obs_time", 4, "0"))
    clock = F.concat(F.substring(digits, 1, 2), F.lit(":"), F.substring(digits, 3, 2))
    return F.concat(weather.day_column().cast("string"), F.lit(" "), clock).try_cast("timestamp_ntz")


def readings_by_moment(raw: DataFrame) -> DataFrame:
    """Mean measures per station and minute, and under the station NULL those of all stations."""
    typed = raw.select("station_id", minute_number(reading_moment()).alias("minute"), to_number("wind_speed").alias("wind"),
                       *[to_number(c).alias(c) for c in MEASURES[1:]]).filter("minute is not null")
    pooled = typed.withColumn("station_id", F.lit(None).cast("string"))
    return typed.union(pooled).groupBy("station_id", "minute").agg(*[F.avg(c).alias(c) for c in MEASURES])


def collision_weather(crashes: DataFrame, readings: DataFrame, zones: DataFrame, max_minutes: int = MAX_MINUTES) -> DataFrame:
    """One row per collision in its latest version, with the last weather reading before it.

    The reading comes from the weather station of the collision's zip, or from any station if the
    zip has none, and is at most ``max_minutes`` old; ``minutes`` is its age. Collisions whose latest
    version is published in several forms are left out.
    """
    latest, _ = latest_versions(crashes, "collision_id", "ingested_at", ["crash_date", "crash_time", "zip_code", "persons_injured"])
    stations = zones.groupBy("zip").agg(F.min("station_id").alias("station_id"))
    events = (latest.join(stations, F.col("zip_code") == F.col("zip"), "left")
              .select("collision_id", crash_moment().alias("crashed_at"), to_number("persons_injured").alias("persons_injured"),
                      "station_id")
              .withColumn("minute", minute_number(F.col("crashed_at"))))
    met = join_last_reading(events, readings_by_moment(readings), "station_id", "minute", max_minutes)
    return met.select("collision_id", "crashed_at", "persons_injured", "station_id",
                      (F.col("minute") - F.col("reading.minute")).alias("minutes"), *[f"reading.{c}" for c in MEASURES])


def run(spark: SparkSession, location: str) -> DataFrame:
    """What was the weather when each collision happened?"""
    return collision_weather(read_raw(spark, location, collisions.TABLE), read_raw(spark, location, weather.TABLE),
                             spark.read.parquet(f"{location}/{ZONES}.parquet"))
