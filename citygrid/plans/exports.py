"""The legacy comma-joined exports: feature tables under their keys, and exported keys decoded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.keys import (day_city_key, day_zip_key, hour_city_key, key_day, key_hour, key_zip,
                                     legacy_hour_key, year_zip_key)
from citygrid.plans import bike, collisions, crime, property, requests, taxi, weather
from citygrid.session import fresh_subdir, materialize
from citygrid.sources.sinks import write_keyed_csv
from citygrid.sources.tables import read_raw

# Feed -> its table, its job, and the key of the job's rows with the columns it is made of.
KEYED_FEEDS = {
    "requests": (requests.TABLE, requests.daily_zip, day_zip_key, ["day", "zip"]),
    "taxi": (taxi.TABLE, taxi.hourly, legacy_hour_key, ["day", "hour"]),
    "bike": (bike.TABLE, bike.daily, day_city_key, ["day"]),
    "collisions": (collisions.TABLE, collisions.daily_zip, day_zip_key, ["day", "zip"]),
    "crime": (crime.TABLE, crime.daily, day_city_key, ["day"]),
    "property": (property.TABLE, property.yearly_zip, year_zip_key, ["year_label", "zip"]),
    "weather": (weather.TABLE, weather.hourly, hour_city_key, ["day", "hour"]),
}


def keyed_features(raw: dict[str, DataFrame], folder: str) -> DataFrame:
    """The features of every feed in ``raw`` as ``feed, key, feature, value`` rows.

    Each feed's table is also written to ``folder/<feed>`` as CSV with a header row.
    """
    found = []
    for feed, table in raw.items():
        _, job, key, parts = KEYED_FEEDS[feed]
        features = job(table)
        names = [c for c in features.columns if c not in parts]
        keyed = materialize(features.select(key(*parts).alias("key"), *names))
        write_keyed_csv(keyed, f"{folder}/{feed}")
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                                     for c in names])).alias("pair")
        found.append(keyed.select(F.lit(feed).alias("feed"), "key", values)
                     .select("feed", "key", "pair.feature", "pair.value"))
    return reduce(DataFrame.unionByName, found)


def run_keyed_features(spark: SparkSession, location: str) -> DataFrame:
    """Export all feeds for tools that read the comma-joined layout."""
    raw = {feed: read_raw(spark, location, table) for feed, (table, *_) in KEYED_FEEDS.items()}
    return keyed_features(raw, fresh_subdir(spark, "keyed-features"))


def decode_keys(keys: DataFrame, column: str = "key") -> DataFrame:
    """Typed ``day``, ``hour`` and ``zip`` of seven- or legacy eight-field keys."""
    return keys.select(keys[column].alias("key"), key_day(column).alias("day"),
                       key_hour(column).alias("hour"), key_zip(column).alias("zip"))


def exported_keys(spark: SparkSession, location: str) -> DataFrame:
    """The keys of the collision day x zip export and of the legacy hourly taxi export."""
    day_zip = collisions.keyed_export(collisions.daily_zip(read_raw(spark, location, collisions.TABLE)))
    hourly = taxi.hourly(read_raw(spark, location, taxi.TABLE))
    return day_zip.select("key").unionByName(
        hourly.select(legacy_hour_key("day", "hour").alias("key")))


def run_decode(spark: SparkSession, location: str) -> DataFrame:
    return decode_keys(exported_keys(spark, location))
