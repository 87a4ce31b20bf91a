"""Build all seven feed tables into one feature store with shared time and place keys.

Layout: ``<store>/<feed>/`` holds the feed's feature table as Parquet, keyed by typed columns
shared across feeds (``day`` date, ``hour`` int, ``zip`` string, ``year_label`` string). Spark
writes a ``_SUCCESS`` marker only when a feed's table is complete, so a build that stops part way
resumes by rebuilding only the feeds without a marker. Feeds are independent jobs; a failed feed
does not undo the finished ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from citygrid.plans import bike, collisions, crime, property, requests, taxi, weather
from citygrid.session import fresh_subdir
from citygrid.sources.runs import path_exists
from citygrid.sources.tables import read_raw

# Feed -> (raw table, feature job, time grain, place grain, key columns).
FEEDS: dict[str, tuple[str, Callable[[DataFrame], DataFrame], str, str, list[str]]] = {
    "requests": (requests.TABLE, requests.daily_zip, "day", "zip", ["day", "zip"]),
    "taxi": (taxi.TABLE, taxi.hourly, "hour", "city", ["day", "hour"]),
    "bike": (bike.TABLE, bike.daily, "day", "city", ["day"]),
    "collisions": (collisions.TABLE, collisions.daily_zip, "day", "zip", ["day", "zip"]),
    "crime": (crime.TABLE, crime.daily, "day", "city", ["day"]),
    "property": (property.TABLE, property.yearly_zip, "year", "zip", ["year_label", "zip"]),
    "weather": (weather.TABLE, weather.hourly, "hour", "city", ["day", "hour"]),
}

MANIFEST = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("time_grain", T.StringType()),
    T.StructField("place_grain", T.StringType()), T.StructField("keys", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("status", T.StringType())])


def build(spark: SparkSession, location: str, store_root: str) -> DataFrame:
    """Build missing feeds into ``store_root``; returns one manifest row per feed.

    ``status`` is ``built`` for a feed written by this call and ``kept`` for one already complete.
    """
    manifest = []
    for feed, (table, job, time_grain, place_grain, keys) in FEEDS.items():
        path = f"{store_root}/{feed}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            status = "kept"
        else:
            job(read_raw(spark, location, table)).write.mode("overwrite").parquet(path)
            status = "built"
        rows = spark.read.parquet(path).count()
        manifest.append((feed, time_grain, place_grain, ",".join(keys), rows, status))
    return spark.createDataFrame(manifest, MANIFEST)


def read_feed(spark: SparkSession, store_root: str, feed: str) -> DataFrame:
    return spark.read.parquet(f"{store_root}/{feed}")


def run_build(spark: SparkSession, location: str) -> DataFrame:
    """Build a fresh store under the shared folder and return its manifest."""
    return build(spark, location, fresh_subdir(spark, "feature-store"))
