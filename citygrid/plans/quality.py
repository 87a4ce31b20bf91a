"""Validation report per feed: rows read, skipped and invalid lines, rows landing in unknown
day or zip buckets, and exact whole-row repeats.

Each feed is profiled in one pass: rows are grouped by a hash of the whole row while the unknown
day and zip flags are counted, so rows, unknown buckets and distinct rows come from one scan (a
second scan compares in full only the rows behind repeated hashes).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.operators.versions import row_profile
from citygrid.plans import bike, collisions, crime, property, requests, taxi, weather
from citygrid.sources.tables import read_raw

COLUMNS = ["feed", "rows_in", "skipped", "invalid", "unknown_day", "unknown_zip", "repeated"]


def _profile(feed: str, raw: DataFrame, day=None, zip_code=None) -> DataFrame:
    flags = {}
    if day is not None:
        flags["unknown_day"] = day.isNull()
    if zip_code is not None:
        flags["unknown_zip"] = zip_code.isNull()
    p = row_profile(raw, flags)
    return p.select(
        F.lit(feed).alias("feed"), F.col("rows").alias("rows_in"),
        F.lit(0).cast("long").alias("skipped"), F.lit(0).cast("long").alias("invalid"),
        (F.col("unknown_day") if day is not None else F.lit(None)).cast("long").alias("unknown_day"),
        (F.col("unknown_zip") if zip_code is not None else F.lit(None)).cast("long").alias("unknown_zip"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated"))


def _taxi(lines: DataFrame) -> DataFrame:
    # Both sides are one row.
    both = row_profile(lines).join(F.broadcast(taxi.count_lines(lines)), F.lit(True))
    return both.select(F.lit("taxi").alias("feed"), F.col("rows").alias("rows_in"),
                       (F.col("rows") - F.col("data_lines")).alias("skipped"), "invalid",
                       F.lit(0).cast("long").alias("unknown_day"), F.lit(None).cast("long").alias("unknown_zip"),
                       (F.col("rows") - F.col("distinct_rows")).alias("repeated"))


def report(spark: SparkSession, location: str) -> DataFrame:
    """One row per feed: requests, taxi, bike, collisions, crime, property, weather."""
    def raw(table):
        return read_raw(spark, location, table)

    parts = [
        _profile("requests", raw(requests.TABLE), requests.day_column(), requests.zip_column()),
        _taxi(raw(taxi.TABLE)),
        _profile("bike", raw(bike.TABLE), bike.day_column()),
        _profile("collisions", raw(collisions.TABLE), collisions.day_column(), collisions.zip_column()),
        _profile("crime", raw(crime.TABLE), crime.day_column()),
        _profile("property", raw(property.TABLE), zip_code=property.zip_column()),
        _profile("weather", raw(weather.TABLE), weather.day_column()),
    ]
    return reduce(DataFrame.unionByName, parts).select(*COLUMNS)
