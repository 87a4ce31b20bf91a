"""Nearest-place joins on the globe through a grid of cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_METRES = 6_371_000.0
# Places this close to the nearest one tie with it.
TIE_METRES = 0.001


def usable(latitude: str, longitude: str) -> Column:
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def metres_between(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = (F.pow(F.sin((b - a) / 2), F.lit(2)) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), F.lit(2)))
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _columns_in(band: Column, degrees: float) -> Column:
    """How many cells a band of latitude has around the globe.

    Each is at least as wide as the search radius is anywhere in the band and in those beside it.
    """
    farthest = F.least(F.greatest(F.abs(band - 1), F.abs(band + 2)) * degrees, F.lit(90.0))
    reach = math.sin(math.radians(degrees)) / F.greatest(F.cos(F.radians(farthest)), F.lit(1e-9))
    return F.when(reach < 1, F.floor(F.lit(math.pi * 2) / F.asin(F.least(reach, F.lit(1.0))))).otherwise(F.lit(1))


def _column_of(longitude: Column, columns: Column) -> Column:
    return F.pmod(F.floor((longitude + 180) / 360 * columns), columns)


def nearest_place(points: DataFrame, places: DataFrame, place: str, max_metres: float) -> DataFrame:
    """The nearest of ``places`` for each distinct ``latitude, longitude`` of ``points``.

    Returns ``latitude, longitude`` and ``place``, without the points that have no place within
    ``max_metres``. Ties go to the smallest ``place``. Cells are about as wide as the radius. A place is
    listed in its own cell and those around it, so a point only meets the places of one cell.
    """
    degrees = math.degrees(max_metres / EARTH_METRES) * 1.001
    band = F.floor(F.col("latitude") / degrees)
    at = (points.select("latitude", "longitude").distinct().withColumn("band", band)
          .withColumn("column", _column_of(F.col("longitude"), _columns_in(F.col("band"), degrees))))
    steps = F.array(*[F.lit(s) for s in (-1, 0, 1)])
    listed = (places.select(place, F.col("latitude").alias("place_lat"), F.col("longitude").alias("place_lon"),
                            F.explode(F.transform(steps, lambda s: band + s)).alias("band"))
              .withColumn("columns", _columns_in(F.col("band"), degrees))
              .withColumn("column", F.explode(F.array_distinct(F.transform(
                  steps, lambda s: F.pmod(_column_of(F.col("place_lon"), F.col("columns")) + s, F.col("columns"))))))
              .drop("columns"))
    met = (at.join(listed, ["band", "column"])
           .withColumn("metres", metres_between(F.col("latitude"), F.col("longitude"), F.col("place_lat"), F.col("place_lon")))
           .filter(F.col("metres") <= max_metres))
    least = F.min("metres").over(Window.partitionBy("latitude", "longitude"))
    return (met.withColumn("least", least).filter(F.col("metres") <= F.col("least") + TIE_METRES)
            .groupBy("latitude", "longitude").agg(F.min(place).alias(place)))
