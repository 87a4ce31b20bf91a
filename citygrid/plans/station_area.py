"""Bike stations beside what happens around them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.operators.nearest import nearest_place, usable
from citygrid.plans import bike, collisions, crime, requests
from citygrid.sources.tables import read_raw

MAX_METRES = 500.0


def stations(trips: DataFrame) -> DataFrame:
    """``station_id, latitude, longitude, trips_started, trips_ended`` of stations with known places."""
    placed = usable("start_station_latitude", "start_station_longitude")
    started = (trips.groupBy(F.col("start_station_id").alias("station_id"))
               .agg(F.avg(F.when(placed, F.col("start_station_latitude"))).alias("latitude"),
                    F.avg(F.when(placed, F.col("start_station_longitude"))).alias("longitude"), F.count("*").alias("trips_started"))
               .filter("latitude is not null and station_id is not null"))
    ended = trips.groupBy(F.col("end_station_id").alias("station_id")).agg(F.count("*").alias("trips_ended"))
    return started.join(ended, "station_id", "left").fillna(0, ["trips_ended"])


def station_area_panel(trips: DataFrame, events: dict[str, DataFrame], max_metres: float = MAX_METRES) -> DataFrame:
    """Per station its trips and, for each table of ``events``, the rows nearest to it.

    A row belongs to the nearest station within ``max_metres``. Rows of one place are counted before
    they are joined, so a place with very many rows is one row of the search.
    """
    places = stations(trips)
    spots = reduce(DataFrame.unionByName, [
        table.filter(usable("latitude", "longitude")).groupBy("latitude", "longitude").agg(F.count("*").alias("n"))
        .withColumn("kind", F.lit(kind)) for kind, table in events.items()])
    counts = (spots.join(nearest_place(spots, places, "station_id", max_metres), ["latitude", "longitude"])
              .groupBy("station_id").agg(*[F.sum(F.when(F.col("kind") == kind, F.col("n"))).alias(kind) for kind in events]))
    return places.join(counts, "station_id", "left").fillna(0, list(events))


def run(spark: SparkSession, location: str) -> DataFrame:
    """How does demand at a bike station compare with requests, crimes and collisions around it?"""
    tables = {"requests": requests.TABLE, "complaints": crime.TABLE, "collisions": collisions.TABLE}
    return station_area_panel(read_raw(spark, location, bike.TABLE),
                              {kind: read_raw(spark, location, table) for kind, table in tables.items()})
