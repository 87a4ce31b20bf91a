"""Bikes moved between trips, and how central each station is in the network of trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygrid.functions.dates import wallclock_from_mixed
from citygrid.functions.text import null_if_missing
from citygrid.plans.bike import TABLE
from citygrid.session import materialize
from citygrid.sources.tables import read_raw

MISSING_STATION = ("nan", "\\N")
DAMPING = 0.85
TOLERANCE = 1e-7
# Steps between two checks, each of which stores the centralities.
STEPS = 8


def station(column: str) -> Column:
    return null_if_missing(column, MISSING_STATION)


def relocations(raw: DataFrame) -> DataFrame:
    """Each time a bike's next trip starts at another station than its last one ended.

    Returns ``bike_id, from_station, parked_at, to_station, taken_at, minutes``. Repeated rows are one
    trip. A bike's trips are dealt out and compared day by day, so a bike with very many trips spreads
    over many tasks. The first trip of a day is compared with the last one of the bike's previous day
    with trips, for which only one row a day is brought together.
    """
    order = ["start", "stop", "start_station", "end_station"]
    trips = (raw.select("bike_id", wallclock_from_mixed("start_time").alias("start"), wallclock_from_mixed("stop_time").alias("stop"),
                        station("start_station_id").alias("start_station"), station("end_station_id").alias("end_station"))
             .filter("bike_id is not null and start is not null and stop is not null")
             .withColumn("day", F.to_date("start")).repartition("bike_id", "day")
             .select("bike_id", "day", F.struct(*order).alias("trip")))

    def moves(pairs: DataFrame) -> DataFrame:
        return pairs.select("bike_id", F.col("was.end_station").alias("from_station"), F.col("was.stop").alias("parked_at"),
                            F.col("trip.start_station").alias("to_station"), F.col("trip.start").alias("taken_at"))

    within = Window.partitionBy("bike_id", "day").orderBy("trip")
    same_day = moves(trips.withColumn("was", F.lag("trip").over(within)).filter("not was <=> trip"))
    ends = moves(trips.groupBy("bike_id", "day").agg(F.min("trip").alias("trip"), F.max("trip").alias("was")))
    by_day = Window.partitionBy("bike_id").orderBy("taken_at")
    next_day = ends.withColumns({c: F.lag(c).over(by_day) for c in ("from_station", "parked_at")})
    seconds = F.timestamp_diff("SECOND", F.col("parked_at"), F.col("taken_at"))
    return (same_day.union(next_day).filter("from_station <> to_station")
            .withColumn("minutes", seconds / 60))


def station_rank(raw: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``station_id, trips_started, trips_ended, centrality``: where trips from central stations lead.

    A station passes ``damping`` of its centrality on along its trips, and all stations share the rest
    equally; one where no trip starts passes it on to all, by way of a pool without a name. Trips are
    first counted per pair of stations. The centralities are then updated until no further step
    can move one by more than ``TOLERANCE`` of the smallest share that a station can have.
    """
    ends = raw.select(station("start_station_id").alias("a"), station("end_station_id").alias("b")).filter("a is not null and b is not null")
    links = materialize(ends.groupBy("a", "b").agg(F.count("*").alias("trips")))
    started = links.groupBy(F.col("a").alias("station_id")).agg(F.sum("trips").alias("trips_started"))
    ended = links.groupBy(F.col("b").alias("station_id")).agg(F.sum("trips").alias("trips_ended"))
    stations = materialize(started.join(ended, "station_id", "full").fillna(0))
    count = max(stations.count(), 1)
    pool, name = F.lit(""), F.col("station_id")
    along = links.join(started.withColumnRenamed("station_id", "a"), "a").select("a", "b", (F.col("trips") / F.col("trips_started")).alias("share"))
    idle = stations.filter("trips_started = 0").select(name.alias("a"), pool.alias("b"), F.lit(1 / damping).alias("share"))
    shares = materialize(along.union(idle).union(stations.select(pool, name, F.lit(1 / count))))
    equal = stations.select(name, F.lit((1 - damping) / count).alias("part"))
    ranked = equal.select(name, (F.col("part") / (1 - damping)).alias("centrality"))
    error, shrinks = 1.0, damping**STEPS
    while error > TOLERANCE * (1 - damping) / count:
        before = ranked.withColumnRenamed("centrality", "was")
        for _ in range(STEPS):
            parts = (shares.join(ranked.withColumnRenamed("station_id", "a"), "a")
                     .select(F.col("b").alias("station_id"), (damping * F.col("share") * F.col("centrality")).alias("part")))
            ranked = parts.union(equal).groupBy("station_id").agg(F.sum("part").alias("centrality"))
        ranked = materialize(ranked)
        moved = ranked.join(before, "station_id").agg(F.sum(F.abs(F.col("centrality") - F.col("was")))).first()[0] or 0.0
        error = moved * shrinks / (1 - shrinks)
    return stations.join(ranked, "station_id")


def run_relocations(spark: SparkSession, location: str) -> DataFrame:
    """Where and when were bikes moved without a trip?"""
    return relocations(read_raw(spark, location, TABLE))


def run_station_rank(spark: SparkSession, location: str) -> DataFrame:
    """Which bike stations are the hubs of the network?"""
    return station_rank(read_raw(spark, location, TABLE))
