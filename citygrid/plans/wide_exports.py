"""Feed jobs straight from their wide raw exports, whose fields are known by position only.

The lines of an export become rows of the feed's landing table, and the feed's own job does the
rest. Lines that lack a field which the job reads are set aside.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.csvline import csv_fields, field_at
from citygrid.functions.text import is_blank
from citygrid.plans import bike, collisions, crime, property, requests, weather
from citygrid.plans.taxi import data_lines
from citygrid.session import fresh_subdir, materialize
from citygrid.sources.schemas import RAW_TABLES
from citygrid.sources.sinks import write_features
from citygrid.sources.tables import read_raw

TABLE = "export_lines"
KEYS = {"day": "date", "hour": "int", "year_label": "string", "zip": "string"}


@dataclass(frozen=True)
class Export:
    """How one feed is exported: its table's first ``leading`` columns in order, then ``moved``."""

    table: str
    leading: int
    job: Callable[[DataFrame], DataFrame]
    fields: int
    date: str | None = None
    day: Callable[[], Column] | None = None
    moved: tuple[tuple[str, int], ...] = ()

    def positions(self) -> dict[str, int]:
        names = RAW_TABLES[self.table].names[:self.leading]
        return {name: place for place, name in enumerate(names)} | dict(self.moved)


# ``fields`` is how many fields a line needs for the job to find all that it reads.
EXPORTS = {
    "requests": Export("service_requests", 10, requests.daily_zip, 36, "created_date", requests.day_column,
                       (("city", 16), ("status", 19), ("borough", 24), ("school_city", 35))),
    "bike": Export("bike_trips", 15, bike.daily, 15, "start_time", bike.day_column),
    "collisions": Export("collisions", 18, collisions.daily_zip, 18, "crash_date", collisions.day_column),
    "crime": Export("crime_complaints", 9, crime.daily, 17, "cmplnt_fr_dt", crime.day_column,
                    (("crm_atpt_cptd_cd", 10), ("law_cat_cd", 11), ("juris_desc", 12), ("boro_nm", 13),
                     ("prem_typ_desc", 16))),
    "property": Export("property_assessments", 23, property.yearly_zip, 30, moved=(("year", 29),)),
    "weather": Export("weather_readings", 6, weather.hourly, 6, "obs_date", weather.day_column),
}


def split_lines(lines: DataFrame, file_headers: DataFrame | None = None) -> DataFrame:
    """Data lines of the known feeds with their ``fields``; headers and empty lines are dropped."""
    return (data_lines(lines, file_headers).filter(F.col("feed").isin(list(EXPORTS)))
            .withColumn("fields", csv_fields("line")))


def _is_short() -> Column:
    needed = F.create_map(*[F.lit(x) for feed, export in EXPORTS.items() for x in (feed, export.fields)])
    return F.size("fields") < needed[F.col("feed")]


def landing_rows(split: DataFrame, feed: str) -> DataFrame:
    """The feed's complete lines as rows of its landing table; columns not exported are NULL."""
    export = EXPORTS[feed]
    places = export.positions()
    return (split.filter((F.col("feed") == feed) & ~_is_short())
            .select("source_file", "line_no", "line",
                    *[(field_at(F.col("fields"), places[f.name]).try_cast(f.dataType) if f.name in places
                       else F.lit(None).cast(f.dataType)).alias(f.name) for f in RAW_TABLES[export.table].fields]))


def short_lines(split: DataFrame) -> DataFrame:
    return split.filter(_is_short()).select("source_file", "line_no", "feed", "line")


def invalid_lines(lines: DataFrame, feeds: Iterable[str] = tuple(EXPORTS), file_headers: DataFrame | None = None) -> DataFrame:
    """Faulty lines of the feeds with their ``reason``: ``short``, or ``bad_date`` when a date is not
    blank but gives no day."""
    split = split_lines(lines, file_headers)
    found = [short_lines(split).withColumn("reason", F.lit("short"))]
    for feed, export in ((name, EXPORTS[name]) for name in feeds):
        if export.date:
            unreadable = ~is_blank(export.date) & export.day().isNull()
            found.append(landing_rows(split, feed).filter(unreadable)
                         .select("source_file", "line_no", F.lit(feed).alias("feed"), "line",
                                 F.lit("bad_date").alias("reason")))
    return reduce(DataFrame.unionByName, found)


def long_features(features: DataFrame, feed: str) -> DataFrame:
    """One row per feature of a feature table, under the keys of all feeds."""
    keys = [(F.col(k) if k in features.columns else F.lit(None)).cast(t).alias(k) for k, t in KEYS.items()]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                                for c in features.columns if c not in KEYS])).alias("pair")
    return features.select(F.lit(feed).alias("feed"), *keys, pairs).select("feed", *KEYS, "pair.feature", "pair.value")


def export_features(lines: DataFrame, folder: str) -> DataFrame:
    """Run the six jobs; return their features as one long table.

    Writes each feed's feature table to ``folder/<feed>`` as CSV with a header row, and the lines
    that were too short to ``folder/short_lines``.
    """
    split = split_lines(lines)
    short_lines(split).write.parquet(f"{folder}/short_lines")
    tables = {feed: materialize(export.job(landing_rows(split, feed).drop("source_file", "line_no", "line")))
              for feed, export in EXPORTS.items()}
    for feed, features in tables.items():
        write_features(features, f"{folder}/{feed}")
    return reduce(DataFrame.unionByName, [long_features(features, feed) for feed, features in tables.items()])


def run_export_features(spark: SparkSession, location: str) -> DataFrame:
    return export_features(read_raw(spark, location, TABLE), fresh_subdir(spark, "export-features"))


def run_invalid_lines(spark: SparkSession, location: str) -> DataFrame:
    return invalid_lines(read_raw(spark, location, TABLE))
