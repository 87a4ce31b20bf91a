"""Taxi trips from raw export lines of two column layouts.

Monthly exports are concatenated; each file starts with a header that may repeat mid-file, and
lines may be blank, cut off or carry bad timestamps. Lines are kept as text and split with a
quote-aware CSV expression, because the layout changed between releases: files with exactly 17
fields have fare at field 10 and tip at 13, wider ones fare at 12 and tip at 15. The layout is
chosen per line from its own field count, so mixed folders need no pre-sorting.

Header detection is one skew-safe hash aggregate (the first line number of every file, combined
map-side), a semi join picking those lines, and an anti join on (file, line text). The header side has one row per file; it is broadcast after its
size is measured, and otherwise joined by hashing file and text, so even a file holding a large
share of all lines spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.csvline import csv_fields, field_at, project_fields
from citygrid.functions.dates import is_iso_seconds, minutes_between
from citygrid.functions.text import to_number
from citygrid.operators.aggregate import sort_chronological
from citygrid.session import materialize
from citygrid.sources.tables import read_raw

TABLE = "taxi_lines"

# Most files whose header lines are shipped whole to every task (one short line per file).
HEADER_BROADCAST_ROWS = 200_000
# Most distinct first line numbers pushed into the header scan as a filter.
MAX_START_NUMBERS = 1_000

# A line needs this many fields to hold every position read.
MIN_FIELDS = 16
# Field count of the newer layout, whose fare and tip sit at 10 and 13 instead of 12 and 15.
NEW_LAYOUT_FIELDS = 17

# Fields at the same position in both layouts: position -> working name.
COMMON_FIELDS = {0: "vendor", 1: "_pickup", 2: "_dropoff", 3: "_passengers", 4: "_distance"}

# Output name -> (sum/mean source column); mean_dic is the mean distance, under its established name.
MEASURES = [("sum_trip_time", "sum", "trip_time"), ("mean_trip_time", "avg", "trip_time"),
            ("sum_pass", "sum", "passengers"), ("mean_pass", "avg", "passengers"),
            ("sum_dis", "sum", "distance"), ("mean_dic", "avg", "distance"),
            ("sum_fare", "sum", "fare"), ("mean_fare", "avg", "fare"),
            ("sum_tip", "sum", "tip"), ("mean_tip", "avg", "tip")]
FEATURES = [m[0] for m in MEASURES]


def _headers(lines: DataFrame) -> tuple[DataFrame, bool]:
    """(header table, whether it is small enough to broadcast).

    The first line number of every file comes from a hash aggregate over two narrow columns. Those
    numbers take few distinct values (usually just 1), so they are also pushed into the scan that
    picks the header lines: Parquet skips every row group holding no file's first line, and the
    semi join on (file, line number) keeps exactly the first lines.
    """
    firsts = materialize(lines.groupBy("source_file").agg(F.min("line_no").alias("line_no")))
    starts = [row[0] for row in firsts.select("line_no").distinct().limit(MAX_START_NUMBERS + 1).collect()]
    small = firsts.count() <= HEADER_BROADCAST_ROWS
    candidates = lines.filter(F.col("line_no").isin(starts)) if len(starts) <= MAX_START_NUMBERS else lines
    side = F.broadcast(firsts) if small else firsts
    picked = candidates.join(side, ["source_file", "line_no"], "left_semi")
    return picked.select("source_file", F.col("line").alias("header")).dropDuplicates(), small


def headers(lines: DataFrame) -> DataFrame:
    """``(source_file, header)``: the line with the smallest line number of each file.

    The smallest line number per file is a fixed-width hash aggregate (no sort of the lines); the
    header texts are then picked out by a semi join against that one-row-per-file table. The result
    is stored, for callers that pass it to several plans over the same lines.
    """
    hdr, small = _headers(lines)
    # toDF gives the columns an identity of their own, so that a join with the lines can tell them apart.
    hdr = materialize(hdr.toDF("source_file", "header"))
    return F.broadcast(hdr) if small else hdr


def data_lines(lines: DataFrame, file_headers: DataFrame | None = None) -> DataFrame:
    """Lines that are neither blank nor equal to their file's header, unchanged.

    The header table has one row per file. Files are counted once: when they are few enough the
    headers are broadcast and the lines never shuffle; otherwise the anti join hashes on
    (file, line text), which spreads even a file holding a large share of all lines. Headers
    passed in (those of :func:`headers`, or a stream's header state) are joined as they are;
    adaptive execution broadcasts small ones after measuring them.
    """
    if file_headers is None:
        hdr, small = _headers(lines)
        hdr = F.broadcast(hdr) if small else hdr
    else:
        hdr = file_headers
    nonblank = lines.filter(F.col("line") != F.lit(""))
    cond = (nonblank["source_file"] == hdr["source_file"]) & (nonblank["line"] == hdr["header"])
    return nonblank.join(hdr, cond, "left_anti").select(*lines.columns)


def line_fields(lines: DataFrame) -> DataFrame:
    """Every non-empty line split into its CSV fields, headers included."""
    split = lines.filter(F.col("line") != F.lit("")).select(
        "source_file", "line_no", csv_fields("line").alias("fields"))
    return split.select("source_file", "line_no", F.size("fields").cast("int").alias("n_fields"),
                        "fields")


def _parse(data: DataFrame) -> DataFrame:
    fields = csv_fields("line")
    with_fields = data.select("source_file", "line_no", "line", fields.alias("f"))
    n = F.size("f")
    f = F.col("f")
    pickup_text, dropoff_text = field_at(f, 1), field_at(f, 2)
    times_ok = is_iso_seconds(pickup_text) & is_iso_seconds(dropoff_text)
    reason = (F.when(n < MIN_FIELDS, F.lit("short"))
              .when(~times_ok, F.lit("bad_time")))
    new_layout = n == F.lit(NEW_LAYOUT_FIELDS)
    return with_fields.select(
        "source_file", "line_no", "line", reason.alias("reason"),
        *project_fields(f, COMMON_FIELDS),
        F.when(new_layout, field_at(f, 10)).otherwise(field_at(f, 12)).alias("_fare"),
        F.when(new_layout, field_at(f, 13)).otherwise(field_at(f, 15)).alias("_tip"))


def _typed_trips(parsed: DataFrame) -> DataFrame:
    valid = parsed.filter(F.col("reason").isNull())
    pickup = F.col("_pickup").try_cast("timestamp_ntz")
    dropoff = F.col("_dropoff").try_cast("timestamp_ntz")
    return valid.select(
        "source_file", "line_no", "vendor",
        pickup.alias("pickup"), dropoff.alias("dropoff"),
        F.to_date(pickup).alias("day"), F.hour(pickup).alias("hour"),
        minutes_between(pickup, dropoff).alias("trip_time"),
        to_number("_passengers").alias("passengers"),
        to_number("_distance").alias("distance"),
        to_number("_fare").alias("fare"),
        to_number("_tip").alias("tip"))


def trips_from_data(data: DataFrame) -> DataFrame:
    """Clean typed trips from data lines (headers and blank lines already removed)."""
    return _typed_trips(_parse(data))


def trips(lines: DataFrame, file_headers: DataFrame | None = None) -> DataFrame:
    """Clean typed trips, one per valid data line."""
    return trips_from_data(data_lines(lines, file_headers))


def count_lines(lines: DataFrame) -> DataFrame:
    """One row ``data_lines, invalid``: lines left without headers and blanks, and those that fail."""
    return _parse(data_lines(lines)).agg(F.count("*").alias("data_lines"), F.count("reason").alias("invalid"))


def invalid_lines(lines: DataFrame, file_headers: DataFrame | None = None) -> DataFrame:
    """Quarantine: data lines that cannot become trips, with reason ``short`` or ``bad_time``."""
    parsed = _parse(data_lines(lines, file_headers))
    return parsed.filter(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")


def _measures() -> list[Column]:
    fns = {"sum": F.sum, "avg": F.avg}
    return [fns[fn](c).alias(name) for name, fn, c in MEASURES]


def hourly(lines: DataFrame, file_headers: DataFrame | None = None) -> DataFrame:
    """Totals and means per pickup (day, hour) over valid lines."""
    return trips(lines, file_headers).groupBy("day", "hour").agg(*_measures())


def daily(lines: DataFrame) -> DataFrame:
    """Totals and means per pickup day, over trips (not a mean of hourly means)."""
    return trips(lines).groupBy("day").agg(*_measures())


def run_line_fields(spark: SparkSession, location: str) -> DataFrame:
    return line_fields(read_raw(spark, location, TABLE))


def run_data_lines(spark: SparkSession, location: str) -> DataFrame:
    return data_lines(read_raw(spark, location, TABLE))


def run_trips(spark: SparkSession, location: str) -> DataFrame:
    return trips(read_raw(spark, location, TABLE))


def run_invalid_lines(spark: SparkSession, location: str) -> DataFrame:
    return invalid_lines(read_raw(spark, location, TABLE))


def run_hourly(spark: SparkSession, location: str) -> DataFrame:
    return sort_chronological(hourly(read_raw(spark, location, TABLE)), ["day", "hour"])


def run_daily(spark: SparkSession, location: str) -> DataFrame:
    return sort_chronological(daily(read_raw(spark, location, TABLE)), ["day"])
