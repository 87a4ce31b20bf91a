"""Service requests: clean records and daily variety and borough mix per zip and per city.

Features (names as in the established feature tables): seven distinct counts of agency, complaint type,
descriptor, location type, city, status and school city, and six counts of the borough field.
A missing category (NULL or blank) is the one label ``NotSpecified`` so that "missing" counts as a
value; a missing zip (NULL, blank, ``nan``, ``N/A``) forms one unknown-zip row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citygrid.functions.dates import day_from_us_date
from citygrid.functions.text import fill_label, null_if_missing
from citygrid.operators.aggregate import category_counts, distinct_counts, sort_chronological
from citygrid.sources.tables import read_raw

TABLE = "service_requests"

# Zip texts that mean "no zip" besides NULL and blank.
ZIP_MISSING = ("nan", "N/A")

# Distinct-count feature -> clean column.
DISTINCT_FEATURES = {
    "cont_AgencyName": "agency",
    "cont_ComplaintType": "complaint_type",
    "cont_Descriptor": "descriptor",
    "cont_LocationType": "location_type",
    "cont_City": "city",
    "cont_Status": "status",
    "cont_SchoolCity": "school_city",
}

# Borough-count feature -> exact borough text.
BOROUGH_FEATURES = {
    "cont_unspecified": "Unspecified",
    "cont_MANHATTAN": "MANHATTAN",
    "cont_BROOKLYN": "BROOKLYN",
    "cont_BRONX": "BRONX",
    "cont_QUEENS": "QUEENS",
    "cont_STATENISLAND": "STATEN ISLAND",
}

FEATURES = list(DISTINCT_FEATURES) + list(BOROUGH_FEATURES)

# Size of the sketches behind approximate distinct counts: 2 ** 12 registers give about 1.6% error
# at any cardinality.
SKETCH_BITS = 12


def day_column() -> F.Column:
    """The request's day: the first ten characters of created_date as MM/dd/yyyy."""
    return day_from_us_date("created_date")


def zip_column() -> F.Column:
    """incident_zip as written; NULL when NULL, blank, 'nan' or 'N/A'."""
    return null_if_missing("incident_zip", ZIP_MISSING)


def clean(raw: DataFrame) -> DataFrame:
    """One typed row per raw row (repeats kept): day, normalised zip and filled categories."""
    return raw.select(
        "request_id",
        day_column().alias("day"),
        zip_column().alias("zip"),
        *[fill_label(c).alias(c) for c in DISTINCT_FEATURES.values()],
        "borough",
        "ingested_at")


def _features(cleaned: DataFrame, keys: list[str], sketch_bits: int | None = None) -> DataFrame:
    measures = (distinct_counts(DISTINCT_FEATURES, sketch_bits)
                + category_counts("borough", BOROUGH_FEATURES))
    return cleaned.groupBy(*keys).agg(*measures).select(*keys, *FEATURES)


def daily_zip(raw: DataFrame) -> DataFrame:
    """Features per (day, zip); unknown day and unknown zip are rows of their own."""
    return _features(clean(raw), ["day", "zip"])


def daily_zip_approx(raw: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """As :func:`daily_zip`, with HyperLogLog estimates for the seven distinct counts.

    Each group keeps a sketch of bounded size per column instead of shuffling its distinct values,
    so hot groups combine map-side. Borough counts stay exact. An estimate is never
    below 1, since every group has a value.
    """
    return _features(clean(raw), ["day", "zip"], sketch_bits=sketch_bits)


def daily_city(raw: DataFrame) -> DataFrame:
    """Features per day over all zips; distinct counts are recomputed from rows, never added."""
    return _features(clean(raw), ["day"])


# What a set of rows adds to the day x zip features. Distinct counts cannot be added, so each group
# keeps the distinct values of each counted column; borough counts stand without a value.
STATE = T.StructType([T.StructField("day", T.DateType()), T.StructField("zip", T.StringType()), T.StructField("feature", T.StringType()),
                      T.StructField("value", T.StringType()), T.StructField("n", T.LongType())])


def partial_features(cleaned: DataFrame) -> DataFrame:
    """``day, zip, feature, value, n``: each group's distinct values and borough counts."""
    boroughs = [F.when(F.col("borough") == value, F.lit(name)) for name, value in BOROUGH_FEATURES.items()]
    stacked = F.array(F.struct(F.coalesce(*boroughs).alias("feature"), F.lit(None).cast("string").alias("value")),
                      *[F.struct(F.lit(name).alias("feature"), F.col(c).alias("value")) for name, c in DISTINCT_FEATURES.items()])
    return (cleaned.select("day", "zip", F.inline(stacked)).filter("feature is not null")
            .groupBy("day", "zip", "feature", "value").agg(F.count("*").alias("n")))


def features_from_partials(partials: DataFrame) -> DataFrame:
    """The day x zip features of all rows behind the partials."""
    merged = partials.groupBy("day", "zip", "feature", "value").agg(F.sum("n").alias("n"))
    return merged.groupBy("day", "zip").agg(
        *[F.count_if(F.col("feature") == name).alias(name) for name in DISTINCT_FEATURES],
        *[F.coalesce(F.sum(F.when(F.col("feature") == name, F.col("n"))), F.lit(0)).alias(name) for name in BOROUGH_FEATURES])


def daily_zip_job(raw: DataFrame) -> DataFrame:
    """The feed job's table: :func:`daily_zip` ordered by day, then zip, unknown first."""
    return sort_chronological(daily_zip(raw), ["day", "zip"])


def run_clean(spark: SparkSession, location: str) -> DataFrame:
    return clean(read_raw(spark, location, TABLE))


def run_daily_zip(spark: SparkSession, location: str) -> DataFrame:
    return daily_zip_job(read_raw(spark, location, TABLE))


def run_daily_zip_approx(spark: SparkSession, location: str) -> DataFrame:
    return daily_zip_approx(read_raw(spark, location, TABLE))


def _wall_clock_seconds(c: str) -> F.Column:
    """Seconds of a ``MM/dd/yyyy hh:mm:ss AM`` text, without any time zone; NULL when unreadable."""
    shaped = F.col(c).rlike(r"\A\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d (?i:[AP]M)\z")
    hour, minute, second = (F.substring(c, start, 2).try_cast("int") for start in (12, 15, 18))
    afternoon = F.when(F.upper(F.substring(c, 21, 1)) == "P", 12).otherwise(0)
    return F.when(shaped, F.unix_date(day_from_us_date(c)).cast("long") * 86400
                  + (hour % 12 + afternoon) * 3600 + minute * 60 + second)


def resolution_hours(raw: DataFrame) -> DataFrame:
    """Mean and median hours from creation to closing per (day, zip), over the requests with both
    times readable; ``requests`` counts all rows of the group and ``closed`` those."""
    hours = (_wall_clock_seconds("closed_date") - _wall_clock_seconds("created_date")) / 3600
    return (raw.select(day_column().alias("day"), zip_column().alias("zip"), hours.alias("hours"))
            .groupBy("day", "zip")
            .agg(F.count(F.lit(1)).alias("requests"), F.count("hours").alias("closed"),
                 F.avg("hours").alias("mean_hours"), F.median("hours").alias("median_hours")))


def run_resolution_hours(spark: SparkSession, location: str) -> DataFrame:
    """How long do requests stay open, by place and day?"""
    return resolution_hours(read_raw(spark, location, TABLE))


def run_daily_city(spark: SparkSession, location: str) -> DataFrame:
    return sort_chronological(daily_city(read_raw(spark, location, TABLE)), ["day"])


# DuckDB statement stating what daily_zip returns, over a view named service_requests.
DAILY_ZIP_SQL = """
WITH c AS (
  SELECT
    try_strptime(substr(created_date, 1, 10), '%m/%d/%Y')::DATE AS day,
    CASE WHEN incident_zip IS NULL OR trim(incident_zip, ' \t\n\r\v\f') = ''
              OR incident_zip IN ('nan', 'N/A') THEN NULL ELSE incident_zip END AS zip,
    CASE WHEN agency IS NULL OR trim(agency, ' \t\n\r\v\f') = '' THEN 'NotSpecified' ELSE agency END AS agency,
    CASE WHEN complaint_type IS NULL OR trim(complaint_type, ' \t\n\r\v\f') = '' THEN 'NotSpecified' ELSE complaint_type END AS complaint_type,
    CASE WHEN descriptor IS NULL OR trim(descriptor, ' \t\n\r\v\f') = '' THEN 'NotSpecified' ELSE descriptor END AS descriptor,
    CASE WHEN location_type IS NULL OR trim(location_type, ' \t\n\r\v\f') = '' THEN 'NotSpecified' ELSE location_type END AS location_type,
    CASE WHEN city IS NULL OR trim(city, ' \t\n\r\v\f') = '' THEN 'NotSpecified' ELSE city END AS city,
    CASE WHEN status IS NULL OR trim(status, ' \t\n\r\v\f') = '' THEN 'NotSpecified' ELSE status END AS status,
    CASE WHEN school_city IS NULL OR trim(school_city, ' \t\n\r\v\f') = '' THEN 'NotSpecified' ELSE school_city END AS school_city,
    borough
  FROM service_requests
)
SELECT day, zip,
  count(DISTINCT agency) AS cont_AgencyName,
  count(DISTINCT complaint_type) AS cont_ComplaintType,
  count(DISTINCT descriptor) AS cont_Descriptor,
  count(DISTINCT location_type) AS cont_LocationType,
  count(DISTINCT city) AS cont_City,
  count(DISTINCT status) AS cont_Status,
  count(DISTINCT school_city) AS cont_SchoolCity,
  count(*) FILTER (WHERE borough = 'Unspecified') AS cont_unspecified,
  count(*) FILTER (WHERE borough = 'MANHATTAN') AS cont_MANHATTAN,
  count(*) FILTER (WHERE borough = 'BROOKLYN') AS cont_BROOKLYN,
  count(*) FILTER (WHERE borough = 'BRONX') AS cont_BRONX,
  count(*) FILTER (WHERE borough = 'QUEENS') AS cont_QUEENS,
  count(*) FILTER (WHERE borough = 'STATEN ISLAND') AS cont_STATENISLAND
FROM c
GROUP BY day, zip
"""

# DuckDB statement stating what daily_city returns: the same features grouped by day alone.
DAILY_CITY_SQL = DAILY_ZIP_SQL.replace("SELECT day, zip,", "SELECT day,").replace(
    "GROUP BY day, zip", "GROUP BY day")

# DuckDB statement stating what clean returns: one row per raw row.
CLEAN_SQL = """
SELECT request_id,
  try_strptime(substr(created_date, 1, 10), '%m/%d/%Y')::DATE AS day,
  CASE WHEN (incident_zip IS NULL OR trim(incident_zip, ' \t\n\r\v\f') = '') OR incident_zip IN ('nan', 'N/A') THEN NULL ELSE incident_zip END AS zip,
  CASE WHEN (agency IS NULL OR trim(agency, ' \t\n\r\v\f') = '') THEN 'NotSpecified' ELSE agency END AS agency,
  CASE WHEN (complaint_type IS NULL OR trim(complaint_type, ' \t\n\r\v\f') = '') THEN 'NotSpecified' ELSE complaint_type END AS complaint_type,
  CASE WHEN (descriptor IS NULL OR trim(descriptor, ' \t\n\r\v\f') = '') THEN 'NotSpecified' ELSE descriptor END AS descriptor,
  CASE WHEN (location_type IS NULL OR trim(location_type, ' \t\n\r\v\f') = '') THEN 'NotSpecified' ELSE location_type END AS location_type,
  CASE WHEN (city IS NULL OR trim(city, ' \t\n\r\v\f') = '') THEN 'NotSpecified' ELSE city END AS city,
  CASE WHEN (status IS NULL OR trim(status, ' \t\n\r\v\f') = '') THEN 'NotSpecified' ELSE status END AS status,
  CASE WHEN (school_city IS NULL OR trim(school_city, ' \t\n\r\v\f') = '') THEN 'NotSpecified' ELSE school_city END AS school_city,
  borough, ingested_at
FROM service_requests
"""
