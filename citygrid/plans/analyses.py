"""Cross-feed comparisons: each function returns the table behind one comparison chart or
correlation between two or more feeds.

Inputs are feature tables (outputs of the feed jobs), so each comparison reuses the feed jobs'
rules, and a caller who already stored the feature tables can pass them in directly. The ``run_*``
functions build everything from raw landing tables at ``location``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.text import rescale
from citygrid.operators.aggregate import binned_totals, calendar_rollup, sort_chronological
from citygrid.operators.align import join_on
from citygrid.operators.stats import (correlation_matrix, cross_pairs, all_pairs, minmax_normalize,
                                      pairwise_correlation)
from citygrid.plans import bike, census, collisions, crime, property, requests, taxi, weather
from citygrid.session import materialize
from citygrid.sources.tables import read_raw

BOROUGHS = crime.BOROUGHS
# Default band edges of daily mean temperature.
DEFAULT_TEMPERATURE_EDGES = (40.0, 55.0, 70.0)
# Default divisor of census earnings in the lot size comparison.
DEFAULT_INCOME_DIVISOR = 1000.0


# Weather and crime ---------------------------------------------------------------------------

def weather_crime_daily(weather_daily: DataFrame, crime_daily: DataFrame) -> DataFrame:
    """Per day in both feeds: borough counts, mean temperature and min-max scaled visibility."""
    joined = join_on(crime_daily.select("day", *BOROUGHS),
                     weather_daily.select("day", "mean_Temp", "mean_Visb"), ["day"])
    # Read twice (for its bounds and for the rows): computed once, one row per day.
    return minmax_normalize(materialize(joined), ["mean_Visb"], suffix="_norm")


def weather_crime_calendar(weather_daily: DataFrame, crime_daily: DataFrame, unit: str) -> DataFrame:
    """Borough sums and the mean of daily mean temperatures per calendar year or month."""
    days = join_on(crime_daily.select("day", *BOROUGHS),
                   weather_daily.select("day", "mean_Temp"), ["day"])
    return calendar_rollup(days, unit, sums=BOROUGHS, means=["mean_Temp"])


def crime_by_temperature(weather_daily: DataFrame, crime_daily: DataFrame,
                         edges: Sequence[float] = DEFAULT_TEMPERATURE_EDGES) -> DataFrame:
    """Borough totals per band of daily mean temperature (half-open bands, open ends)."""
    days = join_on(crime_daily.select("day", *BOROUGHS),
                   weather_daily.select("day", "mean_Temp"), ["day"])
    return binned_totals(days, "mean_Temp", edges, BOROUGHS).select(
        "band_lo", "band_hi", "days", *BOROUGHS)


def weather_crime_correlation(daily: DataFrame) -> DataFrame:
    """r of each daily weather mean with each borough's daily count (10 pairs)."""
    return pairwise_correlation(daily, cross_pairs(["mean_Temp", "mean_Visb"], BOROUGHS))


# Bikes, weather and collisions ---------------------------------------------------------------

def bike_weather_daily(bike_daily: DataFrame, weather_daily: DataFrame) -> DataFrame:
    return join_on(bike_daily.select("day", "Customer", "gender_unknown"),
                   weather_daily.select("day", "mean_Temp"), ["day"])


def bike_weather_hourly(bike_daily: DataFrame, weather_hourly: DataFrame) -> DataFrame:
    """Each weather hour of a day with bike data, the day's rider counts repeated per hour."""
    joined = join_on(weather_hourly.select("day", "hour", "mean_Temp"),
                     bike_daily.select("day", "Customer", "gender_unknown"), ["day"])
    return joined.select("day", "hour", "Customer", "gender_unknown", "mean_Temp")


def bike_weather_correlation(daily: DataFrame) -> DataFrame:
    return pairwise_correlation(daily, cross_pairs(["Customer", "gender_unknown"], ["mean_Temp"]))


def bike_collisions_daily(bike_daily: DataFrame, collisions_city: DataFrame) -> DataFrame:
    return join_on(collisions_city.select("day", "TOTAL_CYC_I"),
                   bike_daily.select("day", "Customer", "Subscriber"), ["day"])


def bike_collisions_zip(bike_daily: DataFrame, collisions_zip: DataFrame) -> DataFrame:
    """Cyclist injuries per day and zip; the day's city-wide bike counts repeat for each zip."""
    return join_on(collisions_zip.select("day", "zip", "TOTAL_CYC_I"),
                   bike_daily.select("day", "Customer", "Subscriber"), ["day"])


def weather_collisions_daily(weather_daily: DataFrame, collisions_city: DataFrame) -> DataFrame:
    return join_on(weather_daily.select("day", "mean_Temp"),
                   collisions_city.select("day", "TOTAL_CYC_I"), ["day"])


def weather_collisions_correlation(daily: DataFrame) -> DataFrame:
    return pairwise_correlation(daily, [("mean_Temp", "TOTAL_CYC_I")])


def weather_bike_injuries(weather_daily: DataFrame, bike_daily: DataFrame, crime_daily: DataFrame,
                          collisions_city: DataFrame) -> DataFrame:
    """Two panels on one date axis; a day in either panel appears, the other's columns NULL.

    Panel A: temperature and casual riders in hundreds on days with weather and bike data.
    Panel B: cyclist injuries on days with crime and collision data.
    """
    panel_a = join_on(weather_daily.select("day", "mean_Temp"),
                      bike_daily.select("day", rescale("Customer", 100).alias("NewCustomer")),
                      ["day"])
    panel_b = join_on(crime_daily.select("day"), collisions_city.select("day", "TOTAL_CYC_I"),
                      ["day"])
    return join_on(panel_a, panel_b, ["day"], how="full").select(
        "day", "mean_Temp", "NewCustomer", "TOTAL_CYC_I")


# Taxi and weather ----------------------------------------------------------------------------

def taxi_weather_hourly(taxi_hourly: DataFrame, weather_hourly: DataFrame) -> DataFrame:
    return join_on(taxi_hourly, weather_hourly, ["day", "hour"])


def taxi_weather_correlation(hourly: DataFrame) -> DataFrame:
    return pairwise_correlation(hourly, cross_pairs(taxi.FEATURES, weather.FEATURES))


# Places: property, census, requests and collisions by zip ------------------------------------

PROPERTY_CENSUS_COLUMNS = property.FEATURES + census.MEASURES


def property_census(yearly_zip: DataFrame, census_zip: DataFrame) -> DataFrame:
    """Year x zip property rows with their zip's census measures (unknown zips drop out)."""
    return join_on(yearly_zip, census_zip, ["zip"])


def property_income_corr(yearly_zip: DataFrame, census_zip: DataFrame) -> DataFrame:
    """Long correlation matrix (169 ordered pairs) of property and census columns."""
    return correlation_matrix(property_census(yearly_zip, census_zip), PROPERTY_CENSUS_COLUMNS)


def income_lot_size_by_zip(yearly_zip: DataFrame, census_zip: DataFrame,
                           divisor: float = DEFAULT_INCOME_DIVISOR) -> DataFrame:
    """Per zip in both: mean of yearly mean lot numbers and census mean earnings / divisor."""
    joined = property_census(yearly_zip, census_zip)
    return joined.groupBy("zip").agg(
        F.avg("mean_lotsize").alias("mean_lotsize"),
        rescale(F.max("mean_earnings"), divisor).alias("income_scaled"))


ZIP_PANEL_COLUMNS = ["requests", "TOTAL_PER_I", "TOTAL_PED_I", "TOTAL_CYC_I", "TOTAL_MOT_I",
                     "median_household_income", "mean_earnings"]


INJURIES = ["TOTAL_PER_I", "TOTAL_PED_I", "TOTAL_CYC_I", "TOTAL_MOT_I"]


def zip_year_activity(requests_clean: DataFrame, collisions_zip: DataFrame) -> DataFrame:
    """Per calendar year and known zip: request rows and collision injuries."""
    known = (F.col("day").isNotNull() & F.col("zip").isNotNull())
    req = (requests_clean.filter(known).groupBy(F.year("day").alias("year"), "zip")
           .agg(F.count(F.lit(1)).alias("requests")))
    col = (collisions_zip.filter(known).groupBy(F.year("day").alias("year"), "zip")
           .agg(*[F.sum(c).alias(c) for c in INJURIES]))
    return join_on(req, col, ["year", "zip"], how="full")


def zip_year_panel(requests_clean: DataFrame, collisions_zip: DataFrame,
                   census_zip: DataFrame) -> DataFrame:
    """Per calendar year and known zip: request rows, collision injuries and census income."""
    both = zip_year_activity(requests_clean, collisions_zip)
    income = census_zip.select("zip", "median_household_income", "mean_earnings")
    return join_on(both, income, ["zip"], how="left").select(
        F.col("year").cast("int").alias("year"), "zip", "requests", *INJURIES,
        "median_household_income", "mean_earnings")


def zip_panel_correlation(panel: DataFrame) -> DataFrame:
    """r of every unordered pair of the panel's seven columns (21 pairs, a < b by bytes)."""
    return pairwise_correlation(panel, all_pairs(ZIP_PANEL_COLUMNS))


# Entry points from raw landing tables --------------------------------------------------------

def _weather_daily(spark, location):
    return weather.daily(read_raw(spark, location, weather.TABLE))


def _crime_daily(spark, location):
    return crime.daily(read_raw(spark, location, crime.TABLE))


def _bike_daily(spark, location):
    return bike.daily(read_raw(spark, location, bike.TABLE))


def _collisions_city(spark, location):
    return collisions.daily_city(read_raw(spark, location, collisions.TABLE))


def _collisions_zip(spark, location):
    return collisions.daily_zip(read_raw(spark, location, collisions.TABLE))


def _census(spark, location):
    return census.by_zip(read_raw(spark, location, census.TABLE))


def _property_yearly(spark, location):
    return property.yearly_zip(read_raw(spark, location, property.TABLE))


def run_weather_crime_daily(spark: SparkSession, location: str) -> DataFrame:
    return sort_chronological(
        weather_crime_daily(_weather_daily(spark, location), _crime_daily(spark, location)), ["day"])


def run_weather_crime_yearly(spark: SparkSession, location: str) -> DataFrame:
    return weather_crime_calendar(_weather_daily(spark, location), _crime_daily(spark, location), "year")


def run_crime_weather_monthly(spark: SparkSession, location: str) -> DataFrame:
    return weather_crime_calendar(_weather_daily(spark, location), _crime_daily(spark, location), "month")


def run_crime_by_temperature(spark: SparkSession, location: str) -> DataFrame:
    return crime_by_temperature(_weather_daily(spark, location), _crime_daily(spark, location))


def run_weather_crime_correlation(spark: SparkSession, location: str) -> DataFrame:
    return weather_crime_correlation(
        weather_crime_daily(_weather_daily(spark, location), _crime_daily(spark, location)))


def run_bike_weather_daily(spark: SparkSession, location: str) -> DataFrame:
    return bike_weather_daily(_bike_daily(spark, location), _weather_daily(spark, location))


def run_bike_weather_hourly(spark: SparkSession, location: str) -> DataFrame:
    return bike_weather_hourly(_bike_daily(spark, location),
                               weather.hourly(read_raw(spark, location, weather.TABLE)))


def run_bike_weather_correlation(spark: SparkSession, location: str) -> DataFrame:
    return bike_weather_correlation(run_bike_weather_daily(spark, location))


def run_bike_collisions_daily(spark: SparkSession, location: str) -> DataFrame:
    return bike_collisions_daily(_bike_daily(spark, location), _collisions_city(spark, location))


def run_bike_collisions_zip(spark: SparkSession, location: str) -> DataFrame:
    return bike_collisions_zip(_bike_daily(spark, location), _collisions_zip(spark, location))


def run_weather_collisions_daily(spark: SparkSession, location: str) -> DataFrame:
    return weather_collisions_daily(_weather_daily(spark, location), _collisions_city(spark, location))


def run_weather_collisions_correlation(spark: SparkSession, location: str) -> DataFrame:
    return weather_collisions_correlation(run_weather_collisions_daily(spark, location))


def run_weather_bike_injuries(spark: SparkSession, location: str) -> DataFrame:
    return weather_bike_injuries(_weather_daily(spark, location), _bike_daily(spark, location),
                                 _crime_daily(spark, location), _collisions_city(spark, location))


def run_taxi_weather_hourly(spark: SparkSession, location: str) -> DataFrame:
    return taxi_weather_hourly(taxi.hourly(read_raw(spark, location, taxi.TABLE)),
                               weather.hourly(read_raw(spark, location, weather.TABLE)))


def run_taxi_weather_correlation(spark: SparkSession, location: str) -> DataFrame:
    return taxi_weather_correlation(run_taxi_weather_hourly(spark, location))


def run_property_income_corr(spark: SparkSession, location: str) -> DataFrame:
    return property_income_corr(_property_yearly(spark, location), _census(spark, location))


def run_income_lot_size_by_zip(spark: SparkSession, location: str) -> DataFrame:
    return income_lot_size_by_zip(_property_yearly(spark, location), _census(spark, location))


def run_zip_year_panel(spark: SparkSession, location: str) -> DataFrame:
    return zip_year_panel(requests.clean(read_raw(spark, location, requests.TABLE)),
                          _collisions_zip(spark, location), _census(spark, location))


def run_zip_panel_correlation(spark: SparkSession, location: str) -> DataFrame:
    return zip_panel_correlation(run_zip_year_panel(spark, location))


# DuckDB statements stating what the comparisons return, composed from the feed statements ------

def _pearson_sql(source: str, pairs: list[tuple[str, str]]) -> str:
    """Long (a, b, n, r) rows over ``source`` for each pair, pairwise complete."""
    blocks = []
    for a, b in pairs:
        sxx, syy, sxy = (f"regr_sxx({b}, {a})", f"regr_syy({b}, {a})", f"regr_sxy({b}, {a})")
        blocks.append(
            f"SELECT '{a}' AS a, '{b}' AS b, regr_count({b}, {a}) AS n, "
            f"CASE WHEN regr_count({b}, {a}) >= 2 AND {sxx} > 0 AND {syy} > 0 "
            f"THEN greatest(-1.0, least(1.0, {sxy} / (sqrt({sxx}) * sqrt({syy})))) END AS r FROM src")
    return f"WITH src AS ({source})\n" + "\nUNION ALL\n".join(blocks)


_WEATHER_DAILY = f"({weather.DAILY_SQL})"
_CRIME_DAILY = f"({crime.DAILY_SQL})"
_BIKE_DAILY = f"({bike.DAILY_SQL})"
_COLLISIONS_CITY = f"({collisions.DAILY_CITY_SQL})"

_WEATHER_CRIME_DAYS = f"""
SELECT c.day, c.BRONX, c.BROOKLYN, c.MANHATTAN, c.QUEENS, c.STATEN_ISLAND, w.mean_Temp, w.mean_Visb
FROM {_CRIME_DAILY} c JOIN {_WEATHER_DAILY} w ON c.day = w.day
"""

WEATHER_CRIME_DAILY_SQL = f"""
WITH j AS ({_WEATHER_CRIME_DAYS}), b AS (SELECT min(mean_Visb) AS lo, max(mean_Visb) AS hi FROM j)
SELECT j.day, j.BRONX, j.BROOKLYN, j.MANHATTAN, j.QUEENS, j.STATEN_ISLAND, j.mean_Temp, j.mean_Visb,
       CASE WHEN b.hi > b.lo THEN (j.mean_Visb - b.lo) / (b.hi - b.lo) END AS mean_Visb_norm
FROM j CROSS JOIN b
"""

WEATHER_CRIME_YEARLY_SQL = f"""
SELECT CAST(year(day) AS INTEGER) AS year, sum(BRONX) AS BRONX, sum(BROOKLYN) AS BROOKLYN,
       sum(MANHATTAN) AS MANHATTAN, sum(QUEENS) AS QUEENS, sum(STATEN_ISLAND) AS STATEN_ISLAND,
       avg(mean_Temp) AS mean_Temp
FROM ({_WEATHER_CRIME_DAYS}) j GROUP BY 1
"""

CRIME_WEATHER_MONTHLY_SQL = WEATHER_CRIME_YEARLY_SQL.replace(
    "CAST(year(day) AS INTEGER) AS year", "CAST(date_trunc('month', day) AS DATE) AS month")

CRIME_BY_TEMPERATURE_SQL = f"""
WITH j AS ({_WEATHER_CRIME_DAYS}),
     banded AS (
  SELECT CASE WHEN mean_Temp >= 70 THEN 70.0 WHEN mean_Temp >= 55 THEN 55.0
              WHEN mean_Temp >= 40 THEN 40.0 END AS band_lo,
         CASE WHEN mean_Temp < 40 THEN 40.0 WHEN mean_Temp < 55 THEN 55.0
              WHEN mean_Temp < 70 THEN 70.0 END AS band_hi, *
  FROM j WHERE mean_Temp IS NOT NULL)
SELECT band_lo, band_hi, count(*) AS days, sum(BRONX) AS BRONX, sum(BROOKLYN) AS BROOKLYN,
       sum(MANHATTAN) AS MANHATTAN, sum(QUEENS) AS QUEENS, sum(STATEN_ISLAND) AS STATEN_ISLAND
FROM banded GROUP BY band_lo, band_hi
"""

WEATHER_CRIME_CORRELATION_SQL = _pearson_sql(
    _WEATHER_CRIME_DAYS, cross_pairs(["mean_Temp", "mean_Visb"], BOROUGHS))

BIKE_WEATHER_DAILY_SQL = f"""
SELECT b.day, b.Customer, b.gender_unknown, w.mean_Temp
FROM {_BIKE_DAILY} b JOIN {_WEATHER_DAILY} w ON b.day = w.day
"""

BIKE_WEATHER_HOURLY_SQL = f"""
SELECT h.day, h.hour, b.Customer, b.gender_unknown, h.mean_Temp
FROM ({weather.HOURLY_SQL}) h JOIN {_BIKE_DAILY} b ON h.day = b.day
"""

BIKE_WEATHER_CORRELATION_SQL = _pearson_sql(
    BIKE_WEATHER_DAILY_SQL, cross_pairs(["Customer", "gender_unknown"], ["mean_Temp"]))

BIKE_COLLISIONS_DAILY_SQL = f"""
SELECT c.day, c.TOTAL_CYC_I, b.Customer, b.Subscriber
FROM {_COLLISIONS_CITY} c JOIN {_BIKE_DAILY} b ON c.day = b.day
"""

BIKE_COLLISIONS_ZIP_SQL = f"""
SELECT z.day, z.zip, z.TOTAL_CYC_I, b.Customer, b.Subscriber
FROM ({collisions.DAILY_ZIP_SQL}) z JOIN {_BIKE_DAILY} b ON z.day = b.day
"""

WEATHER_COLLISIONS_DAILY_SQL = f"""
SELECT w.day, w.mean_Temp, c.TOTAL_CYC_I
FROM {_WEATHER_DAILY} w JOIN {_COLLISIONS_CITY} c ON w.day = c.day
"""

WEATHER_COLLISIONS_CORRELATION_SQL = _pearson_sql(
    WEATHER_COLLISIONS_DAILY_SQL, [("mean_Temp", "TOTAL_CYC_I")])

WEATHER_BIKE_INJURIES_SQL = f"""
WITH a AS (SELECT w.day, w.mean_Temp, b.Customer / 100.0 AS NewCustomer
           FROM {_WEATHER_DAILY} w JOIN {_BIKE_DAILY} b ON w.day = b.day),
     b AS (SELECT c.day, k.TOTAL_CYC_I
           FROM {_CRIME_DAILY} c JOIN {_COLLISIONS_CITY} k ON c.day = k.day)
SELECT coalesce(a.day, b.day) AS day, a.mean_Temp, a.NewCustomer, b.TOTAL_CYC_I
FROM a FULL OUTER JOIN b ON a.day = b.day
"""

_PROPERTY_CENSUS = f"""
SELECT y.*, c.total_households, c.households_with_earnings, c.median_household_income,
       c.mean_earnings, c.mean_social_security
FROM ({property.YEARLY_ZIP_SQL}) y JOIN ({census.BY_ZIP_SQL}) c ON y.zip = c.zip
"""

PROPERTY_INCOME_CORR_SQL = _pearson_sql(
    _PROPERTY_CENSUS, all_pairs(PROPERTY_CENSUS_COLUMNS, ordered=True, with_self=True))

INCOME_LOT_SIZE_BY_ZIP_SQL = f"""
SELECT zip, avg(mean_lotsize) AS mean_lotsize, max(mean_earnings) / 1000.0 AS income_scaled
FROM ({_PROPERTY_CENSUS}) j GROUP BY zip
"""

ZIP_YEAR_PANEL_SQL = f"""
WITH r AS (
  SELECT CAST(year(day) AS INTEGER) AS year, zip, count(*) AS requests
  FROM (SELECT try_strptime(substr(created_date, 1, 10), '%m/%d/%Y')::DATE AS day,
               CASE WHEN incident_zip IS NULL OR trim(incident_zip, ' \t\n\r\v\f') = ''
                         OR incident_zip IN ('nan', 'N/A') THEN NULL ELSE incident_zip END AS zip
        FROM service_requests) s
  WHERE day IS NOT NULL AND zip IS NOT NULL GROUP BY 1, 2),
k AS (
  SELECT CAST(year(day) AS INTEGER) AS year, zip, sum(TOTAL_PER_I) AS TOTAL_PER_I,
         sum(TOTAL_PED_I) AS TOTAL_PED_I, sum(TOTAL_CYC_I) AS TOTAL_CYC_I, sum(TOTAL_MOT_I) AS TOTAL_MOT_I
  FROM ({collisions.DAILY_ZIP_SQL}) z WHERE day IS NOT NULL AND zip IS NOT NULL GROUP BY 1, 2),
p AS (
  SELECT coalesce(r.year, k.year) AS year, coalesce(r.zip, k.zip) AS zip, r.requests,
         k.TOTAL_PER_I, k.TOTAL_PED_I, k.TOTAL_CYC_I, k.TOTAL_MOT_I
  FROM r FULL OUTER JOIN k ON r.year = k.year AND r.zip = k.zip)
SELECT p.*, c.median_household_income, c.mean_earnings
FROM p LEFT JOIN ({census.BY_ZIP_SQL}) c ON p.zip = c.zip
"""

ZIP_PANEL_CORRELATION_SQL = _pearson_sql(ZIP_YEAR_PANEL_SQL, all_pairs(ZIP_PANEL_COLUMNS))
