"""Vehicle collisions: clean records, injured and killed totals per day and zip, city roll-up,
latest-version merges and the legacy keyed exports.

A collision may be published again later with corrected counts (same ``collision_id``, later
``ingested_at``). The plain feed job counts every published row;
``daily_zip_latest`` counts each collision once, in its latest version (see ``upsert``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.keys import day_zip_key
from citygrid.functions.text import null_if_missing, to_number
from citygrid.operators.aggregate import rollup_sums, sort_chronological
from citygrid.operators.versions import add_versions, latest_versions, read_versions
from citygrid.sources.tables import read_raw

TABLE = "collisions"

# Count text column -> clean column; the totals are their sums.
COUNTS = ["persons_injured", "persons_killed", "pedestrians_injured", "pedestrians_killed",
          "cyclists_injured", "cyclists_killed", "motorists_injured", "motorists_killed"]
TOTALS = {"TOTAL_PER_I": "persons_injured", "TOTAL_PER_K": "persons_killed",
          "TOTAL_PED_I": "pedestrians_injured", "TOTAL_PED_K": "pedestrians_killed",
          "TOTAL_CYC_I": "cyclists_injured", "TOTAL_CYC_K": "cyclists_killed",
          "TOTAL_MOT_I": "motorists_injured", "TOTAL_MOT_K": "motorists_killed"}
FEATURES = list(TOTALS)

CLEAN_COLUMNS = ["collision_id", "day", "zip", *COUNTS, "ingested_at"]


def day_column() -> F.Column:
    """crash_date read as MM/dd/yyyy."""
    return F.try_to_date("crash_date", "MM/dd/yyyy")


def zip_column() -> F.Column:
    """zip_code as written; NULL when NULL or blank."""
    return null_if_missing("zip_code")


def clean(raw: DataFrame) -> DataFrame:
    """One typed row per raw row and version; exact repeats kept."""
    return raw.select(
        "collision_id",
        day_column().alias("day"),
        zip_column().alias("zip"),
        *[to_number(c).alias(c) for c in COUNTS],
        "ingested_at")


def totals(cleaned: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of the eight counts per key; a group without any number gets NULL."""
    return cleaned.groupBy(*keys).agg(*[F.sum(c).alias(t) for t, c in TOTALS.items()])


def daily_zip(raw: DataFrame) -> DataFrame:
    """Totals per (day, zip) over every published row; versions are not merged."""
    return totals(clean(raw), ["day", "zip"])


def daily_city(raw: DataFrame) -> DataFrame:
    """The day x zip totals rolled up to whole-city days, unknown zip included."""
    return rollup_sums(daily_zip(raw), ["day"], FEATURES)


def upsert(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(latest version per collision_id with ``versions``, conflicts side table)."""
    return latest_versions(cleaned, "collision_id", "ingested_at", CLEAN_COLUMNS,
                           count_name="versions")


def merge_into(spark: SparkSession, table: str, raw_batch: DataFrame) -> DataFrame:
    """Add a batch of raw published rows to the versions at ``table``; return the latest of each collision.

    Batches may come in any order, and again.
    """
    versions = clean(raw_batch)
    add_versions(versions, table)
    return upsert(read_versions(spark, table, versions))[0].select(*CLEAN_COLUMNS, "versions")


def latest_table(raw: DataFrame) -> DataFrame:
    merged, _ = upsert(clean(raw))
    return merged.select(*CLEAN_COLUMNS, "versions")


def daily_zip_latest(raw: DataFrame) -> DataFrame:
    """Totals per (day, zip), each collision once in its latest version; conflicts left out."""
    return totals(latest_table(raw), ["day", "zip"])


def keyed_export(features: DataFrame) -> DataFrame:
    """Day x zip totals with the single comma-joined key of the legacy exports."""
    return features.select(day_zip_key("day", "zip").alias("key"), *FEATURES)


def _two_decimals(c: str) -> F.Column:
    # Test NULL first: formatting NULL with a precision would cut the word to "nu".
    return F.when(F.col(c).isNull(), F.lit("null")).otherwise(F.format_string("%.2f", F.col(c)))


def report_lines(features: DataFrame) -> DataFrame:
    """``key<TAB>t1, t2, t3, t4,t5, t6, t7, t8`` with two decimals; NULL written as ``null``.

    The fourth and fifth totals are joined by a bare comma, as the legacy report format has it.
    """
    parts = [_two_decimals(c) for c in FEATURES]
    body = F.concat(F.concat_ws(", ", *parts[:4]), F.lit(","), F.concat_ws(", ", *parts[4:]))
    return features.select(F.concat(day_zip_key("day", "zip"), F.lit("\t"), body).alias("line"))


def run_clean(spark: SparkSession, location: str) -> DataFrame:
    return clean(read_raw(spark, location, TABLE))


def run_daily_zip(spark: SparkSession, location: str) -> DataFrame:
    return sort_chronological(daily_zip(read_raw(spark, location, TABLE)), ["day", "zip"])


def run_daily_city(spark: SparkSession, location: str) -> DataFrame:
    return sort_chronological(daily_city(read_raw(spark, location, TABLE)), ["day"])


def run_upsert(spark: SparkSession, location: str) -> DataFrame:
    return latest_table(read_raw(spark, location, TABLE))


def run_upsert_conflicts(spark: SparkSession, location: str) -> DataFrame:
    _, conflicts = upsert(clean(read_raw(spark, location, TABLE)))
    return conflicts


def run_daily_zip_latest(spark: SparkSession, location: str) -> DataFrame:
    return sort_chronological(daily_zip_latest(read_raw(spark, location, TABLE)), ["day", "zip"])


def run_keyed_export(spark: SparkSession, location: str) -> DataFrame:
    return keyed_export(daily_zip(read_raw(spark, location, TABLE)))


def run_report_lines(spark: SparkSession, location: str) -> DataFrame:
    return report_lines(daily_zip(read_raw(spark, location, TABLE)))


# DuckDB statement stating what daily_zip returns, over a view named collisions.
DAILY_ZIP_SQL = """
WITH c AS (
  SELECT try_strptime(crash_date, '%m/%d/%Y')::DATE AS day,
         CASE WHEN zip_code IS NULL OR trim(zip_code, ' \t\n\r\v\f') = '' THEN NULL ELSE zip_code END AS zip,
         try_cast(trim(persons_injured) AS DOUBLE) AS pi, try_cast(trim(persons_killed) AS DOUBLE) AS pk,
         try_cast(trim(pedestrians_injured) AS DOUBLE) AS di, try_cast(trim(pedestrians_killed) AS DOUBLE) AS dk,
         try_cast(trim(cyclists_injured) AS DOUBLE) AS ci, try_cast(trim(cyclists_killed) AS DOUBLE) AS ck,
         try_cast(trim(motorists_injured) AS DOUBLE) AS mi, try_cast(trim(motorists_killed) AS DOUBLE) AS mk
  FROM collisions
)
SELECT day, zip, sum(pi) AS TOTAL_PER_I, sum(pk) AS TOTAL_PER_K, sum(di) AS TOTAL_PED_I,
       sum(dk) AS TOTAL_PED_K, sum(ci) AS TOTAL_CYC_I, sum(ck) AS TOTAL_CYC_K,
       sum(mi) AS TOTAL_MOT_I, sum(mk) AS TOTAL_MOT_K
FROM c GROUP BY day, zip
"""

# DuckDB statement stating what daily_city returns: the day x zip totals summed over zips.
DAILY_CITY_SQL = f"""
SELECT day, sum(TOTAL_PER_I) AS TOTAL_PER_I, sum(TOTAL_PER_K) AS TOTAL_PER_K,
       sum(TOTAL_PED_I) AS TOTAL_PED_I, sum(TOTAL_PED_K) AS TOTAL_PED_K,
       sum(TOTAL_CYC_I) AS TOTAL_CYC_I, sum(TOTAL_CYC_K) AS TOTAL_CYC_K,
       sum(TOTAL_MOT_I) AS TOTAL_MOT_I, sum(TOTAL_MOT_K) AS TOTAL_MOT_K
FROM ({DAILY_ZIP_SQL}) z GROUP BY day
"""

# DuckDB statement stating what clean returns: one row per raw row and version.
CLEAN_SQL = """
SELECT collision_id, try_strptime(crash_date, '%m/%d/%Y')::DATE AS day,
  CASE WHEN (zip_code IS NULL OR trim(zip_code, ' \t\n\r\v\f') = '') THEN NULL ELSE zip_code END AS zip,
  try_cast(trim(persons_injured, ' \t\n\r\v\f') AS DOUBLE) AS persons_injured,
  try_cast(trim(persons_killed, ' \t\n\r\v\f') AS DOUBLE) AS persons_killed,
  try_cast(trim(pedestrians_injured, ' \t\n\r\v\f') AS DOUBLE) AS pedestrians_injured,
  try_cast(trim(pedestrians_killed, ' \t\n\r\v\f') AS DOUBLE) AS pedestrians_killed,
  try_cast(trim(cyclists_injured, ' \t\n\r\v\f') AS DOUBLE) AS cyclists_injured,
  try_cast(trim(cyclists_killed, ' \t\n\r\v\f') AS DOUBLE) AS cyclists_killed,
  try_cast(trim(motorists_injured, ' \t\n\r\v\f') AS DOUBLE) AS motorists_injured,
  try_cast(trim(motorists_killed, ' \t\n\r\v\f') AS DOUBLE) AS motorists_killed,
  ingested_at
FROM collisions
"""
