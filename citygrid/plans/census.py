"""Census income per zip area, typed and keyed by a zip text that matches the feeds' zips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.sources.tables import read_raw

TABLE = "census_income"

MEASURES = ["total_households", "households_with_earnings", "median_household_income",
            "mean_earnings", "mean_social_security"]


def zip_text(id2: str | Column) -> Column:
    """A numeric zip as decimal text, left-padded with zeros to five characters when shorter.

    Longer values stay unchanged (``lpad`` alone would cut them).
    """
    text = (F.col(id2) if isinstance(id2, str) else id2).cast("string")
    return F.when(F.length(text) < 5, F.lpad(text, 5, "0")).otherwise(text)


def by_zip(raw: DataFrame) -> DataFrame:
    """One row per census row: zip text and the typed measures."""
    return raw.select(
        zip_text("id2").alias("zip"),
        F.col("total_households").cast("long"),
        F.col("households_with_earnings").cast("long"),
        F.col("median_household_income").cast("double"),
        F.col("mean_earnings").cast("double"),
        F.col("mean_social_security").cast("double"))


def run_by_zip(spark: SparkSession, location: str) -> DataFrame:
    return by_zip(read_raw(spark, location, TABLE))


# DuckDB statement stating what by_zip returns.
BY_ZIP_SQL = """
SELECT CASE WHEN length(CAST(id2 AS VARCHAR)) < 5 THEN lpad(CAST(id2 AS VARCHAR), 5, '0')
            ELSE CAST(id2 AS VARCHAR) END AS zip,
       total_households, households_with_earnings, median_household_income, mean_earnings,
       mean_social_security
FROM census_income
"""
