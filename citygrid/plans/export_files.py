"""Feed jobs straight from raw export text files, for all seven feeds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.plans import taxi, wide_exports
from citygrid.session import fresh_subdir, materialize
from citygrid.sources.sinks import write_features
from citygrid.sources.tables import read_lines

FEEDS = ["taxi", *wide_exports.EXPORTS]


def features_and_rejects(lines: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """The feed's feature table, and the lines that cannot be used: ``source_file, line_no, line, reason``."""
    headers = taxi.headers(lines)
    if feed == "taxi":
        return taxi.hourly(lines, headers), taxi.invalid_lines(lines, headers)
    lines = lines.withColumn("feed", F.lit(feed))
    rows = wide_exports.landing_rows(wide_exports.split_lines(lines, headers), feed)
    return (wide_exports.EXPORTS[feed].job(rows.drop("source_file", "line_no", "line")),
            wide_exports.invalid_lines(lines, [feed], headers).drop("feed"))


def write_from_files(spark: SparkSession, feed: str, files: str, output: str, overwrite: bool = False) -> DataFrame:
    """Run one feed job on the text files under ``files`` and return its feature table.

    The table is written to ``output`` as CSV with a header row, and the unusable lines with their
    file, number and reason to ``<output>_rejected`` as Parquet. The numbered lines are stored once,
    since headers, features and unusable lines each need them.
    """
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}; choose one of {FEEDS}")
    numbered = fresh_subdir(spark, "numbered-lines")
    read_lines(spark, files).write.parquet(numbered)
    features, rejects = features_and_rejects(spark.read.parquet(numbered), feed)
    features = materialize(features)
    write_features(features, output, overwrite=overwrite)
    rejects.write.mode("overwrite" if overwrite else "errorifexists").parquet(f"{output.rstrip('/')}_rejected")
    return features


def features_from_files(spark: SparkSession, folders: Mapping[str, str], output: str) -> DataFrame:
    """Run the job of every feed in ``folders`` on its text files; all features as one long table."""
    tables = {feed: write_from_files(spark, feed, files, f"{output}/{feed}") for feed, files in folders.items()}
    return reduce(DataFrame.unionByName, [wide_exports.long_features(table, feed) for feed, table in tables.items()])
