"""Command-line jobs: raw feeds in, feature tables, exports and reports out.

    python -m citygrid.jobs <job> <input location> <output folder> [--overwrite]

Feed jobs (a sorted feature table as a CSV folder with a header row):
requests, bike, collisions, crime, property, taxi, weather.

With ``--files`` the input is a folder of raw export text files of that feed, and lines that cannot
be used go to ``<output>_rejected``.

Exports and reports:

* ``requests-clean``   typed clean service requests, as a Parquet table
* ``taxi-trips``       typed taxi trips as a Parquet table, invalid lines in ``<output>_invalid``
* ``collisions-keys``  collision features with the legacy comma-joined key, CSV with header
* ``collisions-report`` collision features as fixed-format text lines
* ``income-matrix``    property and census correlation matrix, one labelled CSV file
* ``quality``          the validation report, appended to a Parquet table as a new run

The input location is a landing folder holding ``<table>.parquet``, or a direct path to a Parquet
table or to a CSV export (``.csv``); either way raw feeds are read with their declared schemas.
An existing output folder is refused unless ``--overwrite`` is given (the validation table is
appended to instead).
"""

from __future__ import annotations

import argparse
import sys
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from citygrid.plans import (analyses, bike, collisions, crime, export_files, property, quality, requests, taxi,
                            weather)
from citygrid.session import apply_time_zone, build_session
from citygrid.sources.sinks import (append_validation, write_features, write_keyed_csv, write_lines,
                                    write_matrix)
from citygrid.sources.tables import read_raw

# Feed name -> function building its sorted feature table from (spark, input location).
FEED_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "requests": requests.run_daily_zip,
    "bike": bike.run_daily,
    "collisions": collisions.run_daily_zip,
    "crime": crime.run_daily,
    "property": property.run_yearly_zip,
    "taxi": taxi.run_hourly,
    "weather": weather.run_hourly,
}


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def run_feed_job(spark: SparkSession, feed: str, input_location: str, output_dir: str,
                 overwrite: bool = False) -> None:
    """Run one feed job and write its sorted feature table."""
    if feed not in FEED_JOBS:
        raise ValueError(f"unknown feed {feed!r}; choose one of {sorted(FEED_JOBS)}")
    apply_time_zone(spark)
    write_features(FEED_JOBS[feed](spark, input_location), output_dir, overwrite=overwrite)


def write_requests_clean(spark: SparkSession, location: str, out: str, overwrite: bool = False) -> None:
    requests.run_clean(spark, location).write.mode(_mode(overwrite)).parquet(out)


def write_taxi_trips(spark: SparkSession, location: str, out: str, overwrite: bool = False) -> None:
    """Clean trips to ``out`` and the quarantine of invalid lines beside it."""
    lines = read_raw(spark, location, taxi.TABLE)
    taxi.trips(lines).write.mode(_mode(overwrite)).parquet(out)
    taxi.invalid_lines(lines).write.mode(_mode(overwrite)).parquet(f"{out.rstrip('/')}_invalid")


def write_collision_keys(spark: SparkSession, location: str, out: str, overwrite: bool = False) -> None:
    write_keyed_csv(collisions.run_keyed_export(spark, location), out, overwrite=overwrite)


def write_collision_report(spark: SparkSession, location: str, out: str, overwrite: bool = False) -> None:
    write_lines(collisions.run_report_lines(spark, location), out, overwrite=overwrite)


def write_income_matrix(spark: SparkSession, location: str, out: str, overwrite: bool = False) -> None:
    write_matrix(analyses.run_property_income_corr(spark, location),
                 analyses.PROPERTY_CENSUS_COLUMNS, out, overwrite=overwrite)


def write_quality(spark: SparkSession, location: str, out: str, overwrite: bool = False) -> None:
    """Append this run's validation report; each run gets its own ``run_id``."""
    run_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ") + "-" + uuid.uuid4().hex[:6]
    append_validation(quality.report(spark, location), out, run_id)


OUTPUT_JOBS: dict[str, Callable[..., None]] = {
    "requests-clean": write_requests_clean,
    "taxi-trips": write_taxi_trips,
    "collisions-keys": write_collision_keys,
    "collisions-report": write_collision_report,
    "income-matrix": write_income_matrix,
    "quality": write_quality,
}


def run_job(spark: SparkSession, job: str, input_location: str, output: str, overwrite: bool = False) -> None:
    if job in FEED_JOBS:
        run_feed_job(spark, job, input_location, output, overwrite=overwrite)
    elif job in OUTPUT_JOBS:
        apply_time_zone(spark)
        OUTPUT_JOBS[job](spark, input_location, output, overwrite=overwrite)
    else:
        raise ValueError(f"unknown job {job!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(FEED_JOBS) + sorted(OUTPUT_JOBS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--overwrite", action="store_true")
    parser.add_argument("--files", action="store_true", help="the input is a folder of raw export text files")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"citygrid-{args.job}")
    try:
        if args.files:
            apply_time_zone(spark)
            export_files.write_from_files(spark, args.job, args.input, args.output, overwrite=args.overwrite)
        else:
            run_job(spark, args.job, args.input, args.output, overwrite=args.overwrite)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
