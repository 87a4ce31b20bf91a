"""Keep the service-request day x zip feature table current as new rows land.

Each run takes the rows that landed (``ingested_at``) after the previous run's cutoff and up to its
own, and writes under its cutoff what they add: distinct values and borough counts, which are far
smaller than the rows behind them. Every (day, zip) group with new rows is then recomputed from
what all runs wrote for it; the others keep their values. A run whose cutoff is already reached
changes nothing. A run that fails half-way is completed by the next one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citygrid.plans import requests
from citygrid.session import fresh_subdir
from citygrid.sources.runs import read_runs, write_run
from citygrid.sources.tables import read_raw

FEATURES = T.StructType([T.StructField("day", T.DateType()), T.StructField("zip", T.StringType()),
                         *[T.StructField(f, T.LongType()) for f in requests.FEATURES]])
START = datetime(1970, 1, 1)


def _last_run(table: DataFrame) -> int:
    return table.agg(F.max("run")).first()[0] or 0


def merge_run(spark: SparkSession, raw: DataFrame, table: str, cutoff: datetime) -> int:
    """Bring the table at ``table`` up to ``cutoff``; returns the last run, in microseconds since 1970."""
    run = (cutoff - START) // (cutoff - START).resolution
    previous = _last_run(read_runs(spark, f"{table}/partials", requests.STATE))
    if run > previous:
        # Wall-clock time without a zone, counted without one.
        landed = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ingested_at"))
        fresh = raw.filter((landed <= run) & ((landed > previous) if previous else F.lit(True)))
        write_run(requests.partial_features(requests.clean(fresh)), f"{table}/partials", run)
    partials = read_runs(spark, f"{table}/partials", requests.STATE)
    done = _last_run(read_runs(spark, f"{table}/features", FEATURES))
    touched = partials.filter(F.col("run") > done).select(F.col("day").alias("_day"), F.col("zip").alias("_zip")).distinct()
    run = max(run, previous)
    if run > done:
        # NULL day or zip are groups of their own here.
        own = partials.join(touched, F.col("day").eqNullSafe(F.col("_day")) & F.col("zip").eqNullSafe(F.col("_zip")), "left_semi")
        write_run(requests.features_from_partials(own).select(*FEATURES.names), f"{table}/features", run)
    return run


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """Each group's features as of the last run that had rows for it."""
    rows = read_runs(spark, f"{table}/features", FEATURES)
    return (rows.groupBy("day", "zip").agg(F.max_by(F.struct(*requests.FEATURES), "run").alias("latest"))
            .select("day", "zip", "latest.*"))


def catch_up(spark: SparkSession, raw: DataFrame, table_root: str, runs: int) -> DataFrame:
    """Run the merge ``runs`` times with cutoffs at evenly spaced landing-time quantiles.

    Only the cutoffs (a handful of timestamps) come back to the driver.
    """
    probs = [i / runs for i in range(1, runs)]
    stats = raw.agg(F.percentile_approx("ingested_at", probs, 10000).alias("q"),
                    F.max("ingested_at").alias("hi")).collect()[0]
    cutoffs = sorted(set(list(stats.q or []) + [stats.hi]))
    for cutoff in cutoffs:
        merge_run(spark, raw, table_root, cutoff)
    return current_table(spark, table_root)


def run_incremental(spark: SparkSession, location: str, runs: int = 4) -> DataFrame:
    """Build the table in ``runs`` landing-time slices under the shared folder; return it."""
    root = fresh_subdir(spark, "requests-daily-zip")
    return catch_up(spark, read_raw(spark, location, requests.TABLE), root, runs)
