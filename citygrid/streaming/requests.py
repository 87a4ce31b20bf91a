"""Service-request day x zip features kept current from a stream, with allowed lateness.

A row is late when it lands (``ingested_at``) more than the allowed lateness after the end of its
day (the day's midnight plus 24 hours); rows with an unknown day are never late. Late rows go to a
quarantine with their lateness; all other rows count, repeats included. Each micro-batch writes the
distinct values and borough counts of its rows, which add up to the features when they are read.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citygrid.plans import requests
from citygrid.sources.runs import read_runs, write_run
from citygrid.sources.schemas import SERVICE_REQUESTS
from citygrid.streaming.common import run_available


def _day_end(day: Column) -> Column:
    return F.date_add(day, 1).cast("timestamp_ntz")


def add_batch(state: str, batch: DataFrame, number: int, lateness: timedelta) -> None:
    """Write what one micro-batch adds to the features, and its late rows."""
    rows = requests.clean(batch)
    allowed = F.expr(f"make_dt_interval(0, 0, 0, {lateness.total_seconds():.6f})")
    is_late = F.coalesce(F.col("ingested_at") > _day_end(F.col("day")) + allowed, F.lit(False))
    late_by = F.timestamp_diff("SECOND", _day_end(F.col("day")), F.col("ingested_at")).cast("long")
    write_run(rows.filter(is_late).withColumn("late_by_seconds", late_by), f"{state}/late", number)
    write_run(requests.partial_features(rows.filter(~is_late)), f"{state}/features", number)


def features_table(spark: SparkSession, state: str) -> DataFrame:
    """The current features, in the batch job's columns."""
    return requests.features_from_partials(read_runs(spark, f"{state}/features", requests.STATE)).select("day", "zip", *requests.FEATURES)


def quarantine_table(spark: SparkSession, state: str) -> DataFrame:
    """All late rows so far, with ``late_by_seconds``."""
    clean = requests.clean(spark.createDataFrame([], SERVICE_REQUESTS)).schema
    return read_runs(spark, f"{state}/late", T.StructType([*clean.fields, T.StructField("late_by_seconds", T.LongType())])).drop("run")


def run(spark: SparkSession, source_dir: str, state: str, checkpoint_dir: str,
        lateness: timedelta = timedelta(hours=72), files_per_batch: int = 1) -> DataFrame:
    run_available(spark, source_dir, SERVICE_REQUESTS, checkpoint_dir,
                  lambda batch, number: add_batch(state, batch, number, lateness), files_per_batch)
    return features_table(spark, state)
