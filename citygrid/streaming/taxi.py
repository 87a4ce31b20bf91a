"""Taxi hourly features kept current from export lines that land as a stream.

Each micro-batch writes what it adds:

* ``headers``: the first line of every file that it sees first. Lines of a file arrive in line
  order, so a file's header is known before or together with its other lines.
* ``hourly``: per pickup (day, hour), the sum and the count of non-NULL values of each measure.

Sums and counts add up over the batches when the table is read, whatever order lines arrive in, and
means are sum / count, equal to the batch job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citygrid.plans import taxi
from citygrid.sources.schemas import TAXI_LINES
from citygrid.sources.runs import read_runs, write_run
from citygrid.streaming.common import run_available

HEADERS = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("header", T.StringType())])
_MEASURES = ["trip_time", "passengers", "distance", "fare", "tip"]
HOURLY_STATE = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("hour", T.IntegerType())]
    + [T.StructField(f"s_{m}", T.DoubleType()) for m in _MEASURES]
    + [T.StructField(f"n_{m}", T.LongType()) for m in _MEASURES])
_OUT = {"trip_time": ("sum_trip_time", "mean_trip_time"), "passengers": ("sum_pass", "mean_pass"),
        "distance": ("sum_dis", "mean_dic"), "fare": ("sum_fare", "mean_fare"),
        "tip": ("sum_tip", "mean_tip")}


def add_batch(spark: SparkSession, state: str, batch: DataFrame, number: int) -> None:
    """Write what one micro-batch adds to the state."""
    known = read_runs(spark, f"{state}/headers", HEADERS).filter(F.col("run") < number).drop("run")
    firsts = batch.groupBy("source_file").agg(F.min("line_no").alias("line_no"))
    first_lines = (batch.join(firsts, ["source_file", "line_no"], "left_semi")
                   .select("source_file", F.col("line").alias("header")).dropDuplicates())
    write_run(first_lines.join(known, "source_file", "left_anti"), f"{state}/headers", number)
    headers = read_runs(spark, f"{state}/headers", HEADERS).filter(F.col("run") <= number).drop("run")
    trips = taxi.trips_from_data(taxi.data_lines(batch, headers))
    write_run(trips.groupBy("day", "hour").agg(*[F.sum(m).alias(f"s_{m}") for m in _MEASURES],
                                               *[F.count(m).alias(f"n_{m}") for m in _MEASURES]), f"{state}/hourly", number)


def hourly_table(spark: SparkSession, state: str) -> DataFrame:
    """The current hourly features, in the batch job's columns."""
    features = []
    for m, (sum_name, mean_name) in _OUT.items():
        total, n = F.sum(f"s_{m}"), F.sum(f"n_{m}")
        features += [total.alias(sum_name), F.when(n > 0, total / n).alias(mean_name)]
    return read_runs(spark, f"{state}/hourly", HOURLY_STATE).groupBy("day", "hour").agg(*features)


def run(spark: SparkSession, source_dir: str, state_root: str, checkpoint_dir: str,
        files_per_batch: int = 1) -> DataFrame:
    """Process the lines landed in ``source_dir`` and return the current hourly table."""
    run_available(spark, source_dir, TAXI_LINES, checkpoint_dir,
                  lambda df, batch_id: add_batch(spark, state_root, df, batch_id),
                  files_per_batch)
    return hourly_table(spark, state_root)
