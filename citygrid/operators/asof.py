"""As-of joins: for each event, the last reading at or before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_last_reading(events: DataFrame, readings: DataFrame, by: str, at: str, max_age: int) -> DataFrame:
    """Add ``reading``: the last row of ``readings`` with the event's ``by`` at or before its ``at``.

    ``at`` is a whole number of time units on both sides, and ``readings`` hold one row per ``by`` and
    ``at``. NULL in ``by`` matches NULL. An event without a time, or whose last reading is older than
    ``max_age``, gets NULL.

    Time is cut into stretches of ``max_age`` and each stretch is sorted apart, so a key with very
    many events spreads over many tasks. The last reading of a stretch is carried over to the next,
    which is as far as it can still count.
    """
    def stretch(side: DataFrame) -> DataFrame:
        return side.withColumn("_stretch", F.floor(F.col(at) / max_age))

    known = stretch(readings.select(F.col(by).alias("_by"), at, F.struct("*").alias("reading")).filter(F.col(at).isNotNull()))
    carried = (known.groupBy("_by", "_stretch").agg(F.max_by("reading", at).alias("reading"), F.max(at).alias(at))
               .withColumn("_stretch", F.col("_stretch") + 1))
    dated = stretch(events.select(F.col(by).alias("_by"), at, F.struct("*").alias("_event")).filter(F.col(at).isNotNull()))
    rows = dated.unionByName(known, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    before = Window.partitionBy("_by", "_stretch").orderBy(at, F.col("_event").isNotNull())
    last = F.last("reading", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, 0))
    found = (rows.withColumn("_last", last).filter("_event is not null")
             .select("_event.*", F.when(F.col(at) - F.col(f"_last.{at}") <= max_age, F.col("_last")).alias("reading")))
    return found.unionByName(events.filter(F.col(at).isNull()), allowMissingColumns=True)
