"""Running totals over groups of any size, and the disk space of long jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A group is cut into this many pieces of its hash range.
PIECE_BITS = 12
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_released(spark: SparkSession) -> Iterator[None]:
    """Within this block each query's shuffle files go as soon as it ends, not when Spark's driver
    next collects garbage. For jobs of several large steps that each store their result."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def hash_piece(key: Column) -> Column:
    """The leading bits of a 64-bit hash, as a number that grows with the unsigned hash."""
    return F.shiftrightunsigned(key, 64 - PIECE_BITS).cast("int")


def running_total(df: DataFrame, group: str, piece: str, order: list[str], value: str,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    ``piece`` (an integer that never falls along the order) cuts each group into parts. The parts'
    sums give each part its starting total, and only rows of one part are sorted together, so a
    group holding most of the table still spreads over many tasks. ``df`` is read twice: pass a
    stored or checkpointed table. ``group`` and ``piece`` must not be null.
    """
    before = Window.partitionBy(group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(group, piece).agg(F.sum(value).alias("_sum"))
              .select(group, piece, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    within = (Window.partitionBy(group, piece).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.join(starts, [group, piece])
            .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_start"))
