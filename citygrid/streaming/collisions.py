"""Collision day x zip totals kept current from a stream of published versions.

Each micro-batch adds its distinct versions to a folder. Each collision counts only in its latest
version: the totals are worked out from all versions when they are read, so a later version takes
the earlier one's contribution with it, even from another day or zip. A collision whose latest
landing time carries two or more distinct versions counts nowhere and stands in a side table until a
later version settles it. A batch that is replayed after a failure is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citygrid.operators.versions import add_versions, read_versions
from citygrid.plans import collisions
from citygrid.sources.schemas import COLLISIONS
from citygrid.streaming.common import run_available


def _latest(spark: SparkSession, state: str) -> tuple[DataFrame, DataFrame]:
    like = collisions.clean(spark.createDataFrame([], COLLISIONS))
    return collisions.upsert(read_versions(spark, state, like))


def totals_table(spark: SparkSession, state: str) -> DataFrame:
    """Current day x zip totals in the batch job's columns."""
    return collisions.totals(_latest(spark, state)[0], ["day", "zip"])


def conflicts_table(spark: SparkSession, state: str) -> DataFrame:
    return _latest(spark, state)[1]


def run(spark: SparkSession, source_dir: str, state: str, checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Process the versions landed in ``source_dir`` and return the current totals."""
    run_available(spark, source_dir, COLLISIONS, checkpoint_dir,
                  lambda batch, _: add_versions(collisions.clean(batch), state), files_per_batch)
    return totals_table(spark, state)
