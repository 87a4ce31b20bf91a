"""Running a micro-batch job over a landing folder.

Structured Streaming's file source tracks which landed files each micro-batch read, in the
stream's checkpoint folder, and gives a batch that is replayed after a failure the same number and
files. ``foreachBatch`` hands each micro-batch to a function that writes it under that number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def run_available(spark: SparkSession, source_dir: str, schema: T.StructType, checkpoint_dir: str,
                  merge: Callable[[DataFrame, int], None], files_per_batch: int = 1) -> None:
    """Process every file landed in ``source_dir`` so far, ``files_per_batch`` files at a time.

    Files are taken oldest first. Returns when all available files are processed; calling it
    again later picks up only files that landed since.
    """
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    query = (stream.writeStream
             .foreachBatch(merge)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
