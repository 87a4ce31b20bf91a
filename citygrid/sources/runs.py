"""Tables that grow by runs: one Parquet folder for each run of a job or micro-batch of a stream.

A run that is repeated after a failure overwrites its own folder, so its rows count once. What the
runs add up to is worked out when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def write_run(df: DataFrame, table: str, run: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/run={run}")


def read_runs(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of the table with the number of their ``run``; none if nothing was written yet."""
    schema = T.StructType([*schema.fields, T.StructField("run", T.LongType())])
    return spark.read.schema(schema).parquet(table) if path_exists(spark, table) else spark.createDataFrame([], schema)
