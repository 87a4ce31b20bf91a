"""Readers for raw feeds: Parquet landing tables and CSV exports, always with a declared schema."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citygrid.session import fresh_subdir
from citygrid.sources.schemas import RAW_TABLES


def table_path(location: str, table: str) -> str:
    """Where ``table`` lives under a landing folder: ``<location>/<table>.parquet``.

    A location that already names a file or a folder of parts (anything ending in ``.parquet`` or
    ``.csv``) is used as it is.
    """
    if location.rstrip("/").endswith((".parquet", ".csv")):
        return location
    return os.path.join(location, f"{table}.parquet")


def read_raw(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one raw feed with its declared schema.

    Parquet is read by column name, so only the columns a plan uses reach the scan (Catalyst
    prunes the rest) and filters on typed columns are pushed into it. A ``.csv`` location is read
    as an export with a header (see :func:`read_csv_export`).
    """
    schema = RAW_TABLES[table]
    path = table_path(location, table)
    if path.rstrip("/").endswith(".csv"):
        return read_csv_export(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read quoted, comma-separated exports into the declared schema, by position.

    Every field is first read as text: a doubled quote inside a quoted field stands for one quote
    (``escape='"'``). CSV cannot tell an empty field from a missing one, so both read as NULL; the
    cleaning rules treat blank and NULL alike. A file whose header does not name the declared
    columns in their order (in any case) fails the job. Concatenated exports repeat their header
    line, which is dropped wherever it occurs, and blank lines are skipped by the reader. Typed columns are then cast with ``try_cast``, so a
    malformed value becomes NULL instead of failing the job.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (spark.read
           .option("header", "true")
           .option("quote", '"')
           .option("escape", '"')
           .option("mode", "PERMISSIVE")
           .option("enforceSchema", "false")
           .schema(text_schema)
           .csv(path))
    header_again = reduce(lambda a, b: a & b,
                          [F.lower(f.name).eqNullSafe(F.lit(f.name.lower())) for f in schema.fields])
    raw = raw.filter(~header_again)
    return raw.select([_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def _typed(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return c
    return c.try_cast(data_type)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw export text files as ``source_file, line_no, line``, numbered from 1 within each file.

    Only a line feed ends a line; every other character stays. Files may be of any size: Spark cuts
    them into blocks, whose lines are first numbered apart. The lines are stored once in the shared
    folder, because another read of the files may cut them elsewhere. The counts of a file's
    earlier blocks then give each block its first number.
    """
    stored = fresh_subdir(spark, "export-lines")
    (spark.read.option("lineSep", "\n").text(path)
     .select(F.col("_metadata.file_path").alias("file"), F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("source_file"),
             F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
             F.col("value").alias("line"))
     .write.parquet(stored))
    lines = spark.read.parquet(stored)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select("file", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return (lines.join(blocks, ["file", "block"])
            .select("source_file", (F.col("place") + F.col("shift")).alias("line_no"), "line"))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Load a headed table (a stored feature table or a census extract).

    Parquet keeps its own types. A CSV file is read with its header; with a ``schema`` its columns
    are typed as declared, otherwise types are inferred from the values (one extra pass).
    """
    if not path.rstrip("/").endswith(".csv"):
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    reader = spark.read.option("header", "true").option("escape", '"')
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)
