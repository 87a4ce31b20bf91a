"""Writers for feature tables, correlation matrices, report lines and validation tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrid.operators.stats import pivot_matrix


def write_features(df: DataFrame, path: str, overwrite: bool = False, header: bool = True) -> None:
    """Write a feature table as a folder of CSV parts with a header row.

    An existing folder is refused unless ``overwrite`` is requested, so a rerun never mixes old
    and new parts by accident. Row order is kept: a sorted table is written as range partitions
    whose part files follow one another.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    df.write.mode(mode).option("header", str(header).lower()).csv(path)


def write_keyed_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """CSV with a header; fields holding commas (such as comma-joined keys) are quoted."""
    mode = "overwrite" if overwrite else "errorifexists"
    df.write.mode(mode).option("header", "true").option("quote", '"').csv(path)


def write_matrix(long: DataFrame, columns: Sequence[str], path: str, overwrite: bool = False) -> None:
    """Write a long correlation table as one square CSV file with a header and row labels.

    The matrix has one row per feature (a handful), so it is gathered into a single part.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    (pivot_matrix(long, columns).coalesce(1)
     .write.mode(mode).option("header", "true").csv(path))


def write_lines(df: DataFrame, path: str, column: str = "line", overwrite: bool = False) -> None:
    """Write one text line per row."""
    mode = "overwrite" if overwrite else "errorifexists"
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def append_validation(report: DataFrame, path: str, run_id: str) -> None:
    """Append one run's validation report to a Parquet table partitioned by ``run_id``."""
    (report.withColumn("run_id", F.lit(run_id))
     .write.mode("append").partitionBy("run_id").parquet(path))
