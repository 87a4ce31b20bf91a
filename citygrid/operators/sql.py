"""Run Spark SQL over a DataFrame under a view name of the caller's choosing."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over(df: DataFrame, view: str, statement: str) -> DataFrame:
    """Register ``df`` as the temporary view ``view`` and run ``statement`` against it.

    The statement and the DataFrame code share one optimiser, so a feature written in SQL gets the
    same pruning, pushdown and partial aggregation as one written with DataFrame calls.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(statement)
