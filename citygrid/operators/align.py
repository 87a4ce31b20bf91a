"""Bring feature tables of different feeds and grains together.

Feature tables are aggregates: at most one row per key, and the number of keys grows with the
calendar and the number of places, not with the raw data. Joins between them are therefore cheap;
Spark's adaptive execution measures each side at runtime and broadcasts the smaller one when it
fits under ``spark.sql.adaptive.autoBroadcastJoinThreshold``, falling back to a shuffled join
otherwise, so no side is broadcast on an unchecked guess.

An unknown (NULL) day or zip is kept by aggregation but never matches in a join: plain equality
is used on purpose, never null-safe equality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on key columns; rows with a NULL key never match."""
    cond = [left[k] == right[k] for k in keys]
    joined = left.join(right, cond, how)
    if how in ("inner", "left", "left_outer"):
        other = [c for c in right.columns if c not in keys]
        return joined.select(*[left[c] for c in left.columns], *[right[c] for c in other])
    key_cols = [F.coalesce(left[k], right[k]).alias(k) for k in keys]
    rest_left = [left[c] for c in left.columns if c not in keys]
    rest_right = [right[c] for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest_left, *rest_right)


def align_panel(tables: Mapping[str, DataFrame], key: str = "day") -> DataFrame:
    """One row per non-NULL key present in any table, every feature prefixed by its table's name.

    Each input has at most one row per key. Instead of chaining full outer joins (one shuffle per
    table), all tables are stacked with their prefixed columns and grouped once by the key; each
    group holds at most one non-NULL value per column, which ``max`` picks up. Columns of a table
    without a row for the key stay NULL.
    """
    parts = []
    feature_cols = []
    for prefix, df in tables.items():
        cols = [c for c in df.columns if c != key]
        renamed = [F.col(c).alias(f"{prefix}{c}") for c in cols]
        feature_cols += [(f"{prefix}{c}", df.schema[c].dataType) for c in cols]
        parts.append(df.filter(F.col(key).isNotNull()).select(F.col(key), *renamed))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.groupBy(key).agg(*[F.max(name).alias(name) for name, _ in feature_cols])
