"""Latest-version merges and whole-row repeat counts, as skew-safe aggregations.

A key (a collision, a parcel) may be published many times. The latest version is found with two
aggregations instead of a window per key, so a key holding a huge share of the rows is still
combined map-side and never lands whole in one task:

1. group by (key, version order) to find how many distinct versions share each order value;
2. group by key, take the version at the greatest order value with ``max_by`` (order values are
   unique per key after step 1, so this is deterministic) and add up the version counts.

A key whose greatest order value is shared by two or more distinct versions is a conflict: it is
left out of the merged table and reported in a side table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.session import materialize
from citygrid.sources.runs import path_exists


def latest_versions(df: DataFrame, key: str, order: str, value_cols: Sequence[str],
                    count_name: str = "versions", count_orders: bool = False
                    ) -> tuple[DataFrame, DataFrame]:
    """Split distinct versions into (latest per key, conflicts).

    ``df`` holds versions as rows; exact repeats are first collapsed into one version.
    ``value_cols`` are the version's columns besides ``key`` and ``order``. The merged table has
    ``key``, the latest version's ``order`` and values, and ``count_name``: the number of distinct
    versions, or with ``count_orders`` the number of distinct ``order`` values of the key.
    Conflicts hold ``key``, ``order`` and ``tied``, the number of distinct versions sharing the
    greatest order value.
    """
    values = [c for c in value_cols if c not in (key, order)]
    versions = df.select(key, order, *values).dropDuplicates()
    payload = F.struct(*[F.col(c) for c in values])
    per_order = versions.groupBy(key, order).agg(
        F.count(F.lit(1)).alias("_tied"), F.min(payload).alias("_row"))
    counted = F.count(F.lit(1)) if count_orders else F.sum("_tied")
    per_key = per_order.groupBy(key).agg(
        F.max_by(F.struct(F.col(order), F.col("_tied"), F.col("_row")), F.col(order)).alias("_latest"),
        counted.cast("long").alias(count_name))
    unique = F.col("_latest._tied") == 1
    merged = per_key.filter(unique).select(
        key, F.col(f"_latest.{order}").alias(order),
        *[F.col(f"_latest._row.{c}").alias(c) for c in values],
        count_name)
    conflicts = per_key.filter(~unique).select(
        key, F.col(f"_latest.{order}").alias(order), F.col("_latest._tied").cast("long").alias("tied"))
    return merged, conflicts


# Hashes of repeated rows are 8 bytes each; up to this many are shipped to every task so that the
# candidate rows are picked out map-side. Beyond it the semi join shuffles by hash, and adaptive
# execution splits a hash holding a huge share of identical rows.
REPEATED_HASHES_BROADCAST_ROWS = 2_000_000


def distinct_row_count(df: DataFrame) -> DataFrame:
    """One-row DataFrame ``distinct_rows``: the number of distinct whole rows, NULL equal to NULL.

    Exact, without shuffling whole rows: see :func:`row_profile`.
    """
    return row_profile(df).select("distinct_rows")


def add_versions(versions: DataFrame, table: str) -> None:
    """Add a batch of versions to the Parquet folder ``table``. Adding a batch twice does no harm,
    since repeated versions count once when they are read."""
    versions.distinct().write.mode("append").parquet(table)


def read_versions(spark: SparkSession, table: str, like: DataFrame) -> DataFrame:
    """All versions added so far, with the columns of ``like``."""
    return spark.read.schema(like.schema).parquet(table) if path_exists(spark, table) else like.limit(0)


def row_profile(df: DataFrame, flags: dict[str, Column] | None = None) -> DataFrame:
    """One-row profile of ``df``: ``rows``, exact ``distinct_rows`` (NULL equal to NULL) and, per
    flag, the number of rows where it holds.

    Rows are grouped by a 64-bit hash of all columns, with the flag counts, in one pass; that
    per-hash table is checkpointed in the shared folder so the totals and the list of
    repeated hashes come from it without reading ``df`` again. Only when some hash repeats is
    ``df`` read a second time, to compare the rows behind repeated hashes in full. Nothing stays cached.
    """
    flags = flags or {}
    cols = df.columns
    hashed = df.select(F.xxhash64(*[F.col(c) for c in cols]).alias("_h"),
                       *[F.coalesce(c, F.lit(False)).cast("long").alias(n) for n, c in flags.items()],
                       *cols)
    per_hash = materialize(hashed.groupBy("_h")
                           .agg(F.count(F.lit(1)).alias("_k"), *[F.sum(n).alias(n) for n in flags]))
    totals = per_hash.agg(F.sum("_k").cast("long").alias("rows"),
                          F.count_if(F.col("_k") == 1).alias("distinct_rows"),
                          *[F.sum(n).cast("long").alias(n) for n in flags])
    repeated = per_hash.filter(F.col("_k") > 1).select("_h")
    n_repeated = repeated.count()
    if n_repeated == 0:
        return totals
    side = F.broadcast(repeated) if n_repeated <= REPEATED_HASHES_BROADCAST_ROWS else repeated
    candidates = hashed.join(side, "_h", "left_semi").select(*cols).distinct()
    extra = candidates.agg(F.lit(0).cast("long").alias("rows"),
                           F.count(F.lit(1)).alias("distinct_rows"),
                           *[F.lit(0).cast("long").alias(n) for n in flags])
    return totals.unionByName(extra).agg(*[F.sum(c).cast("long").alias(c) for c in totals.columns])
