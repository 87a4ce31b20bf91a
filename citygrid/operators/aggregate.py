"""Grid aggregation and roll-ups.

A feed job groups clean rows by its time and place keys and computes every measure in one
``agg``, so Spark plans one partial (map-side) aggregate, one shuffle on the keys and one final
aggregate. Roll-ups re-aggregate a feature table to a coarser grain; each measure kind says how it
rolls up:

* sums and category counts add up,
* means of means are taken on purpose where the source does (each finer row weighs the same),
* distinct counts never add up, so they are recomputed from clean rows instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrid.functions.text import col_of


def count_equal(c: str | Column, value: str | int) -> Column:
    """Rows whose value equals ``value`` exactly; NULL and other values count nowhere."""
    return F.count_if(col_of(c) == F.lit(value))


def category_counts(c: str | Column, names: dict[str, str | int]) -> list[Column]:
    """One count column per listed value: ``{output name: value}``."""
    return [count_equal(c, value).alias(name) for name, value in names.items()]


def distinct_counts(columns: dict[str, str | Column], sketch_bits: int | None = None) -> list[Column]:
    """Distinct count per column: ``{output name: column}``.

    Exact by default. With ``sketch_bits`` each count is a HyperLogLog estimate from a sketch of at
    most ``2 ** sketch_bits`` registers per group. A sketch starts as a short list of hashes and
    grows with the values it has seen, so small groups stay cheap and nearly exact.
    """
    out = []
    for name, c in columns.items():
        if sketch_bits is None:
            out.append(F.count_distinct(col_of(c)).alias(name))
        else:
            out.append(F.hll_sketch_estimate(F.hll_sketch_agg(col_of(c), sketch_bits)).alias(name))
    return out


def grid_aggregate(df: DataFrame, keys: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Group by the time and place keys and compute all measures together."""
    return df.groupBy(*keys).agg(*measures)


def sort_chronological(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort on the typed key columns, unknown (NULL) first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def rollup_sums(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Re-aggregate additive measures to coarser keys; a group with no value stays NULL."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns])


def rollup_means(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unweighted mean of finer-grain means (each finer row weighs the same), NULLs skipped."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in columns])


def calendar_rollup(df: DataFrame, unit: str, sums: Sequence[str], means: Sequence[str],
                    day: str = "day") -> DataFrame:
    """Roll a daily table up to calendar years (``year`` int) or months (``month``, first day)."""
    if unit == "year":
        key = F.year(day).alias("year")
    elif unit == "month":
        key = F.trunc(day, "month").alias("month")
    else:
        raise ValueError(f"unit must be 'year' or 'month', not {unit!r}")
    measures = [F.sum(c).alias(c) for c in sums] + [F.avg(c).alias(c) for c in means]
    name = "year" if unit == "year" else "month"
    return df.groupBy(key).agg(*measures).select(name, *sums, *means)


def binned_totals(df: DataFrame, value: str, edges: Sequence[float], sums: Sequence[str]) -> DataFrame:
    """Sum columns per half-open band of ``value``: below e1, [e1, e2), ..., [ek, above).

    Rows whose ``value`` is NULL are left out. Returns ``band_lo`` (NULL for the lowest band),
    ``band_hi`` (NULL for the top band), ``days`` (rows in the band) and the sums.
    """
    edges = [float(e) for e in edges]
    if any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError("band edges must be strictly ascending")
    v = F.col(value)
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for e in edges:
        lo = F.when(v >= F.lit(e), F.lit(e)).otherwise(lo)
    for e in reversed(edges):
        hi = F.when(v < F.lit(e), F.lit(e)).otherwise(hi)
    banded = df.filter(v.isNotNull()).select(lo.alias("band_lo"), hi.alias("band_hi"), *sums)
    return banded.groupBy("band_lo", "band_hi").agg(
        F.count(F.lit(1)).alias("days"), *[F.sum(c).alias(c) for c in sums])
