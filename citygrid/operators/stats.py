"""Statistics over aligned panels: Pearson correlation, min-max scaling, ranking and line fits.

Correlation uses pairwise deletion: each pair of columns is measured over the rows where both are
present. A panel is stacked into long ``(a, b, x, y)`` rows, one per pair and panel row, and
grouped by pair with Spark's ``regr_*`` aggregates, which are numerically stable (Welford-style
partial merges) and give exact zero for a constant column instead of a division error. The stack
grows with panel rows x pairs; panel rows are calendar units (days, hours or year x zip), so the
cost stays bounded however large the raw feeds become.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def all_pairs(columns: Sequence[str], ordered: bool = False, with_self: bool = False) -> list[tuple[str, str]]:
    """Column pairs: unordered with ``a < b`` in byte order, or every ordered pair."""
    if ordered:
        return [(a, b) for a in columns for b in columns if with_self or a != b]
    ordered_names = sorted(columns, key=lambda s: s.encode("utf-8"))
    return list(combinations(ordered_names, 2))


def cross_pairs(left: Sequence[str], right: Sequence[str]) -> list[tuple[str, str]]:
    """Every pair (a, b) with a from ``left`` and b from ``right``."""
    return [(a, b) for a in left for b in right]


def _long_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()) -> DataFrame:
    """``(*by, pair, x, y)`` rows: one per pair and input row; ``pair`` indexes ``pairs``.

    The pair list is one constant array of column positions, so the plan stays small however
    many pairs there are; each row's values are gathered once into an array and indexed. Pairs
    are keyed by an integer so the aggregation hashes ints, not names.
    """
    names = sorted({c for pair in pairs for c in pair}, key=lambda s: s.encode("utf-8"))
    position = {c: i + 1 for i, c in enumerate(names)}
    values = F.array(*[F.col(c).cast("double") for c in names])
    pair_list = F.expr("array(" + ",".join(f"array({position[a]}, {position[b]})" for a, b in pairs) + ")")
    long = df.select(*by, values.alias("_v"), F.posexplode(pair_list).alias("pair", "_p"))
    return long.select(*by, "pair", F.element_at("_v", F.col("_p")[0]).alias("x"),
                       F.element_at("_v", F.col("_p")[1]).alias("y"))


def _text_array(items: Sequence[str]) -> Column:
    """A constant array of strings, built as one SQL expression (one call into the JVM)."""
    quoted = ["'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'" for s in items]
    return F.expr("array(" + ",".join(quoted) + ")")


def _pair_names(pairs: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    firsts = _text_array([a for a, _ in pairs])
    seconds = _text_array([b for _, b in pairs])
    return (F.element_at(firsts, F.col("pair") + 1).alias("a"),
            F.element_at(seconds, F.col("pair") + 1).alias("b"))


def long_rows(df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()) -> DataFrame:
    """``(*by, a, b, x, y)``: each row's values of each pair of columns."""
    return _long_pairs(df, pairs, by).select(*by, *_pair_names(pairs), "x", "y")


def r_from_moments(n: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    defined = (n >= 2) & (sxx > 0) & (syy > 0)
    r = sxy / (F.sqrt(sxx) * F.sqrt(syy))
    return F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pairwise_moments(df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()) -> DataFrame:
    """Per pair: n and the centred sums sxx, syy, sxy plus means, over rows where both are present.

    With ``by``, the same for each combination of these columns apart.
    """
    moments = _long_pairs(df, pairs, by).groupBy(*by, "pair").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_avgx("y", "x").alias("mean_x"),
        F.regr_avgy("y", "x").alias("mean_y"))
    return moments.select(*by, *_pair_names(pairs), "n", "sxx", "syy", "sxy", "mean_x", "mean_y")


def seasonal_correlation(df: DataFrame, pairs: Sequence[tuple[str, str]], season: Sequence[str],
                         tolerance: float = 1e-9) -> DataFrame:
    """``(a, b, r_anomaly)``: correlation after taking each column's mean per season off its values.

    Means are over the rows where both columns are present. Anomalies sum to zero within a season,
    so their centred sums are those of the seasons added up. Anomalies that differ by no more than
    ``tolerance`` times the column's greatest absolute value count as constant.
    """
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    sides = [(v, F.when(both, F.col(v))) for v in "xy"]
    seasons = _long_pairs(df, pairs, season).groupBy(*season, "pair").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        *[f(c).alias(f"{name}_{v}") for v, c in sides for name, f in (("lo", F.min), ("hi", F.max), ("mean", F.avg))],
        *[F.max(F.abs(F.col(v))).alias(f"size_{v}") for v in "xy"])

    def varies(v: str) -> Column:
        spread = F.max(F.col(f"hi_{v}") - F.col(f"mean_{v}")) - F.min(F.col(f"lo_{v}") - F.col(f"mean_{v}"))
        return spread > tolerance * F.max(f"size_{v}")

    r = F.when(varies("x") & varies("y"), r_from_moments(*[F.sum(c) for c in ("n", "sxx", "syy", "sxy")]))
    return seasons.groupBy("pair").agg(r.alias("r_anomaly")).select(*_pair_names(pairs), "r_anomaly")


def rank_correlation(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``(a, b, n, rho, r)``: correlation of ranks, and of values, over the rows where both are present.

    Each pair ranks its own rows. Values equal to nine decimals share the mean of their ranks. The
    windows hold one pair's rows each, so a pair never waits for another.
    """
    both = _long_pairs(df, pairs).filter("x is not null and y is not null")

    def mean_rank(v: str) -> Column:
        tied = Window.partitionBy("pair", F.round(v, 9))
        return F.rank().over(Window.partitionBy("pair").orderBy(F.round(v, 9))) + (F.count("*").over(tied) - 1) / 2

    ranks = both.select("pair", "x", "y", mean_rank("x").alias("rx"), mean_rank("y").alias("ry"))
    moments = [(f(*sides)) for sides in (("ry", "rx"), ("y", "x")) for f in (F.regr_sxx, F.regr_syy, F.regr_sxy)]
    found = ranks.groupBy("pair").agg(F.count("*").alias("n"), r_from_moments(F.count("*"), *moments[:3]).alias("rho"),
                                      r_from_moments(F.count("*"), *moments[3:]).alias("r"))
    # A pair that is never present together has no rows above.
    every = df.sparkSession.range(len(pairs)).select(F.col("id").cast("int").alias("pair"))
    return (every.join(found, "pair", "left")
            .select(*_pair_names(pairs), F.coalesce("n", F.lit(0)).cast("long").alias("n"), "rho", "r"))


def adjusted_correlation(df: DataFrame, pairs: Sequence[tuple[str, str]], controls: Sequence[str],
                         tolerance: float = 1e-9) -> DataFrame:
    """``(a, b, n, r, r_adjusted)`` over the rows where the pair and all controls are present.

    ``r_adjusted`` correlates what a least-squares fit by a constant and the controls leaves of each
    side. It is NULL when less than ``tolerance`` of a side's sum of squares is left.
    """
    held = F.array(*[F.col(c).cast("double") for c in controls])
    rows = (_long_pairs(df.withColumn("held", held), pairs, ["held"])
            .filter("x is not null and y is not null and not exists(held, v -> v is null)"))

    def adjusted(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        sides = np.stack([group["x"].to_numpy(), group["y"].to_numpy()], 1)
        sides = sides - sides.mean(0)
        fit = group["held"].combine_chunks().flatten().to_numpy().reshape(len(sides), -1)
        fit = fit - fit.mean(0)
        fit = fit / np.maximum(np.abs(fit).max(0, initial=0), np.finfo(float).tiny)
        left = sides - fit @ np.linalg.lstsq(fit, sides, rcond=1e-10)[0]
        squares, rest = (sides**2).sum(0), (left**2).sum(0)
        constant = len(sides) < 2 or (np.ptp(group["x"].to_numpy()) == 0) or (np.ptp(group["y"].to_numpy()) == 0)
        r = None if constant else float(np.clip(sides[:, 0] @ sides[:, 1] / np.sqrt(squares.prod()), -1, 1))
        explained = constant or (rest < tolerance * squares).any()
        r_adjusted = None if explained else float(np.clip(left[:, 0] @ left[:, 1] / np.sqrt(rest.prod()), -1, 1))
        return pa.table({"pair": pa.array([key[0].as_py()], pa.int32()), "n": pa.array([len(sides)], pa.int64()),
                         "r": pa.array([r], pa.float64()), "r_adjusted": pa.array([r_adjusted], pa.float64())})

    found = rows.groupBy("pair").applyInArrow(adjusted, "pair int, n long, r double, r_adjusted double")
    every = df.sparkSession.range(len(pairs)).select(F.col("id").cast("int").alias("pair"))
    return (every.join(found, "pair", "left")
            .select(*_pair_names(pairs), F.coalesce("n", F.lit(0)).cast("long").alias("n"), "r", "r_adjusted"))


def pairwise_correlation(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Long correlation table ``(a, b, n bigint, r double)``.

    r is NULL when n < 2 or either column has zero variance over the pair's rows; it is clipped
    to [-1, 1] against rounding.
    """
    m = pairwise_moments(df, pairs)
    return m.select("a", "b", F.col("n").cast("long").alias("n"),
                    r_from_moments(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")).alias("r"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All ordered pairs of ``columns``, a column with itself included."""
    return pairwise_correlation(df, all_pairs(columns, ordered=True, with_self=True))


def pivot_matrix(long: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Square labelled form of a long correlation table: one row per column, in the given order."""
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("a"))
    wide = long.groupBy("a").pivot("b", list(columns)).agg(F.first("r"))
    return (wide.withColumn("_order", order).orderBy("_order").drop("_order")
            .withColumnRenamed("a", "feature"))


def minmax_normalize(df: DataFrame, columns: Sequence[str], suffix: str = "") -> DataFrame:
    """Scale columns to [0, 1] as ``(x - lo) / (hi - lo)`` over all rows of ``df``.

    lo and hi of every column come from one global aggregate, attached to each row as a single
    struct-valued scalar subquery: it runs once, no row moves to a single partition (as an
    unpartitioned window would) and nothing is collected by hand. NULL stays NULL; a column with
    hi equal to lo, or all NULL, becomes NULL in every row. With a ``suffix`` the scaled columns
    are added beside the originals instead of replacing them.
    """
    bounds = df.agg(F.struct(*[F.min(c).cast("double").alias(f"lo_{i}") for i, c in enumerate(columns)],
                             *[F.max(c).cast("double").alias(f"hi_{i}") for i, c in enumerate(columns)])
                    .alias("s")).scalar()
    with_bounds = df.select("*", bounds.alias("_bounds"))
    scaled = {}
    for i, c in enumerate(columns):
        lo, hi = F.col(f"_bounds.lo_{i}"), F.col(f"_bounds.hi_{i}")
        x = F.col(c).cast("double")
        scaled[f"{c}{suffix}"] = F.when(hi > lo, (x - lo) / (hi - lo))
    if suffix:
        return with_bounds.select(*[F.col(c) for c in df.columns],
                                  *[v.alias(k) for k, v in scaled.items()])
    return with_bounds.select(*[scaled[c].alias(c) if c in scaled else F.col(c) for c in df.columns])


def top_pairs(corr: DataFrame, min_abs_r: float, k: int) -> DataFrame:
    """The k strongest pairs by |r| (rounded to nine decimals) descending, then a, b ascending.

    A top-k report: only pairs with a defined r and ``|r| >= min_abs_r`` qualify.
    """
    ranked = (corr.filter(F.col("r").isNotNull() & (F.abs("r") >= F.lit(min_abs_r)))
              .withColumn("_key", F.round(F.abs("r"), 9)))
    order = [F.col("_key").desc(), F.col("a").asc(), F.col("b").asc()]
    top = ranked.orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit, never over the whole table.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "a", "b", "n", "r")


def linear_fit(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Ordinary least squares line of b on a per pair: ``(a, b, n, slope, intercept)``.

    Over the rows where both are present: slope = cov(a, b) / var(a) and
    intercept = mean(b) - slope * mean(a); both NULL when var(a) is zero.
    """
    m = pairwise_moments(df, pairs)
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    return m.select("a", "b", F.col("n").cast("long").alias("n"), slope.alias("slope"),
                    (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"))
