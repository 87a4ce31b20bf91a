"""Which links between feeds could be chance? Block permutation with controlled false discoveries."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygrid.operators.stats import long_rows
from citygrid.plans.panel import daily_city_panel, daily_feeds
from citygrid.plans.relations import cross_feed_pairs, deseasonalised_correlation
from citygrid.session import materialize

BLOCK_DAYS = 28
SHUFFLES = 9_999
SEED = 42


def chance_of_link(a: np.ndarray, b: np.ndarray, block: int, shuffles: int, seed: int) -> float:
    """How often b's runs of ``block`` days, in random order, correlate with a at least as strongly.

    ``a`` and ``b`` are centred and in date order. Shuffling moves whole runs, so it keeps the
    persistence from day to day; a shorter last run stays. Every order is a sum of products of runs,
    which are computed once.
    """
    runs = len(a) // block
    whole = runs * block
    products = a[:whole].reshape(runs, block) @ b[:whole].reshape(runs, block).T
    rest, size = a[whole:] @ b[whole:], np.sqrt((a @ a) * (b @ b))
    least, hits = np.round(abs(products.trace() + rest) / size, 9), 0
    rng = np.random.default_rng(seed)
    for start in range(0, shuffles, 1000):
        orders = rng.permuted(np.tile(np.arange(runs), (min(1000, shuffles - start), 1)), axis=1)
        found = products[np.arange(runs), orders].sum(1) + rest
        hits += int((np.round(np.abs(found) / size, 9) >= least).sum())
    return (hits + 1) / (shuffles + 1)


def pair_significance(panel: DataFrame, block: int = BLOCK_DAYS, shuffles: int = SHUFFLES, seed: int = SEED) -> DataFrame:
    """``a, b, n, r_anomaly, p, q`` for each cross-feed pair whose seasonal anomalies correlate.

    ``p`` is the chance of so strong a link under block permutation, ``q`` the share of false
    discoveries among all pairs with a ``p`` up to this one.
    """
    panel = materialize(panel)
    pairs = cross_feed_pairs(panel)
    linked = materialize(deseasonalised_correlation(panel).filter("r_anomaly is not null").select("a", "b", "n", "r_anomaly"))

    def chance(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        days = group.select(["day", "x", "y"]).to_pandas().sort_values("day")
        when = pd.to_datetime(days["day"]).dt
        values = days[["x", "y"]] - days.groupby([when.month, when.weekday])[["x", "y"]].transform("mean")
        p = chance_of_link(*(values - values.mean()).to_numpy().T, block, shuffles, seed)
        return pa.table({"a": [key[0].as_py()], "b": [key[1].as_py()], "p": [p]})

    both = long_rows(panel, pairs, ["day"]).filter("x is not null and y is not null").join(F.broadcast(linked), ["a", "b"], "left_semi")
    tested = materialize(both.groupBy("a", "b").applyInArrow(chance, "a string, b string, p double"))
    # One row per distinct p: a few thousand at most, since p counts shuffles.
    levels = tested.groupBy("p").agg(F.count("*").alias("pairs"))
    up_to, from_here = Window.orderBy("p"), Window.orderBy(F.desc("p"))
    rates = (levels.withColumn("rate", F.col("p") * tested.count() / F.sum("pairs").over(up_to))
             .select("p", F.min("rate").over(from_here).alias("q")))
    return linked.join(tested, ["a", "b"]).join(rates, "p").select("a", "b", "n", "r_anomaly", "p", "q")


def run(spark: SparkSession, location: str) -> DataFrame:
    """Which links between feeds are more than chance?"""
    return pair_significance(daily_city_panel(daily_feeds(spark, location)))
