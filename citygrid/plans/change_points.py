"""Days on which a daily feature moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.plans.panel import daily_city_panel, daily_feeds, feature_columns

MIN_DAYS = 28
MIN_SHARE = 0.02


def split_levels(values: np.ndarray, min_days: int, min_share: float) -> list[tuple[int, float]]:
    """``place, share`` of each split: where a new level begins, and its share of the sum of squares.

    The best split of a stretch is found from running sums. It stands if it explains at least
    ``min_share`` of the whole, and both parts are then searched alike.
    """
    total = ((values - values.mean()) ** 2).sum() if len(values) else 0.0
    sums = np.r_[0.0, np.cumsum(values)]
    found, open_ = [], [(0, len(values))]
    while open_ and total > 0:
        start, end = open_.pop()
        cuts = np.arange(start + min_days, end - min_days + 1)
        if not len(cuts):
            continue
        before, after = cuts - start, end - cuts
        step = (sums[cuts] - sums[start]) / before - (sums[end] - sums[cuts]) / after
        gains = step**2 * before * after / (end - start)
        best = int(np.argmax(gains >= gains.max() * (1 - 1e-9)))
        if gains[best] >= min_share * total:
            found.append((int(cuts[best]), float(gains[best] / total)))
            open_ += [(start, int(cuts[best])), (int(cuts[best]), end)]
    return sorted(found)


def change_points(panel: DataFrame, min_days: int = MIN_DAYS, min_share: float = MIN_SHARE) -> DataFrame:
    """``feature, day, share, mean_before, mean_after`` of every lasting change of a feature's level.

    Levels are those of the anomalies: values without the mean of their month and weekday.
    """
    def search(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        group = rows.to_pandas().sort_values("day")
        when = pd.to_datetime(group["day"]).dt
        values = group["value"].to_numpy()
        anomalies = (group["value"] - group.groupby([when.month, when.weekday])["value"].transform("mean")).to_numpy()
        if np.abs(anomalies).max() <= 1e-9 * np.abs(values).max():
            anomalies = anomalies[:0]
        splits = split_levels(anomalies, min_days, min_share)
        edges = [0, *(place for place, _ in splits), len(anomalies)]
        means = [anomalies[a:b].mean() for a, b in zip(edges, edges[1:])] if splits else []
        return pa.table({"feature": pa.array([key[0].as_py()] * len(splits), pa.string()),
                         "day": pa.array([group["day"].iloc[place] for place, _ in splits], pa.date32()),
                         "share": pa.array([share for _, share in splits], pa.float64()),
                         "mean_before": pa.array(means[:-1], pa.float64()), "mean_after": pa.array(means[1:], pa.float64())})

    columns = feature_columns(panel)
    long = panel.select("day", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])).alias("f"))
    return (long.select("day", "f.*").filter("value is not null").groupBy("feature")
            .applyInArrow(search, "feature string, day date, share double, mean_before double, mean_after double"))


def run(spark: SparkSession, location: str) -> DataFrame:
    """When did a feed's level change for good?"""
    return change_points(daily_city_panel(daily_feeds(spark, location)))
