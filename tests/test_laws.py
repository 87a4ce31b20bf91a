"""Laws the outputs must keep whatever the data: partitioning does not change results, roll-ups
keep sums, panels have one row per key, correlation matrices are symmetric."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from citygrid.plans import analyses, collisions, requests, taxi


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()),
                  key=repr)


def test_results_ignore_partitioning(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = (_rows(requests.run_daily_zip(spark, odd)), _rows(taxi.run_hourly(spark, odd)))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = (_rows(requests.run_daily_zip(spark, odd)), _rows(taxi.run_hourly(spark, odd)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_rollup_keeps_sums(spark, odd):
    by_zip = collisions.run_daily_zip(spark, odd)
    city = collisions.run_daily_city(spark, odd)
    zip_sums = by_zip.agg(*[F.sum(c).alias(c) for c in collisions.FEATURES]).collect()[0]
    city_sums = city.agg(*[F.sum(c).alias(c) for c in collisions.FEATURES]).collect()[0]
    assert zip_sums == city_sums
    zip_city = requests.run_daily_zip(spark, odd).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in requests.BOROUGH_FEATURES])
    city_boroughs = requests.run_daily_city(spark, odd).select("day", *requests.BOROUGH_FEATURES)
    assert _rows(zip_city) == _rows(city_boroughs)


def test_correlation_matrix_symmetric(spark, odd):
    got = {(r.a, r.b): (r.n, r.r) for r in analyses.run_property_income_corr(spark, odd).collect()}
    assert len(got) == 169
    for (a, b), (n, r) in got.items():
        assert got[(b, a)][0] == n
        if r is None:
            assert got[(b, a)][1] is None
            continue
        assert abs(r) <= 1.0 and math.isclose(r, got[(b, a)][1], abs_tol=1e-12)
        if a == b:
            assert math.isclose(r, 1.0, abs_tol=1e-12)


def test_decoding_exported_keys_returns_their_rows(spark, odd):
    from citygrid.functions.keys import day_zip_key, legacy_hour_key
    from citygrid.plans import exports

    day_zip = collisions.run_daily_zip(spark, odd).select("day", "zip")
    encoded = day_zip.select(F.col("day").alias("d"), F.col("zip").alias("z"),
                             day_zip_key("day", "zip").alias("key"))
    back = exports.decode_keys(encoded.select("key")).join(encoded, "key").collect()
    assert len(back) == day_zip.count()
    assert all(r.day == r.d and r.zip == r.z and r.hour is None for r in back)
    hourly = taxi.run_hourly(spark, odd).select("day", "hour")
    keys = hourly.select("day", "hour", legacy_hour_key("day", "hour").alias("key"))
    got = exports.decode_keys(keys.select("key")).join(keys.withColumnRenamed("day", "d")
                                                       .withColumnRenamed("hour", "h"), "key")
    assert got.filter((F.col("day") != F.col("d")) | (F.col("hour") != F.col("h"))
                      | F.col("zip").isNotNull()).count() == 0
    assert got.count() == hourly.count()
