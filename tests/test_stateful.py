"""Sinks, the feed-job command, incremental merges, streams and the feature store."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from citygrid.jobs import run_feed_job
from citygrid.operators.sql import sql_over
from citygrid.plans import collisions, incremental, requests, store, taxi, weather
from citygrid.sources.sinks import write_features
from citygrid.sources.schemas import RAW_TABLES
from citygrid.sources.tables import read_raw, read_table
from citygrid.streaming import collisions as collisions_stream
from citygrid.streaming import requests as requests_stream
from citygrid.streaming import taxi as taxi_stream


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()),
                  key=str)


def test_feed_job_writes_headed_sorted_csv_and_refuses_existing(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "crime")
    run_feed_job(spark, "crime", odd, out)
    back = spark.read.option("header", "true").csv(out)
    assert back.columns[:3] == ["day", "PREM_TYP_DESC", "JURIS_DESC"]
    days = [r.day for r in back.collect()]
    assert days[0] is None and days[1:] == sorted(days[1:])
    with pytest.raises(Exception):
        run_feed_job(spark, "crime", odd, out)
    run_feed_job(spark, "crime", odd, out, overwrite=True)


def test_feature_csv_reads_back_as_table_and_sql(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "weather.csv")
    write_features(weather.run_hourly(spark, odd), out)
    table = read_table(spark, out)
    assert dict(table.dtypes)["mean_Temp"] == "double" and dict(table.dtypes)["hour"] == "int"
    busiest = sql_over(table, "weather_hourly", "SELECT count(*) AS n FROM weather_hourly WHERE hour = 12")
    assert busiest.collect()[0].n == weather.run_hourly(spark, odd).filter("hour = 12").count()


def test_csv_export_round_trip(spark, odd, scratch_dir):
    # A CSV export of the bike table with its header repeated in the middle reads back whole.
    bikes = read_raw(spark, odd, "bike_trips")
    header = spark.createDataFrame([tuple(f.name for f in RAW_TABLES["bike_trips"].fields)],
                                   bikes.schema.simpleString().replace("double", "string"))
    as_text = bikes.select([F.col(c).cast("string") for c in bikes.columns])
    path = os.path.join(scratch_dir, "bikes.csv")
    as_text.unionByName(header).unionByName(as_text.limit(0)).coalesce(1).write.option(
        "header", "true").option("escape", '"').csv(path)
    back = read_raw(spark, path, "bike_trips")
    assert back.count() == bikes.count()
    # CSV has no NULL: empty and missing fields both read back as NULL.
    blank_as_null = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("start_time", "end_station_name")]
    assert _rows(back.select(*blank_as_null)) == _rows(bikes.select(*blank_as_null))


def test_incremental_rerun_and_equivalence(spark, odd, scratch_dir):
    raw = read_raw(spark, odd, "service_requests")
    root = os.path.join(scratch_dir, "table")
    times = sorted(r[0] for r in raw.select("ingested_at").distinct().collect())
    first, last = times[len(times) // 3], times[-1]
    v1 = incremental.merge_run(spark, raw, root, first)
    assert incremental.merge_run(spark, raw, root, first) == v1
    partial = requests.daily_zip(raw.filter(F.col("ingested_at") <= F.lit(first.isoformat(sep=" ")).cast("timestamp_ntz")))
    assert _rows(incremental.current_table(spark, root)) == _rows(partial)
    incremental.merge_run(spark, raw, root, last)
    assert _rows(incremental.current_table(spark, root)) == _rows(requests.daily_zip(raw))


def _land(df, order, folder, slices, first_slice=0):
    """Land ``df`` as ordered slice files: one range-partitioned write, then each part in turn."""
    staging = f"{folder.rstrip('/')}-staging-{first_slice}"
    df.repartitionByRange(slices, *order).sortWithinPartitions(*order).write.parquet(staging)
    parts = sorted(glob.glob(os.path.join(staging, "*.parquet")))
    for i, part in enumerate(parts):
        df.sparkSession.read.parquet(part).write.parquet(os.path.join(folder, f"slice={first_slice + i:05d}"))


def test_taxi_stream_restart_counts_once(spark, odd, scratch_dir):
    lines = read_raw(spark, odd, "taxi_lines")
    landing, state, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "state", "ckpt"))
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    half = files[len(files) // 2]
    _land(lines.filter(F.col("source_file") < half), ["source_file", "line_no"], landing, 3)
    taxi_stream.run(spark, landing, state, ckpt)
    # A restart with nothing new changes nothing; then the rest lands and is picked up.
    taxi_stream.run(spark, landing, state, ckpt)
    _land(lines.filter(F.col("source_file") >= half), ["source_file", "line_no"], landing, 3, first_slice=3)
    got = taxi_stream.run(spark, landing, state, ckpt)
    assert _rows(got) == _rows(taxi.run_hourly(spark, odd))


def test_collisions_stream_restart_and_replay(spark, odd, scratch_dir):
    raw = read_raw(spark, odd, "collisions")
    landing, state, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "state", "ckpt"))
    times = sorted(r[0] for r in raw.select("ingested_at").distinct().collect())
    cut = F.lit(times[len(times) // 2].isoformat(sep=" ")).cast("timestamp_ntz")
    _land(raw.filter(F.col("ingested_at") < cut), ["ingested_at"], landing, 2)
    collisions_stream.run(spark, landing, state, ckpt)
    _land(raw.filter(F.col("ingested_at") >= cut), ["ingested_at"], landing, 2, first_slice=2)
    got = collisions_stream.run(spark, landing, state, ckpt)
    expected = _rows(collisions.run_daily_zip_latest(spark, odd))
    assert _rows(got) == expected
    # A micro-batch replayed after a failure is not applied twice.
    collisions.merge_into(spark, state, raw.filter(F.col("ingested_at") >= cut))
    assert _rows(collisions_stream.totals_table(spark, state)) == expected
    conflicts = collisions.run_upsert_conflicts(spark, odd)
    assert _rows(collisions_stream.conflicts_table(spark, state)) == _rows(conflicts)


def test_replayed_batches_count_once(spark, odd, scratch_dir):
    lines, rows = read_raw(spark, odd, "taxi_lines"), read_raw(spark, odd, "service_requests")
    for _ in range(2):
        taxi_stream.add_batch(spark, f"{scratch_dir}/taxi", lines, 0)
        requests_stream.add_batch(f"{scratch_dir}/requests", rows, 0, dt.timedelta(days=5000))
    assert _rows(taxi_stream.hourly_table(spark, f"{scratch_dir}/taxi")) == _rows(taxi.run_hourly(spark, odd))
    assert _rows(requests_stream.features_table(spark, f"{scratch_dir}/requests")) == _rows(requests.daily_zip(rows))


def test_requests_stream_quarantines_late_rows(spark, scratch_dir):
    # Made-up rows: one on time, one landing 5 days after its day, one with an unreadable day.
    base = {f.name: None for f in RAW_TABLES["service_requests"].fields}
    rows = [dict(base, request_id=1, created_date="01/02/2015 10:00:00 AM", agency="A", agency_name="a",
                 complaint_type="C", incident_zip="10001", borough="BRONX",
                 ingested_at=dt.datetime(2015, 1, 3, 1)),
            dict(base, request_id=2, created_date="01/02/2015 11:00:00 AM", agency="B", agency_name="b",
                 complaint_type="C", incident_zip="10001", borough="BRONX",
                 ingested_at=dt.datetime(2015, 1, 8, 1)),
            dict(base, request_id=3, created_date="garbage", agency="A", agency_name="a",
                 complaint_type="C", incident_zip="10001", borough="BRONX",
                 ingested_at=dt.datetime(2015, 2, 8, 1))]
    schema = RAW_TABLES["service_requests"]
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    landing, state, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "state", "ckpt"))
    _land(df, ["ingested_at"], landing, 3)
    got = {(r.day, r.zip): r for r in requests_stream.run(spark, landing, state, ckpt,
                                                            lateness=dt.timedelta(hours=72)).collect()}
    assert got[(dt.date(2015, 1, 2), "10001")].cont_AgencyName == 1
    assert got[(None, "10001")].cont_BRONX == 1
    late = requests_stream.quarantine_table(spark, state).collect()
    assert [(r.request_id, r.late_by_seconds) for r in late] == [(2, 5 * 86400 + 3600)]


def test_feature_store_resumes(spark, odd, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    first = {r.feed: r for r in store.build(spark, odd, root).collect()}
    assert all(r.status == "built" for r in first.values()) and len(first) == 7
    # Simulate a stop before the weather feed finished: its completion marker is missing.
    os.remove(os.path.join(root, "weather", "_SUCCESS"))
    again = {r.feed: r for r in store.build(spark, odd, root).collect()}
    assert again["weather"].status == "built" and again["crime"].status == "kept"
    assert {f: r.rows for f, r in again.items()} == {f: r.rows for f, r in first.items()}
    assert glob.glob(os.path.join(root, "taxi", "*.parquet"))


def test_output_jobs(spark, odd, scratch_dir):
    from citygrid.jobs import run_job

    keys = os.path.join(scratch_dir, "keys")
    run_job(spark, "collisions-keys", odd, keys)
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(keys, "*.csv"))))
    assert text.startswith("key,TOTAL_PER_I") and '"2015,' in text

    report = os.path.join(scratch_dir, "report")
    run_job(spark, "collisions-report", odd, report)
    lines = [ln for p in glob.glob(os.path.join(report, "part-*")) for ln in open(p).read().splitlines()]
    assert len(lines) == collisions.run_daily_zip(spark, odd).count() and all("\t" in ln for ln in lines)

    matrix = os.path.join(scratch_dir, "matrix")
    run_job(spark, "income-matrix", odd, matrix)
    parts = glob.glob(os.path.join(matrix, "*.csv"))
    assert len(parts) == 1
    rows = open(parts[0]).read().splitlines()
    assert rows[0].split(",")[:2] == ["feature", "build_cls"] and len(rows) == 14
    assert [r.split(",")[0] for r in rows[1:3]] == ["build_cls", "tax_cls"]

    trips = os.path.join(scratch_dir, "trips")
    run_job(spark, "taxi-trips", odd, trips)
    assert spark.read.parquet(trips).count() + spark.read.parquet(trips + "_invalid").count() == \
        taxi.run_data_lines(spark, odd).count()

    validation = os.path.join(scratch_dir, "validation")
    run_job(spark, "quality", odd, validation)
    run_job(spark, "quality", odd, validation)
    runs = spark.read.parquet(validation)
    assert runs.select("run_id").distinct().count() == 2 and runs.count() == 14


def test_requests_stream_restart_matches_on_time_rows(spark, odd, scratch_dir):
    raw = read_raw(spark, odd, "service_requests")
    landing, state, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "state", "ckpt"))
    times = sorted(r[0] for r in raw.select("ingested_at").distinct().collect())
    cut = F.lit(times[len(times) // 2].isoformat(sep=" ")).cast("timestamp_ntz")
    _land(raw.filter(F.col("ingested_at") < cut), ["ingested_at"], landing, 3)
    requests_stream.run(spark, landing, state, ckpt, lateness=dt.timedelta(hours=72))
    _land(raw.filter(F.col("ingested_at") >= cut), ["ingested_at"], landing, 3, first_slice=3)
    got = requests_stream.run(spark, landing, state, ckpt, lateness=dt.timedelta(hours=72))
    day_end = F.date_add(F.try_to_date(F.substring("created_date", 1, 10), "MM/dd/yyyy"), 1)
    late = day_end.isNotNull() & (
        F.timestamp_diff("SECOND", day_end.cast("timestamp_ntz"), F.col("ingested_at")) > 72 * 3600)
    assert _rows(got) == _rows(requests.daily_zip(raw.filter(~late)))
    quarantined = requests_stream.quarantine_table(spark, state)
    assert quarantined.count() == raw.filter(late).count()


def test_raw_csv_export_quotes_headers_and_blank_lines(spark, scratch_dir):
    # A made-up two-row request export: quoted comma, doubled quotes, repeated header, blank line.
    names = RAW_TABLES["service_requests"].fieldNames()
    header = ",".join(names)

    def row(rid, descriptor):
        values = {n: "" for n in names}
        values.update(request_id=str(rid), created_date="01/02/2015 10:00:00 AM", agency="NYPD",
                      agency_name="Police", complaint_type="Noise", descriptor=descriptor,
                      incident_zip="10001", borough="BRONX", ingested_at="2015-01-02 12:00:00")
        return ",".join(values[n] for n in names)

    text = "\n".join([header, row(1, '"Loud, ""late"" music"'), header, "", row(2, "Plain")]) + "\n"
    path = os.path.join(scratch_dir, "requests.csv")
    with open(path, "w") as f:
        f.write(text)
    got = {r.request_id: r for r in read_raw(spark, path, "service_requests").collect()}
    assert set(got) == {1, 2}
    assert got[1].descriptor == 'Loud, "late" music' and got[2].descriptor == "Plain"
    assert str(got[1].ingested_at) == "2015-01-02 12:00:00"
    features = requests.daily_zip(read_raw(spark, path, "service_requests")).collect()
    assert [(r.zip, r.cont_Descriptor, r.cont_BRONX) for r in features] == [("10001", 2, 2)]
