"""Raw exports by position: tables written out as wide CSV lines must give their own jobs' results."""

import os
from collections import Counter
from datetime import date

import pytest
from citygrid.functions.csvline import csv_fields
from citygrid.plans import export_files, requests, taxi, wide_exports
from citygrid.sources.tables import read_csv_export, read_lines, read_raw
from citygrid.sources.schemas import WEATHER_READINGS
from pyspark.sql import functions as F


def as_lines(table, feed, export):
    """The table's rows as one export with a header, a repeated header, a blank and a cut line."""
    width = export.fields + 2
    at = {place: name for name, place in export.positions().items()}
    quoted = [F.concat(F.lit('"'), F.replace(F.coalesce(F.col(at[i]).cast("string"), F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))
              if i in at else F.lit("filler") for i in range(width)]
    rows = table.select(F.lit(feed).alias("source_file"), (F.monotonically_increasing_id() + 10).alias("line_no"),
                        F.lit(feed).alias("feed"), F.concat_ws(",", *quoted).alias("line"))
    odd = [(feed, 1, feed, "Some, header"), (feed, 5, feed, "Some, header"), (feed, 6, feed, ""), (feed, 7, feed, "a,b")]
    return rows.union(table.sparkSession.createDataFrame(odd, rows.schema))


@pytest.mark.parametrize("feed", list(wide_exports.EXPORTS))
def test_exports_give_the_results_of_their_tables(spark, data_dir, feed):
    export = wide_exports.EXPORTS[feed]
    table = read_raw(spark, os.path.join(data_dir, "sf0.001"), export.table)
    split = wide_exports.split_lines(as_lines(table, feed, export))
    rounded = lambda df: Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())
    assert rounded(export.job(wide_exports.landing_rows(split, feed))) == rounded(export.job(table))
    assert [r.line_no for r in wide_exports.short_lines(split).collect()] == [7]


def test_features_and_side_tables(spark, sf001, scratch_dir):
    lines = read_raw(spark, sf001, wide_exports.TABLE)
    got = wide_exports.export_features(lines, f"{scratch_dir}/out")
    keys = ["feed", "day", "hour", "year_label", "zip", "feature"]
    assert got.count() == got.select(keys).distinct().count() > 0
    assert {r.feed for r in got.select("feed").distinct().collect()} == set(wide_exports.EXPORTS)
    invalid = wide_exports.invalid_lines(lines)
    short = spark.read.parquet(f"{scratch_dir}/out/short_lines")
    assert short.count() == invalid.filter("reason = 'short'").count() > 0
    assert invalid.filter("reason = 'bad_date'").count() > 0
    assert spark.read.option("header", "true").csv(f"{scratch_dir}/out/bike").count() == got.filter("feed = 'bike'").select("day").distinct().count()


@pytest.mark.parametrize("block_bytes", ["900", "128m"])
def test_text_files_become_numbered_lines(spark, scratch_dir, block_bytes):
    many = "\n".join(f"row {i} {'x' * (i % 90)}\r" for i in range(400)) + "\n"
    texts = {"a.csv": "h\n1\n\n2\n", "b.csv": "h\r\n3", "c.csv": "", "d e+1%.csv": many, "f.csv": "\n\n", "g.csv": " \u2028\u0085 é\n"}
    for name, text in texts.items():
        with open(f"{scratch_dir}/{name}", "w", newline="") as out:
            out.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        got = Counter(tuple(r) for r in read_lines(spark, scratch_dir).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == Counter((name, i + 1, line) for name, text in texts.items()
                          for i, line in enumerate(text.removesuffix("\n").split("\n") if text else []))


def test_taxi_job_on_files_of_two_layouts(spark, scratch_dir):
    # Made-up trips: one over midnight, one without seconds that count, in a 17- and an 18-field file.
    files = {"new.csv": ("v,p,d", 17, 10, 13, "2015-01-02 23:00:50,2015-01-02 23:12:10,1,2.0", "10.0", "1.0"),
             "old.csv": ("V,P,D", 18, 12, 15, "2015-01-02 23:50:00,2015-01-03 00:10:00,3,4.0", "20.0", "3.0")}
    os.makedirs(f"{scratch_dir}/in")
    for name, (header, width, fare_at, tip_at, trip, fare, tip) in files.items():
        fields = ["1", *trip.split(","), *[""] * (width - 5)]
        fields[fare_at], fields[tip_at] = fare, tip
        with open(f"{scratch_dir}/in/{name}", "w") as out:
            out.write("\n".join([header, "", ",".join(fields), header, "cut,off"]) + "\n")
    got = export_files.write_from_files(spark, "taxi", f"{scratch_dir}/in", f"{scratch_dir}/out").collect()
    assert [tuple(r) for r in got] == [(date(2015, 1, 2), 23, 32, 16, 4, 2, 6, 3, 30, 15, 4, 2)]
    assert spark.read.option("header", "true").csv(f"{scratch_dir}/out").count() == 1
    rejected = spark.read.parquet(f"{scratch_dir}/out_rejected").select("source_file", "line_no", "reason").collect()
    assert {tuple(r) for r in rejected} == {("new.csv", 5, "short"), ("old.csv", 5, "short")}


@pytest.mark.parametrize("feed", ["taxi", "bike"])
def test_lines_are_numbered_and_headers_found_once_per_feed(spark, scratch_dir, monkeypatch, feed):
    os.makedirs(f"{scratch_dir}/in")
    # Made-up lines: repeated ones, blanks, a repeated header, an empty file and one of a header alone.
    for name, text in {"a.csv": "h\n\nx,1\nx,1\nh\n", "b.csv": "x,1\nh\n", "c.csv": "", "d.csv": "h\n"}.items():
        with open(f"{scratch_dir}/in/{name}", "w") as out:
            out.write(text)
    plans, searches = [], []
    job, search = export_files.features_and_rejects, taxi._headers
    monkeypatch.setattr(export_files, "features_and_rejects", lambda lines, feed: plans.append(lines) or job(lines, feed))
    monkeypatch.setattr(taxi, "_headers", lambda lines: searches.append(lines) or search(lines))
    assert export_files.write_from_files(spark, feed, f"{scratch_dir}/in", f"{scratch_dir}/out").count() == 0
    rejected = spark.read.parquet(f"{scratch_dir}/out_rejected").select("source_file", "line_no", "line", "reason")
    assert Counter(map(tuple, rejected.collect())) == Counter(
        [("a.csv", 3, "x,1", "short"), ("a.csv", 4, "x,1", "short"), ("b.csv", 2, "h", "short")])
    assert len(searches) == 1
    assert "Exchange" not in plans[0]._jdf.queryExecution().executedPlan().toString()


def test_very_long_quoted_fields_split(spark):
    line = 'a,"' + 'x,""' * 50_000 + '",b'
    fields = spark.createDataFrame([(line,)], "line string").select(csv_fields("line").alias("f")).first().f
    assert fields == ["a", 'x,"' * 50_000, "b"]


def test_reordered_export_fails(spark, scratch_dir):
    names = WEATHER_READINGS.names
    for folder, header in (("good", [n.upper() for n in names]), ("bad", names[::-1])):
        os.makedirs(f"{scratch_dir}/{folder}")
        with open(f"{scratch_dir}/{folder}/x.csv", "w") as out:
            out.write("\n".join([",".join(header), "20150101,51,1,2,3,4,s", ",".join(header)]) + "\n")
    assert read_csv_export(spark, f"{scratch_dir}/good", WEATHER_READINGS).count() == 1
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_export(spark, f"{scratch_dir}/bad", WEATHER_READINGS).collect()


def test_resolution_hours(spark):
    rows = [("01/02/2015 12:00:00 AM", "01/02/2015 12:30:00 PM", "1"), ("01/02/2015 01:00:00 pm", "01/02/2015 12:00:00 PM", "1"),
            ("01/02/2015 01:00:00 AM", None, "1"), ("01/02/2015 01:00:00 AM", "1/2/2015 01:00:00 AM", "1"),
            ("01/02/2015 01:00:00 AM", "01/02/2015 13:00:00 PM", "1")]
    got = requests.resolution_hours(spark.createDataFrame(rows, "created_date string, closed_date string, incident_zip string")).first()
    assert tuple(got) == (date(2015, 1, 2), "1", 5, 2, 5.75, 5.75)
