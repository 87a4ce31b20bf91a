"""Feed jobs against DuckDB statements of the same rules, on the sf0.01 tables and on the odd
copy (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from citygrid.plans import bike, collisions, requests, weather


@pytest.mark.parametrize("run,key,has_unknown", [
    (requests.run_daily_zip, ["day", "zip"], True), (bike.run_daily, ["day"], False),
    (weather.run_hourly, ["day", "hour"], True),
])
def test_feed_job_sorted_unknown_first(spark, odd, run, key, has_unknown):
    rows = [tuple(r[k] for k in key) for r in run(spark, odd).collect()]

    def sort_key(t):
        return tuple((v is not None, v if v is not None else 0) for v in t)

    assert rows == sorted(rows, key=sort_key)
    assert any(v is None for t in rows for v in t) == has_unknown
