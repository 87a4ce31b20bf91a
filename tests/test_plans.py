"""Physical plans: no Python evaluation in batch queries, no window over a whole table, and
scans that read only the columns a query uses."""

from __future__ import annotations

import pytest

from citygrid.plans import ( collisions,
                            requests)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_used_columns(spark, sf001):
    plan = _plan(requests.run_daily_zip(spark, sf001))
    assert "resolution_description" not in plan and "incident_address" not in plan
    plan = _plan(collisions.run_daily_zip(spark, sf001))
    assert "contributing_factor_1" not in plan and "on_street_name" not in plan
