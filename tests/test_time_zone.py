"""Results are the same whatever the session time zone: days are UTC days and
every instant (as_of, freshness, history window) is an absolute time."""

from __future__ import annotations

import pytest

from compare import normalise
from conftest import data_dir
from shelfwise.plans import jobs


@pytest.mark.parametrize("name", ["daily_demand", "stock_status", "reorder_recommendations",
                                  "stale_stock_report", "expected_delivery"])
def test_same_result_in_another_session_time_zone(spark, name):
    root = data_dir("sf0.001")
    utc = normalise(getattr(jobs, name)(spark, root).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = normalise(getattr(jobs, name)(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
