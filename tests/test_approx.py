"""Sketch-based jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from conftest import data_dir
from shelfwise.plans import jobs


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_quantiles_are_observed_values_near_the_exact_rank(spark, size):
    root = data_dir(size)
    approx = {r["product_id"]: r for r in jobs.demand_quantiles_approx(spark, root).collect()}
    days = {}
    for r in jobs.daily_demand(spark, root).collect():
        days.setdefault(r["product_id"], []).append(r["daily_demand"])
    analysed = {r["product_id"] for r in jobs.demand_statistics(spark, root).collect()}
    assert set(approx) == analysed
    for pid, row in approx.items():
        values = sorted(d for d in days[pid] if d is not None)
        n = len(values)
        assert row["days_of_history"] == len(days[pid])
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50_daily_demand"), (0.95, "p95_daily_demand")):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(k - exact) for k in ranks) <= slack


def test_distinct_products_within_five_percent(spark):
    root = data_dir("sf0.01")
    exact = {}
    for r in jobs.daily_demand(spark, root).collect():
        exact[r["transaction_date"]] = exact.get(r["transaction_date"], 0) + 1
    for r in jobs.active_products_approx(spark, root).collect():
        truth = exact[r["transaction_date"]]
        assert abs(r["distinct_products"] - truth) <= 0.05 * truth
