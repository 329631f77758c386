"""Replays and folds against plain Python over the same rows, and the forecast's error."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest

from conftest import data_dir
from shelfwise.plans import jobs
from shelfwise.policy import Policy
from shelfwise.sources.tables import read_table

DATASETS = ["odd", "sf0.001"]


def demand_by_date(spark, root):
    rows = jobs.daily_demand(spark, root).collect()
    return {(r.product_id, r.transaction_date): r.daily_demand or 0 for r in rows}


@pytest.mark.parametrize("scale", DATASETS)
def test_backtest_equals_a_plain_replay(spark, scale):
    root, policy = data_dir(scale), Policy()
    demand = demand_by_date(spark, root)
    expected = {}
    for p in jobs.reorder_point(spark, root).where("reorder_point is not null").collect():
        r = int(p.reorder_point)
        stock, due = max(r, 0), defaultdict(int)
        total = served = out = orders = ordered = 0
        for k in range(90):
            day = policy.run_date - timedelta(days=90 - k)
            stock += due.pop(k, 0)
            wanted = max(demand.get((p.product_id, day), 0), 0)
            sold = min(stock, wanted)
            stock, total, served, out = stock - sold, total + wanted, served + sold, out + (sold < wanted)
            position = stock + sum(due.values())
            if position < r:
                due[k + 7] = 2 * r - position
                orders, ordered = orders + 1, ordered + 2 * r - position
        expected[p.product_id] = (total, served, served / total if total else None, out, orders, ordered, stock)
    assert {r[0]: tuple(r[1:]) for r in jobs.policy_backtest(spark, root).collect()} == expected


@pytest.mark.parametrize("scale", DATASETS)
def test_rebalancing_equals_a_plain_fold(spark, scale):
    root = data_dir(scale)
    lanes = [x for x in read_table(spark, root, "transfer_lanes").collect() if x.distance_factor is not None]
    lanes.sort(key=lambda x: (x.distance_factor, x.transit_days is None, x.transit_days or 0, x.lane_id))
    need, excess, cost = defaultdict(dict), defaultdict(dict), {}
    for s in jobs.inventory_snapshot(spark, root).collect():
        if s.quantity_reserved is not None and s.quantity_available is not None:
            need[s.product_id][s.location_id] = max(s.quantity_reserved - s.quantity_available, 0)
            excess[s.product_id][s.location_id] = max(s.quantity_available - 3 * s.quantity_reserved, 0)
            cost[s.product_id] = s.unit_cost
    expected = {}
    for p in need:
        for x in lanes:
            a, b = x.from_location_id, x.to_location_id
            n = min(excess[p].get(a, 0), need[p].get(b, 0))
            if a != b and n >= 10 and cost[p] is not None and cost[p] > 2.5 * x.distance_factor:
                excess[p][a] -= n
                need[p][b] -= n
                expected[p, x.lane_id] = (a, b, n, x.transit_days)
    rows = jobs.location_rebalancing(spark, root).collect()
    assert {(r.product_id, r.lane_id): (r.from_location_id, r.to_location_id, r.transfer_quantity, r.transit_days)
            for r in rows} == expected
    for r in rows:
        assert r.cost_savings == pytest.approx(r.purchase_cost_avoided - r.transfer_cost) and r.cost_savings > 0


def test_forecast_comes_close_to_held_out_demand(spark):
    root = data_dir("sf0.01")
    rows = jobs.demand_forecast(spark, root).collect()
    past = [r for r in rows if r.actual_demand is not None]
    assert len(rows) == 2 * len(past) == 28 * jobs.demand_statistics(spark, root).count()
    assert all(r.forecast_demand >= 0 for r in rows)
    actual = sum(r.actual_demand for r in past)
    assert abs(sum(r.forecast_demand for r in past) - actual) < 0.25 * actual


def test_net_run_orders_no_more_than_the_plain_run(spark, store_dir):
    root = data_dir("sf0.001")
    plain = {r.product_id for r in jobs.replenishment_run(spark, root).collect()}
    net = jobs.net_replenishment_run(spark, root)
    assert {r.product_id for r in net.collect()} < plain
    assert sorted(map(tuple, net.collect()), key=repr) == sorted(
        map(tuple, jobs.net_replenishment_run(spark, root).collect()), key=repr)
