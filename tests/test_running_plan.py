"""Logged changes, and plans renewed only for the products that changed. All rows here are made up for the tests."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import timedelta

from builders import AS_OF, P_DAYS, daily_sales, frame, product, stock, tables
from compare import normalise
from conftest import data_dir
from shelfwise.operators.changes import STOCK_COLUMNS, merge_stock_changes
from shelfwise.plans.feeds_run import publish_outputs
from shelfwise.plans.replenishment import ReplenishmentPlan
from shelfwise.plans.run import RunTargets, run_replenishment
from shelfwise.plans.running import RunningPlan
from shelfwise.policy import Policy
from shelfwise.sources import store
from shelfwise.sources.tables import InputTables
from shelfwise.streaming.streams import demand_log, stock_log


def updates(spark, *rows):
    return frame(spark, "inventory_updates", [(k, *row) for k, row in rows])


def test_a_log_holds_only_changed_rows_and_resolves_to_the_newest(spark, store_dir):
    log = stock_log(spark, os.path.join(store_dir, "log"))
    assert log.read().isEmpty()
    first = updates(spark, (1, stock(1, "wh_01", "warehouse", 5)), (2, stock(2, "wh_01", "warehouse", 6)))
    late = updates(spark, (3, stock(1, "wh_01", "warehouse", 7, minutes_old=60)), (4, stock(2, "wh_01", "warehouse", 8)))
    log.append(first)
    log.append(late)
    log.append(late)  # a replay
    want = [(1, 5), (2, 8)]
    assert log.rows(after=1).count() == 4
    resolved = lambda: sorted((r.product_id, r.quantity_available) for r in log.read().collect())
    assert resolved() == want
    log.compact()
    assert log.rows().count() == 2 and resolved() == want
    log.append(updates(spark, (5, stock(3, "wh_01", "warehouse", 9))))
    assert resolved() == [*want, (3, 9)]


def test_a_table_once_stored_whole_is_read_as_the_start_of_its_log(spark, store_dir):
    folder = os.path.join(store_dir, "old")
    rows = updates(spark, (1, stock(1, "wh_01", "warehouse", 5)))
    store.commit(rows, folder)
    log = stock_log(spark, folder)
    log.append(updates(spark, (2, stock(1, "wh_01", "warehouse", 6, minutes_old=5))))
    assert [r.quantity_available for r in log.read().collect()] == [6]


def plan_rows(plan):
    return normalise(plan.approved_lines.collect())


def test_renewed_plans_equal_whole_ones_and_touch_few_products(spark, store_dir):
    sales = [row for p in range(1, 31) for row in daily_sales(p, P_DAYS, first_id=1000 * p)]
    shelf = [stock(p, place, kind, 40 * p, minutes_old=20 + p) for p in range(1, 31)
             for place, kind in (("wh_01", "warehouse"), ("st_001", "store"))]
    t = tables(spark, inventory=shelf, products=[product(p) for p in range(1, 31)], sales=sales)
    log = stock_log(spark, os.path.join(store_dir, "stock"))
    running = RunningPlan(t, log, os.path.join(store_dir, "plan"))
    steps = [  # (minutes passed, changes, products planned again)
        (0, [(1, stock(3, "wh_01", "warehouse", 0))], None),
        (0, [(2, stock(3, "wh_01", "warehouse", 5000, minutes_old=5)), (3, stock(30, "wh_02", "warehouse", 9, minutes_old=90))], {3, 30}),
        (15, [(4, stock(7, "st_001", "store", 0, minutes_old=-10))], {7, *range(26, 31)}),  # five counts went stale
        (24 * 60, [(5, stock(8, "st_001", "store", 0, minutes_old=-1000))], None),
    ]
    for minutes, changes, planned in steps:
        log.append(updates(spark, *changes))
        policy = replace(Policy(), as_of=AS_OF + timedelta(minutes=minutes))
        plan = running.renew(policy)
        whole = t.with_inventory(merge_stock_changes(t.inventory_current, log.rows()).select(*STOCK_COLUMNS))
        assert plan_rows(plan) == plan_rows(ReplenishmentPlan(whole, policy))
        if planned is not None:
            touched = spark.read.parquet(store.latest_commit(spark, os.path.join(store_dir, "plan", "touched")))
            assert {r.product_id for r in touched.collect()} == planned


def test_new_demand_renews_its_products(spark, store_dir):
    t = tables(spark, inventory=[stock(p, "wh_01", "warehouse", 150) for p in (1, 2)], products=[product(1), product(2)],
               sales=daily_sales(1, P_DAYS) + daily_sales(2, P_DAYS, first_id=100))
    demand = demand_log(spark, os.path.join(store_dir, "demand"))
    daily = ReplenishmentPlan(t).daily_demand
    demand.append(daily)
    running = RunningPlan(t, stock_log(spark, os.path.join(store_dir, "stock")), os.path.join(store_dir, "plan"), demand)
    before = plan_rows(running.renew(Policy()))
    demand.append(daily.where("product_id = 2").selectExpr("product_id", "transaction_date", "daily_demand * 9 as daily_demand"))
    after = plan_rows(running.renew(Policy()))
    assert after != before and after == plan_rows(ReplenishmentPlan(t, daily_demand=demand.read()))


def test_a_run_reads_each_table_once(spark):
    plan = ReplenishmentPlan(InputTables.load(spark, data_dir("sf0.001")), cut_lineage=False)
    text = plan.allocated._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Relation [") == 5
    cut = ReplenishmentPlan(InputTables.load(spark, data_dir("sf0.001")), cut_lineage=True)
    # all that is stored comes from the checkpointed lines
    assert "Relation [" not in cut.approved_lines._jdf.queryExecution().optimizedPlan().toString()


def test_a_new_catalog_shows_all_earlier_submissions_once(spark, store_dir):
    t = tables(spark, inventory=[stock(1, "wh_01", "warehouse", 0)], sales=daily_sales(1, P_DAYS), products=[product(1)])
    targets = RunTargets.under(os.path.join(store_dir, "outputs"))
    ids = []
    for minutes in (0, 15, 15):
        ids.append(run_replenishment(spark, t, targets, replace(Policy(), as_of=AS_OF + timedelta(minutes=minutes))).submission_id)
    for database, one in (("first_catalog", ids[0]), ("empty_catalog", None)):
        publish_outputs(spark, targets, database, one, one and f"ALERT_{one}")
        lines = spark.table(f"{database}.approval_queue").collect()
        assert sorted(r.submission_id for r in lines) == sorted(set(ids))
        assert spark.table(f"{database}.dashboard_alerts").count() == 2
