"""Run alerts, policies given as text and compared, weekly patterns and released orders on small rows."""

from __future__ import annotations

from datetime import timedelta

import pytest

from builders import AS_OF, daily_sales, frame, product, stock, tables
from conftest import data_dir
from shelfwise.operators import excess, outlook, release, run_alerts
from shelfwise.plans import jobs
from shelfwise.plans.alerting import announced_failure
from shelfwise.plans.comparison import common_changes, policy_comparison
from shelfwise.plans.replenishment import ReplenishmentPlan
from shelfwise.policy import Policy
from shelfwise.sources import sinks
from shelfwise.sources.tables import InputTables


def test_settings_given_as_text():
    policy = Policy().with_settings(["freshness=24h", "history_days=60", "tiers=director:50000:finance;lead:0:a, b"])
    assert (policy.freshness, policy.history_days) == (timedelta(hours=24), 60)
    assert [(t.level, t.threshold, t.approvers) for t in policy.tiers] == [
        ("director", 50000.0, ("finance",)), ("lead", 0.0, ("a", "b"))]
    for wrong in ("freshness=soon", "as_of=now", "fresh_since=1h", "nothing=1"):
        with pytest.raises(ValueError):
            Policy().with_settings([wrong])


def test_policies_compare_like_runs_of_their_own(spark, store_dir):
    root = data_dir("sf0.001")
    given = InputTables.load(spark, root)
    policies = common_changes(Policy())
    rows = {r.policy: r.asDict() for r in policy_comparison(given, policies).collect()}
    assert set(rows) == set(policies)
    for name, policy in policies.items():
        alone = ReplenishmentPlan(given, policy, cut_lineage=True).submission_summary().first().asDict()
        assert {c: alone[c] for c in rows[name] if c != "policy"} == pytest.approx(
            {c: v for c, v in rows[name].items() if c != "policy"}), name
    changed = {c for c, v in rows["default"].items() if rows["high_limits"][c] != v}
    assert changed <= {"policy", "approval_level", "status"}
    assert rows["lead_14"]["units_via_purchase"] != rows["default"]["units_via_purchase"]


def test_a_failing_run_leaves_an_alert_and_still_fails(spark, tmp_path):
    table, policy = str(tmp_path / "alerts"), Policy()
    for _ in range(2):
        with pytest.raises(RuntimeError, match="no stock table"), announced_failure(spark, table, policy):
            raise RuntimeError("no stock table")
    rows = sinks.read_run_alerts(spark, table).collect()
    assert [(r.alert_type, r.subject, r["items"]) for r in rows] == [("failed_run", "20261201_120000", 1)]

    def broken():
        raise RuntimeError("no alerts either")

    assert sinks.write_run_alerts(broken, table, policy.alerts_id) is False


def test_missed_runs_end_with_the_last_one_that_is_over(spark):
    def history(*minutes_before):
        return frame(spark, "approval_history", [
            (k, "S", "transfer", 1, None, None, None, 1, 1.0, "pending", AS_OF - timedelta(minutes=m), None)
            for k, m in enumerate(minutes_before)])

    def missed(rows):
        return sorted(r.subject for r in run_alerts.missed_runs(rows, Policy()).collect())

    # runs at 11:00 (twice) and 11:44
    assert missed(history(60, 59, 16)) == ["20261201_111500", "20261201_114500"]
    assert missed(history(-5)) == missed(history()) == []


def test_weekly_pattern_of_regular_sales(spark):
    # 12 weeks, five units every Monday, Wednesday and Friday; as_of is a Tuesday
    start = AS_OF - timedelta(days=84)
    sales = [row for row in daily_sales(7, [5] * 84, start=start) if row[2].isoweekday() in (1, 3, 5)]
    plan = ReplenishmentPlan(tables(spark, sales=sales))
    rows = outlook.seasonal_demand_profile(plan.daily_demand, plan.policy).collect()
    assert {r.weekday: r.seasonal_index for r in rows} == pytest.approx(
        {d: 7 / 3 if d in (1, 3, 5) else 0 for d in range(1, 8)})
    assert {r.explained_share for r in rows} == {1.0}


def test_excess_stock_counts_products_that_no_longer_sell(spark):
    given = tables(
        spark, inventory=[stock(1, "wh_01", "warehouse", 100), stock(2, "st_001", "store", 30), stock(3, "st_001", "store", 14)],
        products=[product(1, 4.0), product(2, 10.0), product(3)], sales=daily_sales(1, [9] * 10) + daily_sales(3, [1] * 90),
    )
    plan = ReplenishmentPlan(given)
    rows = excess.excess_stock_report(plan.snapshot, plan.daily_demand, plan.policy).collect()
    assert [r[:3] for r in rows] == [(1, 100, 90), (2, 30, 0)]
    assert [v for r in rows for v in r[3:]] == pytest.approx([86.0, 344.0, 344 / 644, 30.0, 300.0, 1.0])


def test_only_the_newest_decision_is_released_and_only_until_it_is_ordered(spark):
    def line(line_id, product_id, status, hours, supplier=1, kind="purchase_order"):
        return (line_id, f"S{hours}", kind, product_id, None, None, supplier, 5, 1.0, status, AS_OF - timedelta(hours=hours), None)

    history = frame(spark, "approval_history", [
        line(1, 1, "approved", 3), line(2, 1, "approved", 2), line(3, 1, "pending", 1),
        line(4, 2, "approved", 3), line(5, 2, "rejected", 2), line(6, 3, "auto_approved", 3), line(7, 4, "approved", 3),
        line(8, 5, "approved", 3, supplier=None), line(9, 5, "approved", 3, supplier=None, kind="transfer"),
    ])
    orders = frame(spark, "purchase_orders", [
        (1, 3, 1, AS_OF - timedelta(hours=3), None, 5, None, None, None),
        (2, 4, 1, AS_OF - timedelta(hours=4), None, 5, None, None, None),
        (3, 4, 1, AS_OF - timedelta(hours=1), None, 5, None, None, AS_OF),
    ])
    suppliers = frame(spark, "suppliers", [(1, "Acme Supply")])
    rows = release.lines_to_release(history, orders, suppliers, Policy()).collect()
    assert {r.line_id: r.set_aside_reason for r in rows} == {2: None, 7: None, 8: release.UNKNOWN_SUPPLIER, 9: None}


def test_alerts_and_releases_of_a_rerun_are_stored_once(spark, store_dir):
    root = data_dir("sf0.001")
    for job in (jobs.run_alerts, jobs.approved_orders_release):
        first, again = (sorted(map(tuple, job(spark, root).collect()), key=repr) for _ in range(2))
        assert first == again and first
