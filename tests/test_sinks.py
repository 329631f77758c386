"""Stored outputs: reruns replace instead of duplicating, empty runs write nothing."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest

from builders import P_DAYS, daily_sales, frame, product, stock, tables
from conftest import data_dir
from shelfwise.plans import jobs
from shelfwise.plans.replenishment import ReplenishmentPlan
from shelfwise.plans.run import RunTargets, run_replenishment
from shelfwise.policy import Policy
from shelfwise.sources import feeds, sinks, store
from shelfwise.sources.tables import read_table


def test_replenishment_run_is_idempotent(spark, store_dir):
    root = data_dir("sf0.001")
    first = {tuple(r) for r in jobs.replenishment_run(spark, root).collect()}
    second_rows = jobs.replenishment_run(spark, root).collect()
    assert len(second_rows) == len(first) and {tuple(r) for r in second_rows} == first
    targets = jobs.run_targets(spark, root)
    sid = Policy().submission_id
    assert sinks.read_approval_lines(spark, targets.approval_queue).count() == len(first)
    outbox = sinks.read_outbox(spark, targets.notification_outbox).collect()
    assert len({r["notification_id"] for r in outbox}) == len(outbox) >= 1
    alerts = sinks.read_dashboard_alerts(spark, targets.dashboard_alerts).collect()
    assert [a["alert_id"] for a in alerts] == ["ALERT_" + sid]


def test_other_submissions_stay(spark, store_dir):
    root = data_dir("sf0.001")
    targets = jobs.run_targets(spark, root)
    later = Policy(as_of=Policy().as_of.replace(hour=13))
    plan_lines = jobs.plan_for(spark, root, later).approved_lines
    sinks.write_approval_lines(plan_lines, targets.approval_queue, later.submission_id)
    ours = jobs.approval_queue_write(spark, root).count()
    everything = sinks.read_approval_lines(spark, targets.approval_queue).count()
    assert everything == ours + plan_lines.count()


def test_nothing_short_stores_only_the_outbox(spark, store_dir):
    t = tables(spark, inventory=[stock(1, "wh_01", "warehouse", 10_000)],
               sales=daily_sales(1, P_DAYS), products=[product(1)])
    targets = RunTargets.under(os.path.join(store_dir, "empty-run"))
    result = run_replenishment(spark, t, targets, Policy())
    assert result.lines.count() == 0
    assert not (result.wrote_lines or result.wrote_alert)
    assert not store.exists(spark, targets.approval_queue)
    assert sinks.read_outbox(spark, targets.notification_outbox).count() == 2


def test_a_later_plan_of_one_submission_supersedes_lines_and_alert(spark, store_dir):
    targets = RunTargets.under(os.path.join(store_dir, "replanned"))
    for units, short in ((0, True), (10_000, False)):
        t = tables(spark, inventory=[stock(1, "wh_01", "warehouse", units)],
                   sales=daily_sales(1, P_DAYS), products=[product(1)])
        run_replenishment(spark, t, targets, Policy())
        assert sinks.read_approval_lines(spark, targets.approval_queue).isEmpty() != short
        assert sinks.read_dashboard_alerts(spark, targets.dashboard_alerts).isEmpty() != short


def test_maintained_demand_is_cut_to_the_window_of_the_run(spark):
    sales = daily_sales(1, P_DAYS) + daily_sales(2, [5] * 80, first_id=1000)
    t = tables(spark, inventory=[stock(1, "wh_01", "warehouse", 5)], sales=sales,
               products=[product(1), product(2)])
    kept = ReplenishmentPlan(t).daily_demand
    later = Policy(as_of=Policy().as_of + timedelta(days=30))
    fresh = ReplenishmentPlan(t, later).demand_statistics.collect()
    assert ReplenishmentPlan(t, later, daily_demand=kept).demand_statistics.collect() == fresh


def test_stock_table_edits_show_in_the_next_merge(spark, store_dir):
    target = os.path.join(store_dir, "edited")
    none = frame(spark, "inventory_updates", [])
    first = [stock(1, "wh_01", "warehouse", 5), stock(2, "wh_01", "warehouse", 5)]
    second = [stock(1, "wh_01", "warehouse", 9), stock(3, "wh_01", "warehouse", 5)]
    for rows in (first, second):
        merged = feeds.merge_inventory_changes(
            spark, target, none, initial=frame(spark, "inventory_current", rows))
    assert {(r.product_id, r.quantity_available) for r in merged.collect()} == {(1, 9), (3, 5)}


def test_a_missing_column_is_named(spark, tmp_path):
    rows = frame(spark, "inventory_current", [stock(1, "wh_01", "warehouse", 5)])
    rows.drop("is_active").write.parquet(str(tmp_path / "inventory_current.parquet"))
    with pytest.raises(ValueError, match="is_active"):
        read_table(spark, str(tmp_path), "inventory_current")


def test_only_the_days_of_a_batch_are_read_from_the_store(spark, store_dir):
    jobs.sales_feed_load(spark, data_dir("sf0.001"))
    target = os.path.join(store_dir, "days")
    feeds.load_sales_feed(spark, os.path.join(data_dir("sf0.001"), "sales_transactions.parquet"), target)
    day = feeds.stored_days(spark, target, [date(2026, 11, 2)])
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "transaction_day" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert len({f.split("transaction_day=")[1].split("/")[0] for f in day.select("_metadata.file_path").distinct().toPandas().file_path}) == 1


def test_alert_failure_is_reported_not_raised(spark, store_dir):
    broken = spark.createDataFrame([("x",)], "alert_id string")
    assert sinks.write_dashboard_alert(broken, os.path.join(store_dir, "alerts"), "ALERT_X") is False


def test_feed_loads_are_repeatable(spark, store_dir):
    root = data_dir("odd")
    a = jobs.sales_feed_load(spark, root).count()
    assert jobs.sales_feed_load(spark, root).count() == a
    inv = jobs.inventory_feed_load(spark, root).count()
    assert jobs.inventory_feed_load(spark, root).count() == inv
    merged = {tuple(r) for r in jobs.inventory_change_merge(spark, root).collect()}
    assert {tuple(r) for r in jobs.inventory_change_merge(spark, root).collect()} == merged


def _parts(spark, root, name, key, n, folder):
    from shelfwise.sources.tables import read_table

    df = read_table(spark, root, name)
    paths = []
    for i in range(n):
        path = os.path.join(folder, f"{name}-{i}")
        df.filter(df[key] % n == i).write.parquet(path)
        paths.append(path)
    return paths


def test_sales_batches_in_any_order_give_the_full_table(spark, store_dir, tmp_path):
    from compare import normalise
    from shelfwise.sources import feeds

    root = data_dir("odd")
    parts = _parts(spark, root, "sales_transactions", "transaction_id", 3, str(tmp_path))
    target = os.path.join(store_dir, "sales")
    feeds.load_sales_feed(spark, [parts[2], parts[0]], target)
    feeds.load_sales_feed(spark, parts[1], target)
    got = feeds.load_sales_feed(spark, parts, target).collect()  # everything again
    want = jobs.sales_feed_load(spark, root).collect()
    assert normalise(got) == normalise(want)


def test_change_batches_in_any_order_give_the_same_merge(spark, store_dir, tmp_path):
    from compare import normalise
    from shelfwise.sources import feeds
    from shelfwise.sources.tables import read_table

    root = data_dir("odd")
    current = read_table(spark, root, "inventory_current")
    parts = _parts(spark, root, "inventory_updates", "update_id", 2, str(tmp_path))
    schema = read_table(spark, root, "inventory_updates").schema
    batches = [spark.read.schema(schema).parquet(p) for p in parts]
    forward, backward = os.path.join(store_dir, "fwd"), os.path.join(store_dir, "bwd")
    for b in batches:
        feeds.merge_inventory_changes(spark, forward, b, initial=current)
    for b in reversed(batches + batches):  # each batch twice, reversed
        feeds.merge_inventory_changes(spark, backward, b, initial=current)
    a = normalise(store.read_latest(spark, forward, feeds.schemas.INVENTORY_STATE).collect())
    b = normalise(store.read_latest(spark, backward, feeds.schemas.INVENTORY_STATE).collect())
    whole = normalise(jobs.inventory_change_merge(spark, root).collect())
    assert a == b == whole


def test_outbox_matches_recipients_and_summary(spark, store_dir):
    """Notifications have no SQL statement (the body wording is free): check them
    against the recipients and the submission summary row by row."""
    root = data_dir("sf0.01")
    outbox = {r["notification_id"]: r for r in jobs.notification_outbox(spark, root).collect()}
    recipients = jobs.notification_recipients(spark, root).collect()
    summary = jobs.submission_summary(spark, root).collect()[0]
    totals = jobs.transfer_summary(spark, root).collect()[0]
    assert len(outbox) == len(recipients)
    subjects = {
        "approval_required": "ACTION REQUIRED: Inventory Approval Request ",
        "critical_alert": "URGENT: Critical Inventory Items Require Attention - ",
        "summary": "Stock Replenishment Summary - ",
    }
    for r in recipients:
        note = outbox[f"{r['submission_id']}_{r['recipient_role']}"]
        assert note["recipient_emails"] == r["recipient_emails"]
        assert note["status"] == "queued" and note["sent_at"] is None
        assert note["subject"] == subjects[r["notification_type"]] + r["submission_id"]
        body = note["body"]
        for fact in (summary["submission_id"], summary["status"],
                     f"${summary['total_value']:,.2f}", str(totals["transfers_recommended"]),
                     str(totals["purchase_orders_recommended"]), str(totals["units_via_transfer"]),
                     str(totals["units_via_purchase"]),
                     f"${totals['cost_savings_from_transfers']:,.2f}"):
            assert fact in body, (fact, body)
        if r["notification_type"] == "approval_required":
            assert summary["approval_level"] in body
        if r["notification_type"] == "critical_alert":
            assert str(r["critical_count"]) in body
