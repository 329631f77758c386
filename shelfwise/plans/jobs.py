"""Ready-to-run jobs: each takes a Spark session and a dataset folder.

A dataset folder holds the input tables as ``<name>.parquet``. Every job reads
the tables it needs under their declared schemas, builds its part of the
replenishment plan with the default policy, and returns a DataFrame. Jobs that
store results write under the session's store folder (see ``sources.store``)
in a sub-folder specific to the dataset, and return what they stored, read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import (
    approvals, excess, notifications, outlook, purchasing, quality, rebalancing, release, reorder, run_history, stockouts,
    transfers,
)
from ..operators.changes import latest_stock_state
from ..policy import Policy
from ..sources import feeds, sinks, store
from ..sources.tables import InputTables, read_table, table_path
from ..streaming import streams
from .alerting import alerts_of_run, announced_failure
from .comparison import common_changes
from .comparison import policy_comparison as compare_policies
from .feeds_run import run_from_feeds
from .replenishment import ReplenishmentPlan
from .run import RunTargets, alert_id, run_replenishment


def plan_for(
    spark: SparkSession, root: str, policy: Policy | None = None, cut_lineage: bool = False
) -> ReplenishmentPlan:
    return ReplenishmentPlan(InputTables.load(spark, root), policy, cut_lineage)


def approval_plan(spark: SparkSession, root: str) -> ReplenishmentPlan:
    """Plan for jobs downstream of the reorder list: the list and the fold are
    checkpointed once (one row per product), so the branches that read them
    plan against small files instead of repeating the sales and stock graph."""
    return plan_for(spark, root, cut_lineage=True)


def run_targets(spark: SparkSession, root: str) -> RunTargets:
    return RunTargets.under(store.dataset_store(spark, root))


# stock health ------------------------------------------------------------------


def inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).snapshot


def snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).snapshot_summary


def warehouse_turnover(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).warehouse_turnover


def warehouse_days_of_supply(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).warehouse_days_of_supply


def warehouse_summary(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).warehouse_summary


def warehouse_metrics(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).warehouse_metrics


def store_risk_flags(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).store_risk_flags


def store_summary(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).store_summary


def store_alerts(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).store_alerts


def stale_stock_report(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).stale_stock


def low_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).low_stock_alerts


def inventory_quality_report(spark: SparkSession, root: str) -> DataFrame:
    t = InputTables.load(spark, root)
    return quality.inventory_quality_report(t.inventory_current, t.products, t.locations, Policy())


def sales_quality_report(spark: SparkSession, root: str) -> DataFrame:
    t = InputTables.load(spark, root)
    return quality.sales_quality_report(t.sales_transactions, t.products, Policy())


# demand -------------------------------------------------------------------------


def daily_demand(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).daily_demand


def demand_statistics(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).demand_statistics


def safety_stock(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).safety_stock


def reorder_point(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).reorder_point


def network_availability(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).network_availability


def stock_status(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).stock_status


def stock_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).stock_status_summary


def days_of_cover(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).days_of_cover


def demand_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).demand_quantiles


def active_products_approx(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).active_products


# reorders -------------------------------------------------------------------------


def reorder_candidates(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).reorder_candidates


def supplier_terms(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).supplier_terms


def order_quantity(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).order_quantity


def moq_floor(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).moq_floor


def pack_size_rounding(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).pack_size_rounding


def reorder_priority(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).reorder_priority


def expected_delivery(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).expected_delivery


def reorder_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return reorder.sorted_recommendations(plan_for(spark, root).recommendations)


def reorder_summary(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).reorder_summary


# transfers ------------------------------------------------------------------------


def transferable_stock(spark: SparkSession, root: str) -> DataFrame:
    return plan_for(spark, root).transferable


def transfer_donors(spark: SparkSession, root: str) -> DataFrame:
    return approval_plan(spark, root).donors


def donor_excess(spark: SparkSession, root: str) -> DataFrame:
    return approval_plan(spark, root).donor_excess


def transfer_economics(spark: SparkSession, root: str) -> DataFrame:
    return approval_plan(spark, root).transfer_economics


def transfer_allocation(spark: SparkSession, root: str) -> DataFrame:
    return approval_plan(spark, root).transfers


def unsourced_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    return approval_plan(spark, root).unsourced_orders


def residual_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    return approval_plan(spark, root).residual_orders.drop("_list_value")


def final_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    return transfers.sorted_purchase_orders(approval_plan(spark, root).final_orders)


def transfer_summary(spark: SparkSession, root: str) -> DataFrame:
    return approval_plan(spark, root).transfer_summary


def donor_location_flows(spark: SparkSession, root: str) -> DataFrame:
    return approval_plan(spark, root).donor_location_flows


def supplier_order_totals(spark: SparkSession, root: str) -> DataFrame:
    return approval_plan(spark, root).supplier_order_totals


# approval --------------------------------------------------------------------------


def submission_value(spark: SparkSession, root: str) -> DataFrame:
    return approvals.submission_value(approval_plan(spark, root).header)


def approval_tier(spark: SparkSession, root: str) -> DataFrame:
    return approvals.approval_tier(approval_plan(spark, root).header)


def transfer_approval_records(spark: SparkSession, root: str) -> DataFrame:
    return approval_plan(spark, root).transfer_lines


def purchase_approval_records(spark: SparkSession, root: str) -> DataFrame:
    return approval_plan(spark, root).purchase_lines


def approval_queue(spark: SparkSession, root: str) -> DataFrame:
    return approval_plan(spark, root).queue


def auto_approval(spark: SparkSession, root: str) -> DataFrame:
    return approval_plan(spark, root).approved_lines


def submission_summary(spark: SparkSession, root: str) -> DataFrame:
    return approval_plan(spark, root).submission_summary().select(
        "submission_id", "approval_level", "approvers", "total_items", "transfer_items",
        "purchase_order_items", "total_value", "status", "auto_approved", "units_via_transfer",
        "units_via_purchase", "cost_savings_from_transfers",
    )


# notifications ----------------------------------------------------------------------


def notification_recipients(spark: SparkSession, root: str) -> DataFrame:
    return approval_plan(spark, root).recipients()


def notification_text(spark: SparkSession, root: str) -> DataFrame:
    return approval_plan(spark, root).texts().drop("recipient_order")


def notification_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Queue the run's notifications in the outbox table and return them."""
    plan = approval_plan(spark, root)
    table = run_targets(spark, root).notification_outbox
    sid = plan.policy.submission_id
    sinks.write_outbox(plan.outbox(), table, sid)
    return sinks.read_outbox(spark, table, [sid])


def notification_summary(spark: SparkSession, root: str) -> DataFrame:
    return notifications.notification_summary(approval_plan(spark, root).outbox())


def dashboard_alert(spark: SparkSession, root: str) -> DataFrame:
    return approval_plan(spark, root).dashboard_alert()


def approval_queue_write(spark: SparkSession, root: str) -> DataFrame:
    """Store the run's final approval lines and return them read back."""
    plan = approval_plan(spark, root)
    table = run_targets(spark, root).approval_queue
    sid = plan.policy.submission_id
    sinks.write_approval_lines(plan.approved_lines, table, sid)
    return sinks.read_approval_lines(spark, table, [sid])


def dashboard_alert_write(spark: SparkSession, root: str) -> DataFrame:
    """Store the run's critical-stock alert (if any) and return it read back."""
    plan = approval_plan(spark, root)
    table = run_targets(spark, root).dashboard_alerts
    key = alert_id(plan.policy)
    sinks.write_dashboard_alert(plan.dashboard_alert(), table, key)
    return sinks.read_dashboard_alerts(spark, table, [key])


def replenishment_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole run with its stored outputs; returns the stored approval lines."""
    result = run_replenishment(
        spark, InputTables.load(spark, root), run_targets(spark, root), Policy()
    )
    return result.lines


def net_replenishment_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole run with orders already placed counted as stock on its way, so that it does not
    order the same units again. Its outputs are stored apart from those of the plain run."""
    result = run_replenishment(
        spark, InputTables.load(spark, root),
        RunTargets.under(f"{store.dataset_store(spark, root)}/net_of_open_orders"), Policy(),
        open_orders=purchasing.open_quantities(read_table(spark, root, "purchase_orders")),
    )
    return result.lines


def policy_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The whole plan under the default policy and its common changes; nothing is stored in the outputs of runs."""
    return compare_policies(InputTables.load(spark, root), common_changes(Policy()))


def run_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Plan, store every alert that the run must announce, and return them read back."""
    policy, table = Policy(), f"{store.dataset_store(spark, root)}/run_alerts"
    with announced_failure(spark, table, policy):
        plan = approval_plan(spark, root)
        lines = plan.approved_lines
    sinks.write_run_alerts(
        lambda: alerts_of_run(plan.tables, lines, read_table(spark, root, "approval_history"), policy),
        table, policy.alerts_id,
    )
    return sinks.read_run_alerts(spark, table, [policy.alerts_id])


def feeds_to_orders_run(spark: SparkSession, root: str) -> DataFrame:
    """Load the sales and stock feeds, plan from the stored tables and publish plain tables in a
    database named after the dataset's store folder."""
    folder = store.dataset_store(spark, root)
    database = folder.rsplit("/", 1)[1].replace("-", "_")
    return run_from_feeds(spark, root, f"{folder}/feeds_to_orders", database)


# purchasing, outlook and history ---------------------------------------------------------


def supplier_performance(spark: SparkSession, root: str) -> DataFrame:
    return purchasing.supplier_performance(
        read_table(spark, root, "purchase_orders"), read_table(spark, root, "suppliers"), Policy()
    )


def stockout_hours(spark: SparkSession, root: str) -> DataFrame:
    return stockouts.stockout_hours(read_table(spark, root, "inventory_updates"), Policy())


def reorder_history_diff(spark: SparkSession, root: str) -> DataFrame:
    return run_history.reorder_history_diff(read_table(spark, root, "approval_history"))


def location_rebalancing(spark: SparkSession, root: str) -> DataFrame:
    return rebalancing.location_rebalancing(
        plan_for(spark, root).snapshot, read_table(spark, root, "transfer_lanes"), Policy()
    )


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return outlook.demand_forecast(plan_for(spark, root).daily_demand, Policy())


def policy_backtest(spark: SparkSession, root: str) -> DataFrame:
    plan = plan_for(spark, root)
    return outlook.policy_backtest(plan.daily_demand, plan.reorder_point, plan.policy)


def stock_projection(spark: SparkSession, root: str) -> DataFrame:
    plan = plan_for(spark, root)
    return outlook.stock_projection(plan.network_availability, read_table(spark, root, "purchase_orders"), plan.policy)


def seasonal_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    return outlook.seasonal_demand_profile(plan_for(spark, root).daily_demand, Policy())


def excess_stock_report(spark: SparkSession, root: str) -> DataFrame:
    plan = plan_for(spark, root)
    return excess.excess_stock_report(plan.snapshot, plan.daily_demand, plan.policy)


def approved_orders_release(spark: SparkSession, root: str) -> DataFrame:
    """Store the orders that approved lines still need, and return them read back."""
    policy = Policy()
    lines = release.lines_to_release(
        read_table(spark, root, "approval_history"), read_table(spark, root, "purchase_orders"),
        read_table(spark, root, "suppliers"), policy,
    )
    table = f"{store.dataset_store(spark, root)}/order_release"
    sinks.write_release(lines, table, policy.release_id)
    return sinks.read_release(spark, table, [policy.release_id])


# feeds ----------------------------------------------------------------------------------


def inventory_feed_load(spark: SparkSession, root: str) -> DataFrame:
    """Validate the current stock table (quarantining null or repeated keys) and
    return the validated table as stored."""
    base = store.dataset_store(spark, root)
    return feeds.load_inventory_feed(
        spark, table_path(root, "inventory_current"),
        f"{base}/inventory_validated", f"{base}/inventory_quarantine",
    )


def sales_feed_load(spark: SparkSession, root: str) -> DataFrame:
    """Load sales into the day-partitioned history, once per transaction, and
    return the whole stored history."""
    base = store.dataset_store(spark, root)
    return feeds.load_sales_feed(
        spark, table_path(root, "sales_transactions"), f"{base}/sales_history"
    )


def inventory_change_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change feed into the stored stock table, seeded from the
    current stock table; rerunning merges the same changes to the same table."""
    return feeds.merge_inventory_changes(
        spark,
        f"{store.dataset_store(spark, root)}/inventory_state",
        read_table(spark, root, "inventory_updates"),
        initial=read_table(spark, root, "inventory_current"),
    )


def inventory_state_batch(spark: SparkSession, root: str) -> DataFrame:
    """Newest stock row per product and location over the whole change feed."""
    return latest_stock_state(read_table(spark, root, "inventory_updates"))


# streams -----------------------------------------------------------------------------
# Each job runs its stream over everything that has arrived (availableNow) and
# returns the stored table. State and progress live in the dataset's store, so
# running the job again resumes where it stopped instead of starting over.


def _stream_folder(spark: SparkSession, root: str, name: str) -> str:
    return f"{store.dataset_store(spark, root)}/streams/{name}"


def stream_inventory_state(spark: SparkSession, root: str) -> DataFrame:
    base = _stream_folder(spark, root, "inventory_state")
    query = streams.inventory_state_stream(
        spark, table_path(root, "inventory_updates"), f"{base}/table", f"{base}/checkpoint",
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return streams.read_inventory_state(spark, f"{base}/table")


def stream_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    base = _stream_folder(spark, root, "daily_demand")
    query = streams.daily_demand_stream(
        spark, table_path(root, "sales_transactions"), f"{base}/table", f"{base}/checkpoint",
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return streams.read_daily_demand(spark, f"{base}/table")


def stream_replenishment_refresh(spark: SparkSession, root: str) -> DataFrame:
    base = _stream_folder(spark, root, "replenishment_refresh")
    targets = RunTargets.under(f"{base}/outputs")
    policy = Policy()
    query = streams.replenishment_refresh_stream(
        spark, table_path(root, "inventory_updates"), InputTables.load(spark, root),
        f"{base}/stock_state", targets, f"{base}/checkpoint",
        trigger={"availableNow": True}, policy=policy,
    )
    query.awaitTermination()
    return sinks.read_approval_lines(spark, targets.approval_queue, [policy.submission_id])
