"""Plan shape: filters reach the scan, no Python in the hot path, no pair products."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import data_dir
from shelfwise.plans import jobs

JOBS = [
    "daily_demand", "inventory_snapshot", "stock_status", "reorder_recommendations",
    "transfer_allocation", "final_purchase_orders", "sales_quality_report",
    "inventory_quality_report", "inventory_change_merge", "active_products_approx",
    "auto_approval", "submission_summary", "notification_recipients", "notification_text",
    "dashboard_alert", "supplier_order_totals", "donor_location_flows", "days_of_cover",
    "demand_quantiles_approx", "warehouse_days_of_supply",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_pair_products(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name}: {node}"


def test_sales_filters_and_columns_reach_the_scan(spark):
    text = plan_text(jobs.daily_demand(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(transaction_type), IsNotNull(transaction_date), " \
           "EqualTo(transaction_type,sale), GreaterThanOrEqual(transaction_date," in text
    assert "ReadSchema: struct<product_id:bigint,transaction_date:timestamp,quantity:bigint," \
           "transaction_type:string>" in text


def test_snapshot_prunes_product_columns(spark):
    text = plan_text(jobs.inventory_snapshot(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<product_id:bigint,unit_cost:double,unit_price:double," \
           "supplier_id:bigint,lead_time_days:int>" in text
    assert "GreaterThanOrEqual(last_updated," in text
