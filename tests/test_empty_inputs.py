"""Every job over empty input tables: typed empty results and zero summaries."""

from __future__ import annotations

import pytest

from shelfwise.plans import jobs
from shelfwise.sources import schemas
from shelfwise.sources.tables import table_path

ONE_ROW = {"snapshot_summary", "warehouse_metrics", "store_alerts", "stock_status_summary",
           "reorder_summary", "transfer_summary", "submission_value", "approval_tier",
           "submission_summary"}
CHECK_ROWS = {"inventory_quality_report": 8, "sales_quality_report": 6}
# a submission without lines is pending: the team and the supervisor are told
NOTIFY = {"notification_recipients": 2, "notification_text": 2, "notification_outbox": 2,
          "notification_summary": 1}
JOBS = [
    "inventory_snapshot", "snapshot_summary", "warehouse_turnover", "warehouse_days_of_supply",
    "warehouse_summary", "warehouse_metrics", "store_risk_flags", "store_summary",
    "store_alerts", "stale_stock_report", "low_stock_alerts", "inventory_quality_report",
    "sales_quality_report", "daily_demand", "demand_statistics", "safety_stock",
    "reorder_point", "network_availability", "stock_status", "stock_status_summary",
    "days_of_cover", "demand_quantiles_approx", "active_products_approx",
    "reorder_candidates", "supplier_terms", "order_quantity", "moq_floor",
    "pack_size_rounding", "reorder_priority", "expected_delivery",
    "reorder_recommendations", "reorder_summary", "transferable_stock", "transfer_donors",
    "donor_excess", "transfer_economics", "transfer_allocation", "unsourced_purchase_orders",
    "residual_purchase_orders", "final_purchase_orders", "transfer_summary",
    "supplier_order_totals", "donor_location_flows", "submission_value", "approval_tier",
    "transfer_approval_records", "purchase_approval_records", "approval_queue",
    "auto_approval", "submission_summary", "notification_recipients", "notification_text",
    "notification_outbox", "notification_summary", "dashboard_alert", "approval_queue_write",
    "dashboard_alert_write", "replenishment_run", "inventory_feed_load", "sales_feed_load",
    "inventory_change_merge", "stream_inventory_state", "stream_daily_demand",
    "stream_replenishment_refresh",
]


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in schemas.INPUTS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(root, name))
    return root


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, store_dir, empty_root, name):
    rows = getattr(jobs, name)(spark, empty_root).collect()
    if name in ONE_ROW:
        assert len(rows) == 1
        numbers = [v for v in rows[0].asDict().values() if isinstance(v, (int, float))
                   and not isinstance(v, bool)]
        assert all(v == 0 for v in numbers if v not in (7, 0.95, 0.99, 0.995)), rows[0]
    elif name in CHECK_ROWS:
        assert len(rows) == CHECK_ROWS[name] and all(r["rows"] == 0 for r in rows)
    elif name in NOTIFY:
        assert len(rows) == NOTIFY[name]
    else:
        assert rows == []
