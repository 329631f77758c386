"""Worked cases for every threshold and null rule, on tables the tests build."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from builders import AS_OF, P_DAYS, daily_sales, frame, product, stock, tables
from shelfwise.operators import approvals, demand, inventory, transfers
from shelfwise.operators.reorder import RECOMMENDATION_COLUMNS
from shelfwise.plans.replenishment import ReplenishmentPlan
from shelfwise.policy import Policy

POLICY = Policy()


def by_product(df, *cols):
    return {r["product_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_policy_of_product_p(spark):
    plan = ReplenishmentPlan(tables(spark, sales=daily_sales(1, P_DAYS), products=[product(1)]))
    row = plan.reorder_point.collect()[0]
    assert row["avg_daily_demand"] == 20.0
    assert row["stddev_daily_demand"] == pytest.approx(10.171, abs=1e-3)
    assert (row["safety_stock_standard"], row["safety_stock_high"], row["safety_stock_critical"]) == (
        44.0, 63.0, 69.0)
    assert row["reorder_point"] == 184.0


def test_product_with_29_sale_days_is_not_analysed(spark):
    plan = ReplenishmentPlan(tables(spark, sales=daily_sales(1, P_DAYS[1:]), products=[product(1)]))
    assert plan.demand_statistics.count() == 0


def test_reorder_point_rounds_half_to_even(spark):
    plan = ReplenishmentPlan(tables(spark, sales=daily_sales(1, [10] * 41 + [13]), products=[product(1)]))
    row = plan.reorder_point.collect()[0]
    assert row["safety_stock_standard"] == 2.0
    # 10.0714... x 7 + 2 = 72.5, which rounds to the even 72
    assert row["reorder_point"] == 72.0


def test_daily_demand_counts_only_exact_sales_inside_window(spark):
    start = POLICY.history_start
    rows = [
        (1, 1, start, 5, "sale"),
        (2, 1, start - timedelta(microseconds=1), 7, "sale"),   # before the window
        (3, 1, start, 2, "Sale"),                              # spelling variant
        (4, 1, start, 3, "return"),
        (5, 1, start, None, "sale"),
        (6, 1, AS_OF + timedelta(days=1), 4, "sale"),          # after as_of still counts
        (7, 2, start, None, "sale"),                           # all-null day
    ]
    daily = demand.daily_demand(frame(spark, "sales_transactions", rows), POLICY)
    got = {(r["product_id"], str(r["transaction_date"])): r["daily_demand"] for r in daily.collect()}
    assert got == {(1, "2026-09-02"): 5, (1, "2026-12-02"): 4, (2, "2026-09-02"): None}


@pytest.mark.parametrize(
    "available, status",
    [(43, "critical"), (68, "critical"), (69, "adequate"), (183, "adequate"), (184, "excess")],
)
def test_stock_status_thresholds(spark, available, status):
    inv = [stock(1, "wh_01", "warehouse", available)]
    plan = ReplenishmentPlan(
        tables(spark, inventory=inv, sales=daily_sales(1, P_DAYS), products=[product(1)])
    )
    row = plan.stock_status.collect()[0]
    assert (row["total_available"], row["stock_status"]) == (available, status)


def test_product_without_stock_rows_is_critical_with_zero(spark):
    plan = ReplenishmentPlan(tables(spark, sales=daily_sales(1, P_DAYS), products=[product(1)]))
    row = plan.stock_status.collect()[0]
    assert row["total_available_warehouse"] is None and row["total_available_store"] is None
    assert (row["total_available"], row["stock_status"]) == (0, "critical")


def test_freshness_boundary(spark):
    inv = [
        stock(1, "wh_01", "warehouse", 5, minutes_old=60),
        stock(2, "wh_01", "warehouse", 5, minutes_old=60 + 1 / 60),
        stock(3, "wh_01", "warehouse", 5, minutes_old=60 + 1 / 60_000_000),
        stock(4, "wh_01", "warehouse", 5, minutes_old=-30),   # stamped after as_of: kept
        stock(5, "wh_01", "warehouse", 5, active=None),
        stock(6, "wh_01", "warehouse", 5, active=False),
    ]
    t = tables(spark, inventory=inv, products=[product(i) for i in range(1, 7)])
    snap = inventory.inventory_snapshot(t.inventory_current, t.products, POLICY)
    assert sorted(r["product_id"] for r in snap.collect()) == [1, 4]


def test_store_flags(spark):
    inv = [
        stock(1, "st_001", "store", 5, 5), stock(2, "st_001", "store", 15, 5),
        stock(3, "st_001", "store", 16, 5), stock(4, "st_001", "store", 0, 0),
        stock(5, "st_001", " Store", 0, 0),
    ]
    t = tables(spark, inventory=inv, products=[product(i) for i in range(1, 6)])
    snap = inventory.inventory_snapshot(t.inventory_current, t.products, POLICY)
    flags = by_product(inventory.store_risk_flags(snap, POLICY), "stockout_risk", "overstock_flag")
    assert flags == {1: (1, 0), 2: (0, 0), 3: (0, 1), 4: (1, 0)}


def test_store_flags_null_comparison_gives_zero(spark):
    row = (1, "s", "n", "st_001", "store", None, None, None, AS_OF, True)
    t = tables(spark, inventory=[row], products=[product(1)])
    snap = inventory.inventory_snapshot(t.inventory_current, t.products, POLICY)
    assert by_product(inventory.store_risk_flags(snap, POLICY), "stockout_risk", "overstock_flag") == {
        1: (0, 0)}


def test_zero_reserved_counts_as_one(spark):
    inv = [stock(1, "wh_01", "warehouse", 10, 0), stock(1, "wh_02", "warehouse", 10, 1)]
    t = tables(spark, inventory=inv, products=[product(1)])
    snap = inventory.inventory_snapshot(t.inventory_current, t.products, POLICY)
    rows = inventory.warehouse_days_of_supply(inventory.warehouse_turnover(snap)).collect()
    assert sorted((r["stock_turnover_ratio"], r["days_of_supply"]) for r in rows) == [
        (10.0, 20.0), (10.0, 20.0)]


@pytest.mark.parametrize(
    "moq, pack, qty",
    [(None, None, 328), (None, 0, 328), (None, 24, 336), (500, 24, 504), (0, None, 328)],
)
def test_order_size(spark, moq, pack, qty):
    inv = [stock(1, "wh_01", "warehouse", 100)]
    plan = ReplenishmentPlan(tables(
        spark, inventory=inv, sales=daily_sales(1, P_DAYS),
        products=[product(1, unit_cost=4.0, lead_time_days=10, moq=moq, pack_size=pack)],
    ))
    row = plan.recommendations.collect()[0]
    assert row["shortage_qty"] == 84.0
    assert row["recommended_order_qty"] == qty
    assert row["total_order_value"] == qty * 4.0
    assert row["expected_delivery_date"] == "2026-12-11"


def test_missing_supplier_keeps_line_without_quantity(spark):
    inv = [stock(1, "wh_01", "warehouse", 100)]
    plan = ReplenishmentPlan(tables(
        spark, inventory=inv, sales=daily_sales(1, P_DAYS), products=[product(1, supplier_id=99)],
    ))
    row = plan.recommendations.collect()[0]
    assert row["recommended_order_qty"] is None and row["total_order_value"] is None
    assert row["supplier_id"] is None and row["unit_cost"] is None
    assert plan.approved_lines.count() == 0


# transfers --------------------------------------------------------------------------


def _line(spark, shortage=84.0, unit_cost=4.0, avg=20.0, qty=336):
    values = {
        "product_id": 1, "current_stock": 100.0, "reorder_point": 184.0, "safety_stock": 44.0,
        "shortage_qty": shortage, "recommended_order_qty": qty, "unit_cost": unit_cost,
        "total_order_value": qty * unit_cost, "supplier_id": 1, "supplier_name": "Acme",
        "priority": 1, "priority_label": "CRITICAL", "lead_time_days": 10,
        "expected_delivery_date": "2026-12-11", "avg_daily_demand": avg, "moq": None,
    }
    schema = (
        "product_id long, current_stock double, reorder_point double, safety_stock double, "
        "shortage_qty double, recommended_order_qty long, unit_cost double, "
        "total_order_value double, supplier_id long, supplier_name string, priority int, "
        "priority_label string, lead_time_days int, expected_delivery_date string, "
        "avg_daily_demand double, moq long"
    )
    return spark.createDataFrame([tuple(values[c] for c in RECOMMENDATION_COLUMNS)], schema)


def _donor_rows(transferable: list[float]):
    locs = ["wh_01", "wh_02", "st_001", "st_002"]
    return [stock(1, locs[i], "warehouse", int(q), minutes_old=600) for i, q in enumerate(transferable)]


def _allocate(spark, line, transferable, policy=POLICY, excess=None):
    locations = frame(spark, "locations", [
        ("wh_01", "Warehouse 1", "warehouse", "N"), ("wh_02", "Warehouse 2", "warehouse", "S"),
        ("st_001", "Store 1", "store", "N"), ("st_002", "Store 2", "store", "S"),
    ])
    stock_rows = frame(spark, "inventory_current", _donor_rows(transferable))
    donors = transfers.transfer_donors(line, transfers.transferable_stock(stock_rows, locations))
    ranked = transfers.donor_excess(donors, policy) if excess is None else excess
    state = transfers.allocation_state(ranked, policy)
    moved = transfers.transfer_allocation(state, policy).orderBy("from_location_id").collect()
    unsourced = transfers.unsourced_purchase_orders(line, donors).collect()
    residual = transfers.residual_purchase_orders(line, state).collect()
    return moved, unsourced, residual


def test_partial_cover(spark):
    moved, unsourced, residual = _allocate(spark, _line(spark), [330, 310, 295])
    assert [(m["from_location_id"], m["transfer_quantity"], m["transfer_cost"], m["cost_savings"])
            for m in moved] == [("wh_01", 50, 125.0, 75.0), ("wh_02", 30, 75.0, 45.0)]
    assert moved[0]["to_location_id"] == "warehouse_central"
    assert moved[0]["estimated_transfer_days"] == 2
    assert unsourced == []
    assert [(r["recommended_order_qty"], r["total_order_value"], r["notes"]) for r in residual] == [
        (4, 16.0, "Reduced by 80 units due to transfers")]


def test_full_cover(spark):
    moved, unsourced, residual = _allocate(spark, _line(spark), [400])
    assert [(m["transfer_quantity"]) for m in moved] == [84]
    assert unsourced == [] and residual == []


def test_break_even_does_not_pay(spark):
    moved, unsourced, residual = _allocate(spark, _line(spark, unit_cost=2.5), [400])
    assert moved == [] and unsourced == []
    assert [r["recommended_order_qty"] for r in residual] == [84]


def test_useless_donor_still_shrinks_order(spark):
    moved, unsourced, residual = _allocate(spark, _line(spark), [5])
    assert moved == [] and unsourced == []
    assert [(r["recommended_order_qty"], r["notes"]) for r in residual] == [
        (84, "Reduced by 0 units due to transfers")]


def test_no_donor_keeps_full_order(spark):
    moved, unsourced, residual = _allocate(spark, _line(spark), [])
    assert moved == [] and residual == []
    assert [r["recommended_order_qty"] for r in unsourced] == [336]


def test_cheap_product_refused_offer_does_not_consume(spark):
    # shortage 25, cost 2.375; excesses 20.75 then 10.75 (a running sum ships nothing)
    schema = ("product_id long, location_id string, location_name string, transferrable_qty long, "
              "shortage_qty double, avg_daily_demand double, unit_cost double, "
              "priority_label string, excess_qty double, donor_rank int")
    ranked = spark.createDataFrame([
        (1, "wh_01", "Warehouse 1", 30, 25.0, 1.0, 2.375, "CRITICAL", 20.75, 1),
        (1, "wh_02", "Warehouse 2", 20, 25.0, 1.0, 2.375, "CRITICAL", 10.75, 2),
    ], schema)
    line = _line(spark, shortage=25.0, unit_cost=2.375, qty=60)
    state = transfers.allocation_state(ranked, POLICY)
    moved = transfers.transfer_allocation(state, POLICY).collect()
    assert [(m["from_location_id"], m["transfer_quantity"]) for m in moved] == [("wh_02", 10)]
    assert moved[0]["cost_savings"] == pytest.approx(0.53125)
    residual = transfers.residual_purchase_orders(line, state).collect()
    assert [(r["recommended_order_qty"], r["total_order_value"]) for r in residual] == [(14, 33.84375)]


# approvals ----------------------------------------------------------------------------


@pytest.mark.parametrize("value, level", [
    (10000.0, "supervisor"), (10000.01, "manager"), (50000.0, "manager"),
    (50000.01, "director"), (100000.0, "director"), (100000.01, "executive"),
])
def test_approval_tiers(spark, value, level):
    df = spark.createDataFrame([(value,)], "total_value double")
    row = df.select(approvals._tier(F.col("total_value"), POLICY).alias("t")).collect()[0]["t"]
    assert row["approval_level"] == level


def _summary(spark, value: float):
    cols = ["transfers_recommended", "purchase_orders_recommended", "units_via_transfer",
            "units_via_purchase", "transfer_cost", "purchase_order_value",
            "cost_savings_from_transfers", "original_po_count", "original_po_value"]
    schema = ", ".join(f"{c} {'long' if c.endswith(('recommended', 'count')) or c.startswith('units') else 'double'}"
                       for c in cols)
    return spark.createDataFrame([(0, 1, 0, 10, 0.0, value, 0.0, 1, value)], schema)


@pytest.mark.parametrize("value, status", [(5000.0, "auto_approved"), (5000.01, "pending")])
def test_auto_approval_on_whole_submission(spark, value, status):
    header = approvals.submission_header(_summary(spark, value), POLICY)
    orders = _line(spark, qty=10, unit_cost=value / 10).withColumn("notes", F.lit(None).cast("string"))
    queue = approvals.purchase_approval_records(orders, header, POLICY)
    row = approvals.auto_approval(queue, header, POLICY).collect()[0]
    assert row["status"] == status
    assert (row["approved_by"] == "system") == (status == "auto_approved")


def test_nothing_short_gives_empty_lines_and_zero_summaries(spark):
    inv = [stock(1, "wh_01", "warehouse", 10_000)]
    plan = ReplenishmentPlan(tables(spark, inventory=inv, sales=daily_sales(1, P_DAYS),
                                    products=[product(1)]))
    assert plan.approved_lines.count() == 0
    summary = plan.transfer_summary.collect()[0].asDict()
    assert all(v == 0 for v in summary.values())
    assert plan.reorder_summary.collect()[0].asDict() == {
        "items_needing_reorder": 0, "total_order_value": 0.0, "total_units_to_order": 0,
        "critical_orders": 0, "high_priority_orders": 0, "normal_priority_orders": 0,
        "unique_suppliers": 0, "avg_order_value": 0.0}
    assert plan.header.collect()[0]["approval_level"] == "supervisor"


def test_swapped_service_levels_produce_low_and_high(spark):
    policy = Policy(service_level_standard=0.995, service_level_critical=0.95)
    inv = [stock(1, "wh_01", "warehouse", 50)]
    plan = ReplenishmentPlan(
        tables(spark, inventory=inv, sales=daily_sales(1, P_DAYS), products=[product(1)]), policy)
    row = plan.recommendations.collect()[0]
    assert plan.stock_status.collect()[0]["stock_status"] == "low"
    assert (row["priority"], row["priority_label"]) == (2, "HIGH")


def test_remainder_below_one_gives_zero_units_with_value(spark):
    schema = ("product_id long, location_id string, location_name string, transferrable_qty long, "
              "shortage_qty double, avg_daily_demand double, unit_cost double, "
              "priority_label string, excess_qty double, donor_rank int")
    ranked = spark.createDataFrame(
        [(1, "wh_01", "Warehouse 1", 20, 10.5, 1.0, 4.0, "CRITICAL", 10.25, 1)], schema)
    state = transfers.allocation_state(ranked, POLICY)
    assert [m["transfer_quantity"] for m in transfers.transfer_allocation(state, POLICY).collect()] == [10]
    line = _line(spark, shortage=10.5, unit_cost=4.0, qty=40)
    residual = transfers.residual_purchase_orders(line, state).collect()
    assert [(r["recommended_order_qty"], r["total_order_value"], r["notes"]) for r in residual] == [
        (0, 1.0, "Reduced by 10 units due to transfers")]
