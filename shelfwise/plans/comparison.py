"""What the replenishment plan would order, move and cost under several policies."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import demand
from ..policy import Policy
from ..sources.store import checkpoint_dir
from ..sources.tables import InputTables
from .replenishment import ReplenishmentPlan

COLUMNS = [
    "original_po_count", "transfers_recommended", "purchase_orders_recommended", "units_via_transfer",
    "units_via_purchase", "cost_savings_from_transfers", "total_value", "approval_level", "status",
]


def common_changes(base: Policy) -> dict[str, Policy]:
    """The policy itself and the changes people ask about most."""
    higher = tuple(replace(tier, threshold=100 * tier.threshold) for tier in base.tiers)
    return {
        "default": base,
        "stock_24h": base.with_(freshness=timedelta(hours=24)),
        "service_99": base.with_(service_level_standard=0.99),
        "lead_14": base.with_(planning_lead_time_days=14),
        "supply_28": base.with_(target_days_of_supply=28),
        "high_limits": base.with_(tiers=higher, auto_approve_threshold=100 * base.auto_approve_threshold),
    }


def policy_comparison(tables: InputTables, policies: Mapping[str, Policy]) -> DataFrame:
    """One row per named policy with the totals, approval level and status of its whole plan.

    Sales are read once: their demand per day, over the longest history that any policy looks at, is stored
    and serves all plans. Policies that differ only in who approves share one plan. No lines, alerts
    or notifications are stored.
    """
    sales = tables.sales_transactions
    checkpoint_dir(sales.sparkSession)
    longest = min(policies.values(), key=lambda p: p.history_start)
    daily = demand.daily_demand(sales, longest).checkpoint()
    allocated: dict[Policy, DataFrame] = {}
    rows = []
    for name, policy in policies.items():
        ordering = policy.with_(tiers=(), auto_approve_threshold=0.0)
        if ordering not in allocated:
            allocated[ordering] = ReplenishmentPlan(tables, policy, cut_lineage=True, daily_demand=daily).allocated
        plan = ReplenishmentPlan(tables, policy, allocated=allocated[ordering])
        rows.append(plan.submission_summary().select(F.lit(name).alias("policy"), *COLUMNS))
    return reduce(DataFrame.unionByName, rows)
