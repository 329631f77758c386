"""Approval: one submission per run, its tier, its queue lines and their status.

A run makes one submission. Its header (id, total value, tier and plan
totals) is one row by construction, since it comes from a global aggregate;
run-level values reach each line as scalar subqueries, which Spark evaluates
once and inlines, so no line is joined to anything. The submission summary is
one aggregate over the header row and its lines grouped by ``submission_id``,
so stored lines of several submissions can be summarised together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..policy import Policy

QUEUE_COLUMNS = [
    "submission_id", "approval_type", "product_id", "from_location", "to_location",
    "supplier_id", "quantity", "estimated_cost", "priority", "approval_level", "status",
    "submitted_at", "metadata", "approved_at", "approved_by",
]
SUMMARY_COLUMNS = [
    "transfers_recommended", "purchase_orders_recommended", "units_via_transfer",
    "units_via_purchase", "transfer_cost", "purchase_order_value",
    "cost_savings_from_transfers", "original_po_count", "original_po_value",
]
JSON_WITH_NULLS = {"ignoreNullFields": "false"}


def _tier(total: Column, policy: Policy) -> Column:
    """struct(level, approvers, threshold) of the first tier the value exceeds."""
    *ranked, last = sorted(policy.tiers, key=lambda t: -t.threshold)

    def info(t) -> Column:
        return F.struct(
            F.lit(t.level).alias("approval_level"),
            F.array(*[F.lit(a) for a in t.approvers]).alias("approvers"),
            F.lit(float(t.threshold)).alias("threshold"),
        )

    chain = None
    for t in ranked:
        cond = total > F.lit(float(t.threshold))
        chain = F.when(cond, info(t)) if chain is None else chain.when(cond, info(t))
    return info(last) if chain is None else chain.otherwise(info(last))


def submission_header(summary: DataFrame, policy: Policy) -> DataFrame:
    """One row per submission: id, total value, tier, and the plan totals."""
    total = F.col("transfer_cost") + F.col("purchase_order_value")
    return summary.select(
        F.lit(policy.submission_id).alias("submission_id"),
        total.alias("total_value"),
        *SUMMARY_COLUMNS,
    ).withColumn("_tier", _tier(F.col("total_value"), policy)).select(
        "submission_id", "total_value", "_tier.*", *SUMMARY_COLUMNS
    )


def submission_value(header: DataFrame) -> DataFrame:
    """The submission id and its total value (transfer cost plus remaining order value)."""
    return header.select("submission_id", "total_value")


def approval_tier(header: DataFrame) -> DataFrame:
    """The submission with its approval level, approvers and the threshold it exceeded."""
    return header.select("submission_id", "total_value", "approval_level", "approvers", "threshold")


def run_value(header: DataFrame, column: str) -> Column:
    """A column of the run's one-row header, as a scalar subquery."""
    return header.select(column).scalar()


def _with_tier(lines: DataFrame, header: DataFrame, policy: Policy) -> DataFrame:
    return lines.withColumn("submission_id", F.lit(policy.submission_id)).withColumn(
        "approval_level", run_value(header, "approval_level")
    )


def transfer_approval_records(transfers: DataFrame, header: DataFrame, policy: Policy) -> DataFrame:
    """One pending approval line per recommended transfer, with JSON metadata."""
    meta = F.to_json(
        F.struct(
            F.col("cost_savings").alias("cost_savings"),
            F.col("reason").alias("reason"),
            F.col("estimated_transfer_days").alias("estimated_days"),
        ),
        JSON_WITH_NULLS,
    )
    return _with_tier(transfers, header, policy).select(
        "submission_id",
        F.lit("transfer").alias("approval_type"),
        "product_id",
        F.col("from_location_id").alias("from_location"),
        F.col("to_location_id").alias("to_location"),
        F.lit(None).cast("long").alias("supplier_id"),
        F.col("transfer_quantity").alias("quantity"),
        F.col("transfer_cost").alias("estimated_cost"),
        "priority",
        "approval_level",
        F.lit("pending").alias("status"),
        F.lit(policy.as_of).alias("submitted_at"),
        meta.alias("metadata"),
        F.lit(None).cast("timestamp").alias("approved_at"),
        F.lit(None).cast("string").alias("approved_by"),
    )


def purchase_approval_records(orders: DataFrame, header: DataFrame, policy: Policy) -> DataFrame:
    """One pending approval line per remaining purchase order, with JSON metadata."""
    meta = F.to_json(
        F.struct(
            F.col("supplier_name").alias("supplier_name"),
            F.col("lead_time_days").alias("lead_time_days"),
            F.col("expected_delivery_date").alias("expected_delivery"),
            F.col("current_stock").alias("current_stock"),
            F.col("reorder_point").alias("reorder_point"),
        ),
        JSON_WITH_NULLS,
    )
    return _with_tier(orders, header, policy).select(
        "submission_id",
        F.lit("purchase_order").alias("approval_type"),
        "product_id",
        F.lit(None).cast("string").alias("from_location"),
        F.lit(None).cast("string").alias("to_location"),
        "supplier_id",
        F.col("recommended_order_qty").alias("quantity"),
        F.col("total_order_value").alias("estimated_cost"),
        F.col("priority_label").alias("priority"),
        "approval_level",
        F.lit("pending").alias("status"),
        F.lit(policy.as_of).alias("submitted_at"),
        meta.alias("metadata"),
        F.lit(None).cast("timestamp").alias("approved_at"),
        F.lit(None).cast("string").alias("approved_by"),
    )


def approval_queue(transfer_lines: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Transfer and purchase lines in one table; columns a type does not use are null."""
    return transfer_lines.select(*QUEUE_COLUMNS).unionByName(purchase_lines.select(*QUEUE_COLUMNS))


def auto_approval(queue: DataFrame, header: DataFrame, policy: Policy) -> DataFrame:
    """Every line of the run's submission is approved by 'system' at as_of when
    the whole submission is worth at most auto_approve_threshold."""
    small = run_value(header, "total_value") <= F.lit(policy.auto_approve_threshold)
    return queue.select(
        *[
            F.when(small, F.lit("auto_approved")).otherwise(F.col("status")).alias(c)
            if c == "status"
            else F.when(small, F.lit(policy.as_of)).otherwise(F.col(c)).alias(c)
            if c == "approved_at"
            else F.when(small, F.lit("system")).otherwise(F.col(c)).alias(c)
            if c == "approved_by"
            else F.col(c)
            for c in QUEUE_COLUMNS
        ]
    )


HEADER_COLUMNS = ["total_value", "approval_level", "approvers", "threshold", *SUMMARY_COLUMNS]


def submission_summary(lines: DataFrame, header: DataFrame) -> DataFrame:
    """One row per header row (submission), also when it has no lines (then
    pending_approval): line counts per type, auto-approved and critical lines.

    Header rows and lines are unioned and aggregated by submission_id in one
    pass; the header's values travel as one struct that only its own row
    carries, so no join is needed."""
    head_struct = F.struct(*[F.col(c) for c in HEADER_COLUMNS])
    head = header.select(
        "submission_id", head_struct.alias("_h"),
        *[F.lit(None).cast("string").alias(c) for c in ("approval_type", "status", "priority")],
    )
    body = lines.select(
        "submission_id", F.lit(None).cast(head.schema["_h"].dataType).alias("_h"),
        "approval_type", "status", "priority",
    )
    line = F.col("_h").isNull()
    counts = head.unionByName(body).groupBy("submission_id").agg(
        F.first("_h", ignorenulls=True).alias("_h"),
        F.count_if(line).alias("total_items"),
        F.count_if(line & (F.col("approval_type") == "transfer")).alias("transfer_items"),
        F.count_if(line & (F.col("approval_type") == "purchase_order")).alias(
            "purchase_order_items"
        ),
        F.count_if(line & (F.col("status") == "auto_approved")).alias("_auto_lines"),
        F.count_if(line & (F.col("priority") == "CRITICAL")).alias("critical_count"),
    ).filter(F.col("_h").isNotNull())
    auto = F.col("_auto_lines") > 0
    return counts.select(
        "submission_id", "_h.approval_level", "_h.approvers", "total_items", "transfer_items",
        "purchase_order_items", "_h.total_value",
        F.when(auto, "auto_approved").otherwise("pending_approval").alias("status"),
        auto.alias("auto_approved"),
        "_h.units_via_transfer", "_h.units_via_purchase", "_h.cost_savings_from_transfers",
        "critical_count", "_h.transfers_recommended", "_h.purchase_orders_recommended",
        "_h.transfer_cost", "_h.purchase_order_value", "_h.original_po_count",
        "_h.original_po_value",
    )
