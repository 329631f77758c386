"""Reorder planning: which analysed products to reorder, how much, from whom, when.

Quantities follow the job's order of operations exactly: shortage plus
lead-time demand plus standard safety stock, rounded half to even, then
raised to the minimum order quantity, then rounded up to whole packs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import half_even, max_or_null, sum_or_zero
from ..policy import Policy

REORDER_STATUSES = ("critical", "low", "adequate")
TERMS = ["supplier_id", "supplier_name", "unit_cost", "moq", "lead_time_days", "pack_size"]

RECOMMENDATION_COLUMNS = [
    "product_id", "current_stock", "reorder_point", "safety_stock", "shortage_qty",
    "recommended_order_qty", "unit_cost", "total_order_value", "supplier_id",
    "supplier_name", "priority", "priority_label", "lead_time_days",
    "expected_delivery_date", "avg_daily_demand", "moq",
]


def reorder_candidates(status: DataFrame) -> DataFrame:
    """Products whose status calls for a reorder and whose stock is at or below
    the reorder point."""
    return status.filter(
        F.col("stock_status").isin(*REORDER_STATUSES)
        & (F.col("total_available") <= F.col("reorder_point"))
    )


def supplier_terms(candidates: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Candidates with their six supplier terms; all six are null unless the
    product's supplier exists in the supplier table."""
    catalogue = products.select(
        "product_id", "supplier_id", "unit_cost", "moq", "lead_time_days", "pack_size"
    ).join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "inner")
    return candidates.join(catalogue, "product_id", "left").select(
        "product_id", "stock_status", "total_available", "reorder_point",
        "safety_stock_standard", "avg_daily_demand", *TERMS,
    )


def _shortage() -> F.Column:
    return max_or_null(F.col("reorder_point") - F.col("total_available"), F.lit(0.0))


def _raw_quantity() -> F.Column:
    """Shortage, demand over the product's own lead time and standard safety stock, as a whole number."""
    return half_even(
        _shortage() + F.col("avg_daily_demand") * F.col("lead_time_days") + F.col("safety_stock_standard")
    )


def order_quantity(terms: DataFrame) -> DataFrame:
    """Shortage below the reorder point, demand over the product's own lead time,
    and the raw order quantity."""
    return terms.select(
        "product_id", "stock_status", "total_available", "reorder_point",
        "safety_stock_standard", "avg_daily_demand", "lead_time_days",
        _shortage().alias("shortage_quantity"),
        (F.col("avg_daily_demand") * F.col("lead_time_days")).alias("lead_time_demand"),
        _raw_quantity().alias("recommended_order_qty"),
    )


def _moq_floor(qty: F.Column, moq: F.Column) -> F.Column:
    return F.when(qty.isNull(), F.lit(None)).otherwise(
        F.greatest(qty, F.coalesce(moq, F.lit(1)).cast("double"))
    )


def _pack_round(qty: F.Column, pack: F.Column) -> F.Column:
    packs = F.ceil(qty / pack) * pack
    return F.when(pack > 0, packs.cast("double")).otherwise(qty)


def moq_floor(terms: DataFrame) -> DataFrame:
    """Order quantity raised to the minimum order quantity (null MOQ reads as 1)."""
    return terms.select("product_id", _raw_quantity().alias("raw_order_qty"), "moq").withColumn(
        "recommended_order_qty", _moq_floor(F.col("raw_order_qty"), F.col("moq"))
    )


def pack_size_rounding(terms: DataFrame) -> DataFrame:
    """Quantity rounded up to whole packs (null or zero pack leaves it), and its value."""
    floored = _moq_floor(_raw_quantity(), F.col("moq"))
    return terms.select(
        "product_id", "pack_size", "unit_cost",
        _pack_round(floored, F.col("pack_size")).alias("recommended_order_qty"),
    ).withColumn("order_value", F.col("recommended_order_qty") * F.col("unit_cost"))


def _priority(status: F.Column) -> tuple[F.Column, F.Column]:
    number = (
        F.when(status == "critical", 1).when(status == "low", 2).when(status == "adequate", 3)
    ).cast("int")
    label = (
        F.when(status == "critical", "CRITICAL").when(status == "low", "HIGH")
        .when(status == "adequate", "NORMAL")
    )
    return number, label


def reorder_priority(candidates: DataFrame) -> DataFrame:
    """Numeric priority and label per candidate: critical 1, low 2, adequate 3."""
    number, label = _priority(F.col("stock_status"))
    return candidates.select(
        "product_id", "stock_status", number.alias("priority"), label.alias("priority_label")
    )


def _delivery(lead: F.Column, policy: Policy) -> F.Column:
    return F.date_format(F.date_add(F.lit(policy.run_date), lead), "yyyy-MM-dd")


def expected_delivery(terms: DataFrame, policy: Policy) -> DataFrame:
    """Run date plus the product's lead time, as YYYY-MM-DD text."""
    return terms.select(
        "product_id", "lead_time_days",
        _delivery(F.col("lead_time_days"), policy).alias("expected_delivery_date"),
    )


def reorder_recommendations(terms: DataFrame, policy: Policy, *kept: str) -> DataFrame:
    """The sized, priced and prioritised reorder list, one row per candidate, with the ``kept`` columns of the terms.

    Built in one projection over the terms. Unsorted; ``sorted_recommendations`` orders it.
    """
    qty = _pack_round(_moq_floor(_raw_quantity(), F.col("moq")), F.col("pack_size"))
    number, label = _priority(F.col("stock_status"))
    return terms.select(
        "product_id",
        F.col("total_available").cast("double").alias("current_stock"),
        "reorder_point",
        F.col("safety_stock_standard").alias("safety_stock"),
        _shortage().alias("shortage_qty"),
        qty.alias("_qty"),
        "unit_cost", "supplier_id", "supplier_name",
        number.alias("priority"), label.alias("priority_label"), "lead_time_days",
        _delivery(F.col("lead_time_days"), policy).alias("expected_delivery_date"),
        "avg_daily_demand", "moq", *kept,
    ).withColumns({
        "recommended_order_qty": F.col("_qty").cast("long"),
        "total_order_value": F.col("_qty") * F.col("unit_cost"),
    }).select(*RECOMMENDATION_COLUMNS, *kept)


def list_order(value_col: str = "total_order_value") -> list[F.Column]:
    """Order of the reorder list: priority, value descending (nulls last), product."""
    return [F.col("priority").asc(), F.col(value_col).desc_nulls_last(), F.col("product_id").asc()]


def sorted_recommendations(recommendations: DataFrame) -> DataFrame:
    """The reorder list in its presentation order."""
    return recommendations.orderBy(*list_order())


def reorder_summary(recommendations: DataFrame) -> DataFrame:
    """One row of reorder-list totals; every column is 0 when the list is empty."""
    p = F.col("priority")
    n = F.count(F.lit(1))
    return recommendations.agg(
        n.alias("items_needing_reorder"),
        F.coalesce(F.sum("total_order_value"), F.lit(0.0)).alias("total_order_value"),
        sum_or_zero("recommended_order_qty").cast("long").alias("total_units_to_order"),
        F.count_if(p == 1).alias("critical_orders"),
        F.count_if(p == 2).alias("high_priority_orders"),
        F.count_if(p == 3).alias("normal_priority_orders"),
        F.count_distinct("supplier_id").alias("unique_suppliers"),
        F.when(n == 0, F.lit(0.0)).otherwise(F.avg("total_order_value")).alias("avg_order_value"),
    )
