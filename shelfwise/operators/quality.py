"""Data-quality reports over the stock and sales inputs.

Each report is one row per check, every check present even when nothing fails
it. Sales are first reduced per product with a partial aggregate, so the
lookup against the catalogue joins one row per product instead of every sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..policy import Policy

INVENTORY_CHECKS = [
    "null_quantity", "negative_available", "available_mismatch", "unknown_location",
    "unknown_product", "type_variant", "not_active", "future_update",
]
SALES_CHECKS = [
    "repeated_delivery", "null_quantity", "nonpositive_quantity", "type_variant",
    "future_date", "unknown_product",
]


def _long_format(wide: DataFrame, checks: list[str], total: str) -> DataFrame:
    """One row per check from a one-row frame holding a count column per check."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in checks)
    return wide.select(
        F.expr(f"stack({len(checks)}, {pairs})").alias("check_name", "rows"), F.col(total)
    ).select(
        "check_name",
        F.col("rows").cast("long").alias("rows"),
        F.try_divide(F.col("rows").cast("double"), F.col(total).cast("double")).alias("share"),
    )


def inventory_quality_report(
    inventory: DataFrame, products: DataFrame, locations: DataFrame, policy: Policy
) -> DataFrame:
    """Current stock rows failing each check: null or negative quantities,
    available not equal to on hand minus reserved, unknown location or product,
    location-type variants, inactive rows and counts stamped after as_of."""
    on_hand, reserved, avail = (
        F.col("quantity_on_hand"), F.col("quantity_reserved"), F.col("quantity_available")
    )
    known_locations = locations.select("location_id", F.lit(True).alias("_known_location"))
    known_types = locations.select(
        F.col("location_type"), F.lit(True).alias("_known_type")
    ).distinct()
    known_products = products.select("product_id", F.lit(True).alias("_known_product"))
    rows = (
        inventory.join(known_locations, "location_id", "left")
        .join(known_types, "location_type", "left")
        .join(known_products, "product_id", "left")
    )
    checks: dict[str, Column] = {
        "null_quantity": on_hand.isNull() | reserved.isNull() | avail.isNull(),
        "negative_available": avail < 0,
        "available_mismatch": avail != on_hand - reserved,
        "unknown_location": F.col("_known_location").isNull(),
        "unknown_product": F.col("_known_product").isNull(),
        "type_variant": F.col("_known_type").isNull(),
        "not_active": ~F.coalesce(F.col("is_active"), F.lit(False)),
        "future_update": F.col("last_updated") > F.lit(policy.as_of),
    }
    wide = rows.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(n) for n, cond in checks.items()],
    )
    return _long_format(wide, INVENTORY_CHECKS, "_total")


def sales_quality_report(sales: DataFrame, products: DataFrame, policy: Policy) -> DataFrame:
    """Rows failing each sales check: repeated deliveries, null or non-positive quantities, type spelling variants, future dates and unknown products."""
    q, kind = F.col("quantity"), F.col("transaction_type")
    per_product = sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(q.isNull()).alias("null_quantity"),
        F.count_if(q <= 0).alias("nonpositive_quantity"),
        F.count_if(kind.isNull() | (kind != F.lower(F.trim(kind)))).alias("type_variant"),
        F.count_if(F.col("transaction_date") > F.lit(policy.as_of)).alias("future_date"),
    )
    known = products.select("product_id", F.lit(True).alias("_known"))
    flagged = per_product.join(known, "product_id", "left")
    # repeated deliveries: rows beyond the first per transaction id; grouping on the
    # id itself collapses every copy of a hot transaction map-side
    repeats = sales.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_total"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_delivery"),
    )
    totals = flagged.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("_total"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in
          ("null_quantity", "nonpositive_quantity", "type_variant", "future_date")],
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))), F.lit(0)).alias(
            "unknown_product"
        ),
    )
    return _long_format(repeats, SALES_CHECKS[:1], "_total").unionByName(
        _long_format(totals, SALES_CHECKS[1:], "_total")
    )
