"""Stock health: the fresh inventory snapshot and its warehouse and store rollups.

Every function is DataFrame in, DataFrame out, and lazy. Location types are
compared exactly as stored ('warehouse', 'store'); variants such as ' Store'
reach neither rollup, which is the job's rule, not an accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import flag, hours_between, sum_or_zero, zero_as_one
from ..policy import Policy

SNAPSHOT_COLUMNS = [
    "product_id", "sku", "product_name", "location_id", "location_type",
    "quantity_on_hand", "quantity_reserved", "quantity_available", "last_updated",
]
PRODUCT_TERMS = ["unit_cost", "unit_price", "supplier_id", "lead_time_days"]


def fresh_active(inventory: DataFrame, policy: Policy) -> DataFrame:
    """Active stock rows counted at or after as_of - freshness (no upper bound)."""
    return inventory.filter(
        F.col("is_active") & (F.col("last_updated") >= F.lit(policy.fresh_since))
    )


def inventory_snapshot(inventory: DataFrame, products: DataFrame, policy: Policy) -> DataFrame:
    """Fresh, active stock rows with their product's cost, price, supplier and lead time."""
    terms = products.select("product_id", *PRODUCT_TERMS)
    return (
        fresh_active(inventory, policy)
        .select(*SNAPSHOT_COLUMNS)
        .join(terms, "product_id", "inner")
        .select(*SNAPSHOT_COLUMNS, *PRODUCT_TERMS)
    )


def snapshot_summary(snapshot: DataFrame, policy: Policy) -> DataFrame:
    """One row: snapshot rows, distinct locations, units, stock value, rows per type."""
    return snapshot.agg(
        F.count(F.lit(1)).alias("total_skus"),
        F.count_distinct("location_id").alias("total_locations"),
        sum_or_zero("quantity_on_hand").cast("long").alias("total_units"),
        F.coalesce(
            F.sum(F.col("quantity_on_hand") * F.col("unit_cost")), F.lit(0.0)
        ).alias("total_value"),
        F.count_if(F.col("location_type") == "warehouse").alias("warehouses"),
        F.count_if(F.col("location_type") == "store").alias("stores"),
    ).select(F.lit(policy.as_of).alias("as_of"), "*")


# warehouses -----------------------------------------------------------------


def warehouse_turnover(snapshot: DataFrame) -> DataFrame:
    """Warehouse rows with available / reserved (a reserved of 0 counts as 1)."""
    return snapshot.filter(F.col("location_type") == "warehouse").select(
        "product_id", "location_id", "quantity_on_hand", "quantity_reserved",
        "quantity_available",
        (
            F.col("quantity_available").cast("double")
            / zero_as_one("quantity_reserved").cast("double")
        ).alias("stock_turnover_ratio"),
    )


def warehouse_days_of_supply(turnover: DataFrame) -> DataFrame:
    """Available units over the product's mean reserved units across its warehouse rows.

    A product has at most one row per warehouse, so a window over its rows stays small and
    the stock table is read once.
    """
    mean_reserved = F.avg("quantity_reserved").over(Window.partitionBy("product_id"))
    return turnover.select(
        "product_id", "location_id", "quantity_available", "quantity_reserved",
        "stock_turnover_ratio",
        (F.col("quantity_available") / zero_as_one(mean_reserved)).alias("days_of_supply"),
    )


def warehouse_summary(turnover: DataFrame) -> DataFrame:
    """Per product: warehouse units on hand, available and reserved, and warehouse rows."""
    return turnover.groupBy("product_id").agg(
        sum_or_zero("quantity_on_hand").cast("long").alias("total_on_hand"),
        sum_or_zero("quantity_available").cast("long").alias("total_available"),
        sum_or_zero("quantity_reserved").cast("long").alias("total_reserved"),
        F.count("location_id").alias("warehouse_count"),
    )


def warehouse_metrics(turnover: DataFrame) -> DataFrame:
    """One row: warehouses, products, units on hand and the unweighted mean turnover ratio."""
    return turnover.agg(
        F.count_distinct("location_id").alias("warehouse_count"),
        F.count_distinct("product_id").alias("total_products"),
        sum_or_zero("quantity_on_hand").cast("long").alias("total_capacity_utilized"),
        F.avg("stock_turnover_ratio").alias("avg_turnover_ratio"),
    )


# stores ---------------------------------------------------------------------


def store_risk_flags(snapshot: DataFrame, policy: Policy) -> DataFrame:
    """Store rows flagged for stockout risk (available <= reserved) and overstock
    (available > overstock_multiple x reserved)."""
    avail, reserved = F.col("quantity_available"), F.col("quantity_reserved")
    return snapshot.filter(F.col("location_type") == "store").select(
        "product_id", "location_id", "quantity_on_hand", "quantity_reserved",
        "quantity_available",
        flag(avail <= reserved).alias("stockout_risk"),
        flag(avail > F.lit(policy.overstock_multiple) * reserved).alias("overstock_flag"),
    )


def store_summary(flags: DataFrame) -> DataFrame:
    """Per product: store units, stores at risk, stores overstocked and store rows."""
    return flags.groupBy("product_id").agg(
        sum_or_zero("quantity_on_hand").cast("long").alias("total_on_hand"),
        sum_or_zero("quantity_available").cast("long").alias("total_available"),
        sum_or_zero("quantity_reserved").cast("long").alias("total_reserved"),
        sum_or_zero("stockout_risk").cast("long").alias("stores_at_risk"),
        sum_or_zero("overstock_flag").cast("long").alias("stores_overstocked"),
        F.count(F.lit(1)).alias("store_count"),
    )


def store_alerts(flags: DataFrame) -> DataFrame:
    """One row: stores, products, stockout risks and overstocks across the network."""
    return flags.agg(
        F.count_distinct("location_id").alias("store_count"),
        F.count_distinct("product_id").alias("total_products"),
        sum_or_zero("stockout_risk").cast("long").alias("stockout_risk_count"),
        sum_or_zero("overstock_flag").cast("long").alias("overstock_count"),
    )


def network_rollup(snapshot: DataFrame) -> DataFrame:
    """Per product, fresh available units in warehouses and in stores, each null
    when the product has no row of that type: both rollups in one aggregate,
    so the snapshot is shuffled once."""
    kind, avail = F.col("location_type"), F.col("quantity_available")

    def part(name: str) -> F.Column:
        here = kind == name
        return F.when(F.count_if(here) > 0, F.coalesce(F.sum(F.when(here, avail)), F.lit(0)))

    return (
        snapshot.filter(kind.isin("warehouse", "store"))
        .groupBy("product_id")
        .agg(
            part("warehouse").cast("long").alias("total_available_warehouse"),
            part("store").cast("long").alias("total_available_store"),
        )
    )


# stock reports ----------------------------------------------------------------


def stale_stock_report(inventory: DataFrame, policy: Policy) -> DataFrame:
    """Active rows counted before as_of - freshness: they count as zero for stock
    status, yet can still be donated in transfers."""
    as_of = F.lit(policy.as_of)
    return inventory.filter(
        F.col("is_active") & (F.col("last_updated") < F.lit(policy.fresh_since))
    ).select(
        "product_id", "location_id", "location_type", "last_updated",
        hours_between(as_of, F.col("last_updated")).alias("age_hours"),
        "quantity_available",
    )


def low_stock_alerts(snapshot: DataFrame, policy: Policy) -> DataFrame:
    """Fresh rows holding fewer than critical_stock_threshold available units."""
    return snapshot.filter(
        F.col("quantity_available") < F.lit(policy.critical_stock_threshold)
    ).select("product_id", "location_id", "location_type", "quantity_available")
