"""Demand statistics, safety stock, reorder points and stock status.

Sales are aggregated per product and UTC day before anything else touches
them: the partial (map-side) aggregate collapses a best-selling product's
rows inside each scan task, so no later shuffle ever sees raw sales rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import half_even, utc_date
from ..policy import Policy


def counted_sales(sales: DataFrame, policy: Policy) -> DataFrame:
    """Sales rows that count as demand: type exactly 'sale', dated from midnight
    UTC history_days before as_of on (no upper bound). Both predicates reach
    the Parquet scan; on the stored, day-partitioned sales history the same
    window on ``transaction_day`` also prunes whole day folders."""
    counted = sales.filter(
        (F.col("transaction_type") == "sale")
        & (F.col("transaction_date") >= F.lit(policy.history_start))
    )
    if "transaction_day" in sales.columns:
        counted = counted.filter(F.col("transaction_day") >= F.lit(policy.history_start.date()))
    return counted


def daily_demand(sales: DataFrame, policy: Policy) -> DataFrame:
    """Units sold per product and UTC calendar day; days without sales are absent."""
    return (
        counted_sales(sales, policy)
        .groupBy("product_id", utc_date("transaction_date").alias("transaction_date"))
        .agg(F.sum("quantity").alias("daily_demand"))
    )


def demand_statistics(daily: DataFrame, policy: Policy) -> DataFrame:
    """Mean, sample deviation, max and min of daily demand for products with at
    least min_history_days sale days. The mean is sum / count, as doubles."""
    d = F.col("daily_demand")
    return (
        daily.groupBy("product_id")
        .agg(
            F.try_divide(F.sum(d).cast("double"), F.count(d).cast("double")).alias(
                "avg_daily_demand"
            ),
            F.stddev_samp(d).alias("stddev_daily_demand"),
            F.max(d).alias("max_daily_demand"),
            F.min(d).alias("min_daily_demand"),
            F.count(F.lit(1)).alias("days_of_history"),
        )
        .filter(F.col("days_of_history") >= F.lit(policy.min_history_days))
    )


def _safety(z: float, policy: Policy) -> F.Column:
    sd = F.col("stddev_daily_demand")
    return half_even(F.lit(z) * sd * F.sqrt(F.lit(float(policy.planning_lead_time_days))))


def safety_stock(stats: DataFrame, policy: Policy) -> DataFrame:
    """Safety stock z x deviation x sqrt(planning lead time) at three service levels."""
    return stats.select(
        "*",
        _safety(policy.z_standard, policy).alias("safety_stock_standard"),
        _safety(policy.z_high, policy).alias("safety_stock_high"),
        _safety(policy.z_critical, policy).alias("safety_stock_critical"),
    )


def reorder_point(safety: DataFrame, policy: Policy) -> DataFrame:
    """Planning-lead-time demand plus the (already rounded) standard safety stock."""
    rp = half_even(
        F.col("avg_daily_demand") * F.lit(policy.planning_lead_time_days)
        + F.col("safety_stock_standard")
    )
    return safety.select(
        "product_id", "avg_daily_demand", "stddev_daily_demand", "safety_stock_standard",
        "safety_stock_high", "safety_stock_critical", rp.alias("reorder_point"),
    )


def network_availability(points: DataFrame, rollup: DataFrame) -> DataFrame:
    """Fresh available units per analysed product in warehouses, stores and total,
    from ``inventory.network_rollup``; products without stock rows stay."""
    return (
        points.join(rollup, "product_id", "left")
        .select(
            "product_id", "avg_daily_demand", "safety_stock_standard", "safety_stock_high",
            "safety_stock_critical", "reorder_point", "total_available_warehouse",
            "total_available_store",
            (
                F.coalesce("total_available_warehouse", F.lit(0))
                + F.coalesce("total_available_store", F.lit(0))
            ).cast("long").alias("total_available"),
        )
    )


def stock_status(availability: DataFrame) -> DataFrame:
    """First of: below critical stock, below standard stock, below reorder point."""
    t = F.col("total_available")
    status = (
        F.when(t < F.col("safety_stock_critical"), "critical")
        .when(t < F.col("safety_stock_standard"), "low")
        .when(t < F.col("reorder_point"), "adequate")
        .otherwise("excess")
    )
    return availability.select("*", status.alias("stock_status"))


def stock_status_summary(status: DataFrame, policy: Policy) -> DataFrame:
    """One row: analysed products per status, mean and total standard safety stock, and the policy used."""
    s = F.col("stock_status")
    return status.agg(
        F.count(F.lit(1)).alias("products_analyzed"),
        F.count_if(s == "critical").alias("critical_stock_items"),
        F.count_if(s == "low").alias("low_stock_items"),
        F.count_if(s == "adequate").alias("adequate_stock_items"),
        F.count_if(s == "excess").alias("excess_stock_items"),
        F.avg("safety_stock_standard").alias("avg_safety_stock_units"),
        F.coalesce(F.sum("safety_stock_standard"), F.lit(0.0)).alias("total_safety_stock_needed"),
    ).select(
        "*",
        F.lit(policy.planning_lead_time_days).cast("int").alias("planning_lead_time_days"),
        F.lit(policy.service_level_standard).alias("service_level_standard"),
        F.lit(policy.service_level_high).alias("service_level_high"),
        F.lit(policy.service_level_critical).alias("service_level_critical"),
    )


def days_of_cover(status: DataFrame) -> DataFrame:
    """How many days of mean demand the fresh network stock lasts."""
    avg = F.col("avg_daily_demand")
    cover = F.when(avg > 0, F.col("total_available") / avg)
    return status.select(
        "product_id", "total_available", "avg_daily_demand", "stock_status",
        cover.alias("days_of_cover"),
    )


def demand_quantiles_approx(daily: DataFrame, policy: Policy, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of daily demand per analysed product.

    percentile_approx keeps a mergeable sketch per group, so a product with a long history is summarised without
    sorting its days in one task. It skips days of unknown demand, which count as days of history all the same.
    """
    q = F.percentile_approx("daily_demand", [0.5, 0.95], accuracy)
    return (
        daily.groupBy("product_id")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("days_of_history"))
        .filter(F.col("days_of_history") >= F.lit(policy.min_history_days))
        .select(
            "product_id",
            F.col("_q")[0].cast("long").alias("p50_daily_demand"),
            F.col("_q")[1].cast("long").alias("p95_daily_demand"),
            "days_of_history",
        )
    )


def active_products_approx(sales: DataFrame, policy: Policy, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, counted sale rows and an HyperLogLog++ estimate of distinct products."""
    return (
        counted_sales(sales, policy)
        .groupBy(utc_date("transaction_date").alias("transaction_date"))
        .agg(
            F.count(F.lit(1)).alias("sale_rows"),
            F.approx_count_distinct("product_id", rsd).alias("distinct_products"),
        )
    )
