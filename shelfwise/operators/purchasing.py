"""Purchase orders already placed: supplier performance and stock on its way."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..policy import Policy


def supplier_performance(orders: DataFrame, suppliers: DataFrame, policy: Policy) -> DataFrame:
    """Per supplier, how punctually and completely it delivers, and its real lead time.

    Cancelled orders and orders without a supplier do not count. A supplier missing from the
    supplier table is reported without a name. Orders are summed per supplier before the names
    are looked up, so a supplier with very many orders is reduced inside each scan task.
    """
    delivered = F.col("received_at").isNotNull()
    received_on, promised = utc_date("received_at"), F.col("expected_delivery")
    counted = delivered & F.col("quantity_received").isNotNull() & F.col("quantity_ordered").isNotNull()
    per_supplier = (
        orders.filter(F.col("supplier_id").isNotNull() & F.col("cancelled_at").isNull())
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.count_if(delivered).alias("delivered_lines"),
            F.avg(F.datediff(received_on, utc_date("ordered_at"))).alias("mean_lead_days"),
            F.avg((received_on <= promised).cast("int")).alias("on_time_rate"),
            F.try_divide(
                F.sum(F.when(counted, F.col("quantity_received"))).cast("double"),
                F.sum(F.when(counted, F.col("quantity_ordered"))).cast("double"),
            ).alias("fill_rate"),
            F.count_if(~delivered & (promised < F.lit(policy.run_date))).alias("overdue_lines"),
        )
    )
    return per_supplier.join(suppliers, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "order_lines", "delivered_lines", "mean_lead_days",
        "on_time_rate", "fill_rate", "overdue_lines",
    )


def _still_open() -> F.Column:
    """Units of an order that have not come yet; an order that brought more than was ordered leaves nothing open."""
    missing = F.col("quantity_ordered") - F.coalesce("quantity_received", F.lit(0))
    return F.greatest(F.coalesce(missing, F.lit(0)), F.lit(0))


def open_quantities(orders: DataFrame) -> DataFrame:
    """Per product, the units ordered and not yet received over its orders that were not cancelled."""
    return (
        orders.filter(F.col("cancelled_at").isNull())
        .groupBy("product_id")
        .agg(F.sum(_still_open()).alias("open_quantity"))
    )


def expected_arrivals(orders: DataFrame, first: date, last: date) -> DataFrame:
    """Per product and promised day from ``first`` to ``last``, the open units of orders that were not cancelled."""
    due = F.col("expected_delivery").between(F.lit(first), F.lit(last))
    return (
        orders.filter(F.col("cancelled_at").isNull() & due)
        .groupBy("product_id", "expected_delivery")
        .agg(F.sum(_still_open()).alias("arriving_units"))
    )


def count_open_orders(availability: DataFrame, open_orders: DataFrame) -> DataFrame:
    """Network availability with the units on their way added to the total."""
    raised = F.col("total_available") + F.coalesce("open_quantity", F.lit(0))
    return availability.join(open_orders, "product_id", "left").withColumn(
        "total_available", raised
    ).select(*availability.columns)
