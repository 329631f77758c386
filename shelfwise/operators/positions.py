"""One row per product with all that planning needs of it, each input table read once.

A single aggregate over the stock table gives a product's fresh units and the locations that can spare some.
Products and suppliers are looked up once, after that aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..policy import Policy
from .reorder import TERMS


def stock_positions(inventory: DataFrame, locations: DataFrame, policy: Policy) -> DataFrame:
    """Per product with active stock: fresh available units in warehouses and in stores (null without a fresh row
    there), and ``donors``, the known locations with units free to move, however old their count.

    A product has one stock row per location, which bounds the array.
    """
    kind, available = F.col("location_type"), F.col("quantity_available")
    fresh = F.col("last_updated") >= F.lit(policy.fresh_since)
    free = available - F.col("quantity_reserved")
    spare = F.col("_known") & (available > 0) & (free > 0)

    def total(name: str) -> F.Column:
        here = fresh & (kind == name)
        return F.when(F.count_if(here) > 0, F.coalesce(F.sum(F.when(here, available)), F.lit(0))).cast("long")

    donor = F.struct("location_id", "location_name", free.alias("transferrable_qty"))
    return (
        inventory.filter("is_active")
        .select("product_id", "location_id", "location_type", "quantity_available", "quantity_reserved", "last_updated")
        .join(locations.select("location_id", "location_name", F.lit(True).alias("_known")), "location_id", "left")
        .groupBy("product_id")
        .agg(total("warehouse").alias("total_available_warehouse"), total("store").alias("total_available_store"),
             F.collect_list(F.when(spare, donor)).alias("donors"))
    )


def network_positions(
    points: DataFrame, positions: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Analysed products with their stock position and supplier terms.

    Stock of a product that is not in the catalogue does not count as available. The terms are null unless
    the product's supplier exists.
    """
    known = suppliers.select("supplier_id", "supplier_name", F.lit(True).alias("_supplied"))
    catalogue = products.select(
        "product_id", "supplier_id", "unit_cost", "moq", "lead_time_days", "pack_size", F.lit(True).alias("_listed")
    ).join(known, "supplier_id", "left")
    joined = points.join(positions, "product_id", "left").join(catalogue, "product_id", "left")
    totals = {c: F.when(F.col("_listed"), F.col(c)) for c in ("total_available_warehouse", "total_available_store")}
    terms = {c: F.when(F.col("_supplied"), F.col(c)) for c in TERMS}
    return joined.withColumns(totals | terms).withColumn(
        "total_available",
        F.coalesce("total_available_warehouse", F.lit(0)) + F.coalesce("total_available_store", F.lit(0)),
    ).drop("_listed", "_supplied")
