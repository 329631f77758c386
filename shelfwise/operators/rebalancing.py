"""Transfers straight from locations with too much stock to those short of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..policy import Policy

SHIPMENTS = (
    "array<struct<lane_id: bigint, from_location_id: string, to_location_id: string, "
    "distance_factor: double, transit_days: int, quantity: bigint>>"
)


def _offers(snapshot: DataFrame, lanes: DataFrame, policy: Policy) -> DataFrame:
    """(product, lane) pairs that could ship at all: what is too small or too dear at the start stays so."""
    reserved, available = F.col("quantity_reserved"), F.col("quantity_available")
    least = F.lit(policy.min_transfer_qty)
    surplus = snapshot.select(
        "product_id", "unit_cost", F.col("location_id").alias("from_location_id"),
        (available - F.lit(policy.overstock_multiple) * reserved).alias("excess"),
    ).filter(F.col("excess") >= least)
    short = snapshot.select(
        "product_id", F.col("location_id").alias("to_location_id"), (reserved - available).alias("need")
    ).filter(F.col("need") >= least)
    unit_price = F.lit(policy.transfer_cost_per_unit) * F.col("distance_factor")
    return (
        surplus.join(short, "product_id")
        .filter("from_location_id != to_location_id")
        .join(lanes, ["from_location_id", "to_location_id"])
        .filter(F.col("unit_cost") > unit_price)
    )


def location_rebalancing(snapshot: DataFrame, lanes: DataFrame, policy: Policy) -> DataFrame:
    """Shipments that cover locations' needs from others' excess, cheapest lanes first.

    A product's lanes are visited one after the other, each offering what is left of both its
    ends, in a fold over the product's offers. Their number is bounded by that of the lanes.
    """
    no_transit = F.col("transit_days").isNull()
    offer = F.struct(
        "distance_factor", no_transit.alias("no_transit"), "transit_days", "lane_id",
        "from_location_id", "to_location_id", "excess", "need",
    )
    per_product = _offers(snapshot, lanes, policy).groupBy("product_id").agg(
        F.first("unit_cost").alias("unit_cost"), F.sort_array(F.collect_list(offer)).alias("offers")
    )

    def moved(shipped, end, place):
        """Units that earlier shipments took from or brought to a location."""
        return F.aggregate(
            shipped, F.lit(0).cast("long"),
            lambda total, s: total + F.when(s[end] == place, s["quantity"]).otherwise(F.lit(0)),
        )

    def visit(shipped, o):
        left = F.least(
            o["excess"] - moved(shipped, "from_location_id", o["from_location_id"]),
            o["need"] - moved(shipped, "to_location_id", o["to_location_id"]),
        )
        shipment = F.struct(
            o["lane_id"].alias("lane_id"), o["from_location_id"].alias("from_location_id"),
            o["to_location_id"].alias("to_location_id"), o["distance_factor"].alias("distance_factor"),
            o["transit_days"].alias("transit_days"), left.alias("quantity"),
        )
        return F.when(
            left >= F.lit(policy.min_transfer_qty), F.concat(shipped, F.array(shipment).cast(SHIPMENTS))
        ).otherwise(shipped)

    quantity = F.col("s.quantity")
    cost = quantity * F.lit(policy.transfer_cost_per_unit) * F.col("s.distance_factor")
    avoided = quantity * F.col("unit_cost")
    return per_product.select(
        "product_id", "unit_cost",
        F.explode(F.aggregate("offers", F.array().cast(SHIPMENTS), visit)).alias("s"),
    ).select(
        "product_id", "s.lane_id", "s.from_location_id", "s.to_location_id",
        quantity.alias("transfer_quantity"), cost.alias("transfer_cost"),
        avoided.alias("purchase_cost_avoided"), (avoided - cost).alias("cost_savings"), "s.transit_days",
    )
