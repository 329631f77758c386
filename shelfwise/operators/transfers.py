"""Transfers between locations, and the purchase orders left after them.

The allocation is a sequential fold per product: donors are tried in order of
excess, an offer is taken only if it is large enough and saves money, and an
accepted offer lowers the remaining shortage by its untruncated size. Because
a refused offer does not consume anything, a running-sum window gives wrong
answers for cheap products; the fold is written with Spark's ``aggregate``
higher-order function over each product's donor array, so it runs in the JVM.

Donor arrays are bounded: stock rows are unique per product and location and
donors must exist in the locations table, so a product has at most one donor
per location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import max_or_null, min_or_null, sum_or_zero, trunc_long
from ..policy import Policy
from .reorder import RECOMMENDATION_COLUMNS, list_order

PO_COLUMNS = [*RECOMMENDATION_COLUMNS, "notes"]


def transferable_stock(inventory: DataFrame, locations: DataFrame) -> DataFrame:
    """Active rows with units available at a known location, and the quantity free
    to move (available - reserved). No freshness or location-type filter."""
    return (
        inventory.filter(F.col("is_active") & (F.col("quantity_available") > 0))
        .select("product_id", "location_id", "quantity_available", "quantity_reserved")
        .join(
            locations.select("location_id", "location_name", "location_type", "region"),
            "location_id",
        )
        .select(
            "product_id", "location_id", "location_name", "location_type", "region",
            "quantity_available", "quantity_reserved",
            (F.col("quantity_available") - F.col("quantity_reserved")).alias("transferrable_qty"),
        )
    )


def sized_lines(recommendations: DataFrame) -> DataFrame:
    """Reorder lines that have a quantity (terms and lead time known)."""
    return recommendations.filter(F.col("recommended_order_qty").isNotNull())


def transfer_donors(recommendations: DataFrame, transferable: DataFrame) -> DataFrame:
    """Each sized reorder line paired with every location that can spare its product."""
    lines = sized_lines(recommendations).select(
        "product_id", "shortage_qty", "avg_daily_demand", "unit_cost", "priority_label"
    )
    stock = transferable.filter(F.col("transferrable_qty") > 0).select(
        "product_id", "location_id", "location_name", "transferrable_qty"
    )
    return stock.join(lines, "product_id").select(
        "product_id", "location_id", "location_name", "transferrable_qty", "shortage_qty",
        "avg_daily_demand", "unit_cost", "priority_label",
    )


def excess_qty(policy: Policy) -> Column:
    """Transferable units beyond target_days_of_supply of the product's mean demand, at least 0."""
    return max_or_null(
        F.col("transferrable_qty")
        - F.lit(policy.target_days_of_supply) * F.col("avg_daily_demand"),
        F.lit(0.0),
    )


def donor_excess(donors: DataFrame, policy: Policy) -> DataFrame:
    """Stock beyond target_days_of_supply of network demand, ranked within product."""
    rank = Window.partitionBy("product_id").orderBy(
        F.col("excess_qty").desc(), F.col("location_id").asc()
    )
    return donors.withColumn("excess_qty", excess_qty(policy)).withColumn(
        "donor_rank", F.row_number().over(rank).cast("int")
    )


def _transfer_cost(amount: Column, policy: Policy) -> Column:
    return (
        trunc_long(amount) * F.lit(policy.transfer_cost_per_unit) * F.lit(policy.distance_factor)
    )


def transfer_economics(excess: DataFrame, policy: Policy) -> DataFrame:
    """Each donor judged alone: moving min(excess, shortage) costs, avoids and saves what."""
    offer = min_or_null(F.col("excess_qty"), F.col("shortage_qty"))
    return (
        excess.select("product_id", "location_id", offer.alias("offer_qty"), "unit_cost")
        .withColumn("transfer_cost", _transfer_cost(F.col("offer_qty"), policy))
        .withColumn("purchase_cost_avoided", F.col("offer_qty") * F.col("unit_cost"))
        .withColumn("cost_savings", F.col("purchase_cost_avoided") - F.col("transfer_cost"))
        .withColumn(
            "pays",
            F.coalesce(
                (F.col("offer_qty") >= F.lit(policy.min_transfer_qty))
                & (F.col("cost_savings") > 0),
                F.lit(False),
            ),
        )
        .drop("unit_cost")
    )


def _fold(policy: Policy, donors: str = "donors") -> Column:
    """The shortage left after the ranked donors of a row, and the moves taken from them, one donor at a time."""
    move_type = "struct<location_id:string,location_name:string,amount:double>"
    start = F.struct(
        F.col("shortage_qty").alias("remainder"),
        F.array().cast(f"array<{move_type}>").alias("moves"),
    )
    cost = F.col("unit_cost")
    min_qty = F.lit(float(policy.min_transfer_qty))

    def step(acc: Column, d: Column) -> Column:
        offer = F.least(d["excess"], acc["remainder"])
        savings = offer * cost - _transfer_cost(offer, policy)
        accept = F.coalesce((offer >= min_qty) & (savings > 0), F.lit(False))
        move = F.struct(
            d["location_id"].alias("location_id"),
            d["location_name"].alias("location_name"),
            offer.alias("amount"),
        )
        return F.when(
            accept,
            F.struct(
                (acc["remainder"] - offer).alias("remainder"),
                F.array_append(acc["moves"], move).alias("moves"),
            ),
        ).otherwise(acc)

    return F.aggregate(F.col(donors), start, step)


def allocation_state(excess: DataFrame, policy: Policy) -> DataFrame:
    """Per product with any donor: the remainder after the fold and the accepted moves.

    Donors whose excess is below min_transfer_qty can never be accepted, so they
    are left out of the array, but the product keeps its row (and its whole
    shortage) because having a donor at all decides how its order is rebuilt.
    """
    useful = F.col("excess_qty") >= F.lit(policy.min_transfer_qty)
    donor = F.struct(
        F.col("donor_rank").alias("rank"),
        F.col("location_id").alias("location_id"),
        F.col("location_name").alias("location_name"),
        F.col("excess_qty").alias("excess"),
    )
    grouped = excess.groupBy("product_id").agg(
        F.max("shortage_qty").alias("shortage_qty"),
        F.max("unit_cost").alias("unit_cost"),
        F.max("priority_label").alias("priority_label"),
        F.sort_array(F.collect_list(F.when(useful, donor))).alias("donors"),
    )

    folded = _fold(policy)
    return grouped.select(
        "product_id", "shortage_qty", "unit_cost", "priority_label",
        folded["remainder"].alias("remainder"), folded["moves"].alias("moves"),
    )


def allocated_lines(lines: DataFrame, policy: Policy) -> DataFrame:
    """Reorder lines that carry their product's ``donors``, with the remainder and the accepted moves of the fold.

    The same rule as ``allocation_state`` on each line's own array, so nothing is shuffled. Both are null
    where no location can donate or the line has no quantity.
    """
    target = F.lit(policy.target_days_of_supply) * F.col("avg_daily_demand")

    def offer(donor: Column) -> Column:
        excess = max_or_null(donor["transferrable_qty"] - target, F.lit(0.0))
        return F.struct((-excess).alias("rank"), donor["location_id"].alias("location_id"),
                        donor["location_name"].alias("location_name"), excess.alias("excess"))

    useful = F.filter(F.transform("donors", offer), lambda d: d["excess"] >= F.lit(policy.min_transfer_qty))
    sourced = F.col("recommended_order_qty").isNotNull() & (F.size("donors") > 0)
    folded = lines.withColumn("_offers", F.sort_array(useful)).withColumn("_fold", F.when(sourced, _fold(policy, "_offers")))
    return folded.withColumns({"remainder": F.col("_fold.remainder"), "moves": F.col("_fold.moves")}).drop("_offers", "_fold")


def line_donors(lines: DataFrame) -> DataFrame:
    """Each sized reorder line paired with every location in its ``donors``."""
    return sized_lines(lines).select(
        "product_id", F.inline("donors"), "shortage_qty", "avg_daily_demand", "unit_cost", "priority_label"
    )


def transfer_allocation(state: DataFrame, policy: Policy) -> DataFrame:
    """One row per accepted move, shipped to the destination location."""
    moved = state.select(
        "product_id", "unit_cost", "priority_label", F.inline("moves")
    )
    qty = trunc_long(F.col("amount"))
    cost = _transfer_cost(F.col("amount"), policy)
    avoided = F.col("amount") * F.col("unit_cost")
    return moved.select(
        "product_id",
        F.col("location_id").alias("from_location_id"),
        F.col("location_name").alias("from_location_name"),
        F.lit(policy.destination_id).alias("to_location_id"),
        F.lit(policy.destination_name).alias("to_location_name"),
        qty.alias("transfer_quantity"),
        cost.alias("transfer_cost"),
        avoided.alias("purchase_cost_avoided"),
        (avoided - cost).alias("cost_savings"),
        F.col("priority_label").alias("priority"),
        F.lit(policy.transfer_reason).alias("reason"),
        F.lit(policy.transfer_days).cast("int").alias("estimated_transfer_days"),
    )


def unsourced_purchase_orders(recommendations: DataFrame, donors: DataFrame) -> DataFrame:
    """Sized reorder lines of products no location can donate, at full size."""
    return (
        sized_lines(recommendations)
        .join(donors.select("product_id"), "product_id", "left_anti")
        .select(*RECOMMENDATION_COLUMNS, F.lit(None).cast("string").alias("notes"))
    )


def _residual_values(r: Column) -> dict[str, Column]:
    """Column values of a reduced order with remainder ``r``."""
    values: dict[str, Column] = {c: F.col(c) for c in RECOMMENDATION_COLUMNS}
    values["recommended_order_qty"] = trunc_long(r)
    values["total_order_value"] = r * F.col("unit_cost")
    values["notes"] = F.format_string(
        "Reduced by %d units due to transfers", trunc_long(F.col("shortage_qty") - r)
    )
    return values


def residual_purchase_orders(recommendations: DataFrame, state: DataFrame) -> DataFrame:
    """Orders shrunk to the shortage the transfers left uncovered. Minimum order,
    pack size and buffers no longer apply; a remainder below 1 gives 0 units."""
    r = F.col("remainder")
    left = state.filter(r > 0).select("product_id", "remainder")
    lines = sized_lines(recommendations).join(left, "product_id")
    values = _residual_values(r)
    return lines.select(
        *[values[c].alias(c) for c in PO_COLUMNS], F.col("total_order_value").alias("_list_value")
    )


def final_purchase_orders(recommendations: DataFrame, state: DataFrame) -> DataFrame:
    """Orders left after transfers, in one pass over the reorder list.

    The fold state has a row exactly for the products with a donor, so one left
    join decides each line: no state row keeps the full order (unsourced), a
    positive remainder gives the reduced order, anything else is covered.
    ``_list_value`` keeps the original value for the reorder list's order.
    """
    r = F.col("remainder")
    joined = sized_lines(recommendations).join(
        state.select("product_id", "remainder", F.lit(True).alias("_donated")), "product_id", "left"
    ).filter(F.col("_donated").isNull() | (r > 0))
    sourced = F.col("_donated").isNotNull()
    reduced = _residual_values(r)
    full = {c: F.col(c) for c in RECOMMENDATION_COLUMNS} | {"notes": F.lit(None).cast("string")}
    return joined.select(
        *[F.when(sourced, reduced[c]).otherwise(full[c]).alias(c) for c in PO_COLUMNS],
        F.col("total_order_value").alias("_list_value"),
    )


def sorted_purchase_orders(final: DataFrame) -> DataFrame:
    """Remaining purchase orders in the reorder list's order, by original value."""
    return final.orderBy(*list_order("_list_value")).select(*PO_COLUMNS)


def transfer_summary(
    transfers: DataFrame, final: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Plan totals before and after transfers, as one aggregate over a tagged union
    of the three inputs (zeros everywhere when nothing is short)."""
    t = transfers.select(
        F.lit("t").alias("_k"), F.col("transfer_quantity").alias("_units"),
        F.col("transfer_cost").alias("_value"), F.col("cost_savings").alias("_savings"),
    )
    f = final.select(
        F.lit("f").alias("_k"), F.col("recommended_order_qty").alias("_units"),
        F.col("total_order_value").alias("_value"), F.lit(None).cast("double").alias("_savings"),
    )
    r = recommendations.select(
        F.lit("r").alias("_k"), F.lit(None).cast("long").alias("_units"),
        F.col("total_order_value").alias("_value"), F.lit(None).cast("double").alias("_savings"),
    )
    k = F.col("_k")

    def total(kind: str, c: str, zero) -> Column:
        return F.coalesce(F.sum(F.when(k == kind, F.col(c))), F.lit(zero))

    return t.unionByName(f).unionByName(r).agg(
        F.count_if(k == "t").alias("transfers_recommended"),
        F.count_if(k == "f").alias("purchase_orders_recommended"),
        total("t", "_units", 0).cast("long").alias("units_via_transfer"),
        total("f", "_units", 0).cast("long").alias("units_via_purchase"),
        total("t", "_value", 0.0).alias("transfer_cost"),
        total("f", "_value", 0.0).alias("purchase_order_value"),
        total("t", "_savings", 0.0).alias("cost_savings_from_transfers"),
        F.count_if(k == "r").alias("original_po_count"),
        total("r", "_value", 0.0).alias("original_po_value"),
    )


def supplier_order_totals(final: DataFrame) -> DataFrame:
    """Remaining purchase orders per supplier: lines, units, value, critical lines."""
    return final.groupBy("supplier_id").agg(
        F.max("supplier_name").alias("supplier_name"),
        F.count(F.lit(1)).alias("order_lines"),
        sum_or_zero("recommended_order_qty").cast("long").alias("total_units"),
        F.coalesce(F.sum("total_order_value"), F.lit(0.0)).alias("total_value"),
        F.count_if(F.col("priority_label") == "CRITICAL").alias("critical_lines"),
    )


def donor_location_flows(transfers_df: DataFrame, locations: DataFrame) -> DataFrame:
    """Per donor location: moves shipped, distinct products, units, transfer cost
    and savings, with the location's type and region."""
    places = locations.select("location_id", "location_type", "region")
    flows = transfers_df.groupBy(
        F.col("from_location_id").alias("location_id"), "from_location_name"
    ).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct("product_id").alias("products"),
        sum_or_zero("transfer_quantity").cast("long").alias("units"),
        F.coalesce(F.sum("transfer_cost"), F.lit(0.0)).alias("transfer_cost"),
        F.coalesce(F.sum("cost_savings"), F.lit(0.0)).alias("cost_savings"),
    )
    return flows.join(places, "location_id", "left").select(
        "location_id", F.col("from_location_name").alias("location_name"), "location_type",
        "region", "transfers", "products", "units", "transfer_cost", "cost_savings",
    )
