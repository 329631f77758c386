"""Orders to place for approved lines, each once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..policy import Policy
from .changes import newest_per_key
from .run_history import LINE

APPROVALS = ("approved", "auto_approved")
DECISIONS = (*APPROVALS, "rejected")
UNKNOWN_SUPPLIER = "unknown_supplier"


def lines_to_release(history: DataFrame, orders: DataFrame, suppliers: DataFrame, policy: Policy) -> DataFrame:
    """Approved lines that still have to be ordered, with the reason why some are set aside.

    Runs recommend a line again until it is ordered, so only its newest decision counts. A purchase line is done
    once its product was ordered after that decision, and is set aside if nobody knows its supplier.
    """
    decided = history.filter(
        F.col("status").isin(*DECISIONS) & (F.col("submitted_at") <= F.lit(policy.as_of)))
    newest = newest_per_key(decided, LINE, ["submitted_at", "line_id"], [
        "line_id", "submitted_at", "status", "to_location", "supplier_id", "quantity", "estimated_cost"])
    # the latest order of a product tells whether there is one since the decision
    placed = orders.filter(F.col("cancelled_at").isNull() & (F.col("ordered_at") <= F.lit(policy.as_of))).groupBy(
        "product_id").agg(F.max("ordered_at").alias("last_ordered"))
    known = suppliers.select("supplier_id", F.lit(True).alias("known"))
    purchase = F.col("approval_type") == "purchase_order"
    done = purchase & F.coalesce(F.col("last_ordered") >= F.col("submitted_at"), F.lit(False))
    return (
        newest.filter(F.col("status").isin(*APPROVALS) & (F.col("quantity") > 0))
        .join(placed, "product_id", "left").filter(~done)
        .join(known, "supplier_id", "left")
        .select("line_id", *LINE, "to_location", "supplier_id", "quantity", "estimated_cost",
                F.when(purchase & F.col("known").isNull(), UNKNOWN_SUPPLIER).alias("set_aside_reason"))
    )
