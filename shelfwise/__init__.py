"""Stock replenishment on Spark.

From stock levels, sales, products, suppliers and locations, compute stock
health, demand statistics, safety stock and reorder points; size purchase
orders to supplier minimums and pack sizes; cover shortages with transfers
between locations when that is cheaper than buying; and produce approval
lines, a notification outbox and dashboard alerts.
"""

from .policy import Policy

__all__ = ["Policy"]
