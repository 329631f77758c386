"""Declared schemas of the input tables and of the stored outputs."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _B = T.TimestampType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOCATIONS = _struct(
    ("location_id", _S), ("location_name", _S), ("location_type", _S), ("region", _S)
)

SUPPLIERS = _struct(("supplier_id", _L), ("supplier_name", _S))

PRODUCTS = _struct(
    ("product_id", _L), ("sku", _S), ("product_name", _S), ("unit_cost", _D),
    ("unit_price", _D), ("supplier_id", _L), ("lead_time_days", _I), ("moq", _L),
    ("pack_size", _L),
)

_STOCK_FIELDS = (
    ("product_id", _L), ("sku", _S), ("product_name", _S), ("location_id", _S),
    ("location_type", _S), ("quantity_on_hand", _L), ("quantity_reserved", _L),
    ("quantity_available", _L), ("last_updated", _TS), ("is_active", _B),
)

INVENTORY_CURRENT = _struct(*_STOCK_FIELDS)

INVENTORY_UPDATES = _struct(("update_id", _L), *_STOCK_FIELDS)

SALES_TRANSACTIONS = _struct(
    ("transaction_id", _L), ("product_id", _L), ("transaction_date", _TS),
    ("quantity", _L), ("transaction_type", _S),
)

PURCHASE_ORDERS = _struct(
    ("order_id", _L), ("product_id", _L), ("supplier_id", _L), ("ordered_at", _TS),
    ("expected_delivery", T.DateType()), ("quantity_ordered", _L), ("quantity_received", _L),
    ("received_at", _TS), ("cancelled_at", _TS),
)

TRANSFER_LANES = _struct(
    ("lane_id", _L), ("from_location_id", _S), ("to_location_id", _S), ("distance_factor", _D),
    ("transit_days", _I),
)

APPROVAL_HISTORY = _struct(
    ("line_id", _L), ("submission_id", _S), ("approval_type", _S), ("product_id", _L),
    ("from_location", _S), ("to_location", _S), ("supplier_id", _L), ("quantity", _L),
    ("estimated_cost", _D), ("status", _S), ("submitted_at", _TS), ("approved_at", _TS),
)

INPUTS: dict[str, T.StructType] = {
    "locations": LOCATIONS,
    "suppliers": SUPPLIERS,
    "products": PRODUCTS,
    "inventory_current": INVENTORY_CURRENT,
    "inventory_updates": INVENTORY_UPDATES,
    "sales_transactions": SALES_TRANSACTIONS,
    "purchase_orders": PURCHASE_ORDERS,
    "transfer_lanes": TRANSFER_LANES,
    "approval_history": APPROVAL_HISTORY,
}

# stored outputs -----------------------------------------------------------

APPROVAL_QUEUE = _struct(
    ("submission_id", _S), ("approval_type", _S), ("product_id", _L),
    ("from_location", _S), ("to_location", _S), ("supplier_id", _L), ("quantity", _L),
    ("estimated_cost", _D), ("priority", _S), ("approval_level", _S), ("status", _S),
    ("submitted_at", _TS), ("metadata", _S), ("approved_at", _TS), ("approved_by", _S),
)

DASHBOARD_ALERTS = _struct(
    ("alert_id", _S), ("alert_type", _S), ("severity", _S), ("message", _S),
    ("created_at", _TS), ("status", _S), ("metadata", _S),
)

NOTIFICATION_OUTBOX = _struct(
    ("notification_id", _S), ("recipient_role", _S),
    ("recipient_emails", T.ArrayType(_S)), ("notification_type", _S), ("subject", _S),
    ("body", _S), ("sent_at", _TS), ("status", _S),
)

ORDER_RELEASE = _struct(
    ("line_id", _L), ("approval_type", _S), ("product_id", _L), ("from_location", _S),
    ("to_location", _S), ("supplier_id", _L), ("quantity", _L), ("estimated_cost", _D),
    ("set_aside_reason", _S),
)

RUN_ALERTS = _struct(("alert_type", _S), ("subject", _S), ("items", _L), ("created_at", _TS))

INVENTORY_STATE = _struct(*_STOCK_FIELDS, ("source_update_id", _L))

INVENTORY_QUARANTINE = _struct(*_STOCK_FIELDS, ("reason", _S))

SALES_HISTORY = _struct(
    ("transaction_id", _L), ("product_id", _L), ("transaction_date", _TS),
    ("quantity", _L), ("transaction_type", _S), ("transaction_day", T.DateType()),
)

DAILY_DEMAND = _struct(
    ("product_id", _L), ("transaction_date", T.DateType()), ("daily_demand", _L)
)
