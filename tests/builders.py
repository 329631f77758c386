"""Small typed input tables built inside tests; every row here is made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwise.policy import Policy
from shelfwise.sources import schemas
from shelfwise.sources.tables import InputTables

AS_OF = Policy().as_of


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.INPUTS[name])


def daily_sales(product_id: int, quantities: list[int], first_id: int = 1,
                start: datetime | None = None) -> list[tuple]:
    """One sale per day, on consecutive days ending the day before as_of."""
    start = start or AS_OF - timedelta(days=len(quantities))
    return [
        (first_id + k, product_id, start + timedelta(days=k), q, "sale")
        for k, q in enumerate(quantities)
    ]


def stock(product_id: int, location_id: str, location_type: str, available: int,
          reserved: int = 0, minutes_old: float = 10, active: bool | None = True) -> tuple:
    return (
        product_id, f"SKU-{product_id}", f"Item {product_id}", location_id, location_type,
        available + reserved, reserved, available,
        AS_OF - timedelta(minutes=minutes_old), active,
    )


def product(product_id: int, unit_cost: float = 4.0, supplier_id: int | None = 1,
            lead_time_days: int | None = 10, moq: int | None = None,
            pack_size: int | None = None) -> tuple:
    return (product_id, f"SKU-{product_id}", f"Item {product_id}", unit_cost, unit_cost * 2,
            supplier_id, lead_time_days, moq, pack_size)


LOCATIONS = [
    ("warehouse_central", "Central Warehouse", "warehouse", "North"),
    ("wh_01", "Warehouse 1", "warehouse", "North"),
    ("wh_02", "Warehouse 2", "warehouse", "South"),
    ("st_001", "Store 1", "store", "North"),
    ("st_002", "Store 2", "store", "South"),
    ("st_003", "Store 3", "store", None),
    ("tr_01", "Transit 1", "transit", "North"),
]


def tables(spark: SparkSession, *, inventory=(), products=(), sales=(), suppliers=None,
           locations=None) -> InputTables:
    return InputTables(
        inventory_current=frame(spark, "inventory_current", list(inventory)),
        products=frame(spark, "products", list(products)),
        suppliers=frame(spark, "suppliers", suppliers or [(1, "Acme Supply"), (2, "Birch Ltd")]),
        locations=frame(spark, "locations", locations or LOCATIONS),
        sales_transactions=frame(spark, "sales_transactions", list(sales)),
    )


# product P of the worked examples: 15 days of 10 units and 15 days of 30
P_DAYS = [10] * 15 + [30] * 15
