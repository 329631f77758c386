"""Newest row per key: the merge rule of the stock change feed.

The winner of a key is the row with the greatest ordering tuple, so the merge
is a plain ``max`` aggregate over a struct that leads with the ordering
fields. ``max`` is associative, commutative and idempotent: merging the same
changes twice, in several batches, or in any order gives the same table, and
a late, older change can never replace a newer one. As an aggregate it is
computed partially before the shuffle, so a key that receives a flood of
changes (or of repeated deliveries) is reduced inside each task first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import schemas

STOCK_COLUMNS = [f.name for f in schemas.INVENTORY_CURRENT.fields]
KEY = ["product_id", "location_id"]


def newest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]
) -> DataFrame:
    """For each key, the payload of the row with the greatest ``order`` tuple."""
    packed = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(c).alias(c) for c in payload],
    )
    return rows.groupBy(*keys).agg(F.max(packed).alias("_w")).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in payload]
    )


def latest_stock_state(updates: DataFrame) -> DataFrame:
    """Newest update per product and location: latest last_updated, then the
    higher update_id. Inactive updates are kept; readers apply is_active."""
    payload = ["update_id", *[c for c in STOCK_COLUMNS if c not in KEY]]
    return newest_per_key(updates, KEY, ["last_updated", "update_id"], payload).select(
        [f.name for f in schemas.INVENTORY_UPDATES.fields]
    )


def merge_stock_changes(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert changes into stock rows. On equal times a change beats the stored
    row, and among changes the higher update_id wins. ``source_update_id`` names
    the winning change, null when the stored row stays.

    ``current`` may already carry ``source_update_id`` (a stored merge result),
    which makes repeated merges converge to the same table.
    """
    if "source_update_id" not in current.columns:
        current = current.withColumn("source_update_id", F.lit(None).cast("long"))
    base = current.select(
        *STOCK_COLUMNS,
        F.when(F.col("source_update_id").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("_src"),
        F.col("source_update_id"),
    )
    changes = updates.select(
        *STOCK_COLUMNS, F.lit(1).alias("_src"), F.col("update_id").alias("source_update_id")
    )
    payload = [c for c in STOCK_COLUMNS if c not in KEY] + ["source_update_id"]
    return newest_per_key(
        base.unionByName(changes), KEY, ["last_updated", "_src", "source_update_id"], payload
    ).select(*STOCK_COLUMNS, "source_update_id")
