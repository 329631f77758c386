"""Loading the stock and sales feeds into stored, validated tables.

* Stock: rows whose (product_id, location_id) key is null or repeated are set
  aside in a quarantine table with a reason; the rest form the validated table.
* Sales: repeated deliveries of a transaction are dropped, and the table is
  stored partitioned by UTC day, so later reads of a date window prune files.
  Loads append only transactions the table does not hold yet, which makes a
  rerun, or loading batches in any order, give the same table.
* Stock changes: merged into the stored stock table, newest change winning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..operators.changes import KEY, STOCK_COLUMNS, merge_stock_changes
from . import schemas, store
from .tables import read_declared

QUARANTINE_REASON_NULL = "null key"
QUARANTINE_REASON_REPEATED = "repeated key"


def validate_inventory(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason``).

    Key counts come from an aggregate that also keeps the row itself, so a
    valid row never needs a join back; only keys held by several rows are
    joined to recover all their copies.
    """
    null_key = F.col("product_id").isNull() | F.col("location_id").isNull()
    keyed = rows.filter(~null_key)
    per_key = keyed.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(F.struct(*[c for c in STOCK_COLUMNS if c not in KEY])).alias("_row"),
    )
    valid = per_key.filter(F.col("_n") == 1).select(*KEY, "_row.*").select(*STOCK_COLUMNS)
    repeated_keys = per_key.filter(F.col("_n") > 1).select(*KEY)
    quarantine = (
        rows.filter(null_key)
        .withColumn("reason", F.lit(QUARANTINE_REASON_NULL))
        .unionByName(
            keyed.join(repeated_keys, KEY, "left_semi").withColumn(
                "reason", F.lit(QUARANTINE_REASON_REPEATED)
            )
        )
    )
    return valid, quarantine


def load_inventory_feed(
    spark: SparkSession, source: str, target: str, quarantine_target: str
) -> DataFrame:
    """Read stock files with the declared schema, write the validated table and
    the quarantine as new commits, and return the validated table read back."""
    rows = read_declared(spark, schemas.INVENTORY_CURRENT, source)
    valid, quarantine = validate_inventory(rows)
    store.commit(quarantine, quarantine_target)
    path = store.commit(valid, target)
    return spark.read.schema(schemas.INVENTORY_CURRENT).parquet(path)


def sales_history(rows: DataFrame) -> DataFrame:
    """One row per transaction id, with its UTC day.

    Repeated deliveries of a transaction are identical rows, so removing
    duplicate rows keeps one row per transaction id. ``distinct`` groups on the
    row itself, which Spark runs as a hash aggregate with a partial, map-side
    phase: a transaction delivered many times collapses inside each scan task,
    and hashing on the whole row spreads a busy day over many tasks. (Keeping
    the first row per id instead would need a sort-based aggregate.)
    """
    return rows.withColumn("transaction_day", utc_date("transaction_date")).distinct()


def day_layout(history: DataFrame) -> DataFrame:
    """Lay unique transactions out by day before a day-partitioned write.

    The ``rebalance`` hint hashes rows on the day, so each day is written as a
    few files, and lets adaptive execution split a day whose partition grows
    too large into several tasks, and merge small ones, at run time, without a
    sampling pass over the data.
    """
    return history.hint("rebalance", "transaction_day")


def stored_days(spark: SparkSession, target: str, days: list[date]) -> DataFrame:
    """Stored sales of the given days (one value per calendar day); other days' folders are not read."""
    stored = spark.read.schema(schemas.SALES_HISTORY).parquet(target)
    return stored.filter(F.col("transaction_day").isin(days))


def load_sales_feed(spark: SparkSession, sources: list[str] | str, target: str) -> DataFrame:
    """Append the transactions of ``sources`` that ``target`` lacks, partitioned
    by transaction_day, and return the whole stored table."""
    paths = [sources] if isinstance(sources, str) else list(sources)
    batch = sales_history(read_declared(spark, schemas.SALES_TRANSACTIONS, *paths))
    if store.exists(spark, target):
        days = [r[0] for r in batch.select("transaction_day").distinct().collect()]
        known = stored_days(spark, target, days).select("transaction_day", "transaction_id")
        batch = batch.join(known, ["transaction_day", "transaction_id"], "left_anti")
    day_layout(batch).select(*schemas.SALES_HISTORY.fieldNames()).write.mode("append").partitionBy(
        "transaction_day"
    ).parquet(target)
    return spark.read.schema(schemas.SALES_HISTORY).parquet(target)


def merge_inventory_changes(
    spark: SparkSession, target: str, updates: DataFrame, initial: DataFrame | None = None
) -> DataFrame:
    """Merge a batch of stock changes into the stored stock table and return the new table.

    With ``initial``, the stock table that others maintain, its present rows are merged with
    the changes and with those stored rows that an earlier change won, so that rows added to,
    altered in or removed from it show in the result.
    """
    current = store.read_latest(spark, target, schemas.INVENTORY_STATE)
    if initial is not None:
        won = current.filter(F.col("source_update_id").isNotNull())
        current = initial.select(*STOCK_COLUMNS).withColumn(
            "source_update_id", F.lit(None).cast("long")
        ).unionByName(won)
    elif store.latest_commit(spark, target) is None:
        raise ValueError(f"no stored stock table at {target} and no initial table")
    merged = merge_stock_changes(current, updates)
    path = store.commit(merged, target)
    return spark.read.schema(schemas.INVENTORY_STATE).parquet(path)
