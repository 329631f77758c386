"""Structured Streaming jobs that keep the stored tables current.

* ``inventory_state_stream``: newest stock row per product and location from
  the change stream. A streaming ``max`` aggregate with no watermark keeps one
  state row per key forever (donors include stale stock, so no key may
  expire); update mode hands each batch only the keys it changed, which are
  appended to a change log and resolved on read with the same ``max`` rule.
* ``daily_demand_stream``: per-product daily demand. Late rows are added to
  their own day's running sum, never dropped.
* ``replenishment_refresh_stream``: on each batch of stock changes, log them
  and plan the products they touch again.

No batch rewrites a stored table; ``compact`` bounds the logs from time to time.
Every batch writer is idempotent (resolved logs, keyed commits), so a batch that
Spark replays after a failure leaves the same tables; progress and state live
under the checkpoint location, so a restart resumes at the next unprocessed
file. Batches run one at a time and only when new input arrived.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import utc_date
from ..operators.changes import KEY, latest_stock_state
from ..operators.demand import counted_sales
from ..plans.run import RunTargets, store_outputs
from ..plans.running import RunningPlan
from ..policy import Policy
from ..sources import schemas, store
from ..sources.change_log import ChangeLog
from ..sources.tables import InputTables, read_stream

MOMENT = T.StructType([T.StructField("as_of_micros", T.LongType())])
DEMAND_KEY = ["product_id", "transaction_date"]


def stock_log(spark: SparkSession, folder: str) -> ChangeLog:
    """Newest stock change per product and location."""
    return ChangeLog(spark, folder, schemas.INVENTORY_UPDATES, tuple(KEY), ("last_updated", "update_id"))


def demand_log(spark: SparkSession, folder: str) -> ChangeLog:
    """Daily demand per product and day."""
    return ChangeLog(spark, folder, schemas.DAILY_DEMAND, tuple(DEMAND_KEY))


def _trigger(writer, trigger: dict | None, policy: Policy):
    if trigger is None:
        trigger = {"processingTime": policy.refresh_interval}
    return writer.trigger(**trigger)


def inventory_state_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    policy: Policy | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``target`` holding the newest update per product and location."""
    stream = read_stream(spark, source, "inventory_updates", max_files_per_trigger)
    newest = latest_stock_state(stream)

    def merge(changed: DataFrame, batch_id: int) -> None:
        stock_log(changed.sparkSession, target).append(changed)

    writer = (
        newest.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .queryName("inventory_state")
    )
    return _trigger(writer, trigger, policy or Policy()).start()


def read_inventory_state(spark: SparkSession, target: str) -> DataFrame:
    return stock_log(spark, target).read()


def daily_demand_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    policy: Policy | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``target`` holding per-product daily demand over the history window."""
    policy = policy or Policy()
    stream = read_stream(spark, source, "sales_transactions", max_files_per_trigger)
    sums = (
        counted_sales(stream, policy)
        .groupBy("product_id", utc_date("transaction_date").alias("transaction_date"))
        .agg(F.sum("quantity").alias("daily_demand"))
    )

    def merge(changed: DataFrame, batch_id: int) -> None:
        # the changed rows carry each key's new running total, so the latest write counts
        demand_log(changed.sparkSession, target).append(changed)

    writer = (
        sums.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .queryName("daily_demand")
    )
    return _trigger(writer, trigger, policy).start()


def read_daily_demand(spark: SparkSession, target: str) -> DataFrame:
    return demand_log(spark, target).read()


def batch_moment(
    spark: SparkSession, target: str, batch_id: int, clock: Callable[[], datetime]
) -> datetime:
    """The time a batch plans for. It is recorded before the batch runs, so a replay gets the same."""
    key = f"batch-{batch_id}"
    if store.latest_commit(spark, store.key_folder(target, key)) is None:
        micros = int(clock().timestamp() * 1_000_000)
        store.commit_keyed(spark.createDataFrame([(micros,)], MOMENT), target, key)
    micros = store.read_keyed(spark, target, MOMENT, [key]).first()[0]
    return datetime.fromtimestamp(micros // 1_000_000, timezone.utc)


def replenishment_refresh_stream(
    spark: SparkSession,
    source: str,
    tables: InputTables,
    state_target: str,
    targets: RunTargets,
    checkpoint: str,
    trigger: dict | None = None,
    policy: Policy | None = None,
    max_files_per_trigger: int | None = None,
    daily_demand_table: str | None = None,
    clock: Callable[[], datetime] | None = None,
) -> StreamingQuery:
    """Each batch: log its stock changes and renew the plan of the products they touch, over
    ``tables.inventory_current`` with all logged changes.

    With ``daily_demand_table`` (the table ``daily_demand_stream`` keeps) each
    batch reads the maintained daily demand instead of re-aggregating the raw
    sales history. With ``clock`` each batch plans for the time it gives, and so makes a
    submission of its own; without, all batches replan the policy's ``as_of``, each superseding
    what the one before it stored."""
    policy = policy or Policy()
    changes = read_stream(spark, source, "inventory_updates", max_files_per_trigger)

    running = None

    def refresh(batch: DataFrame, batch_id: int) -> None:
        nonlocal running
        session = batch.sparkSession
        stock = stock_log(session, state_target)
        stock.append(latest_stock_state(batch))
        if running is None:
            demand = demand_log(session, daily_demand_table) if daily_demand_table else None
            running = RunningPlan(tables, stock, f"{state_target}-plan", demand)
        now = batch_moment(session, f"{state_target}-moments", batch_id, clock) if clock else policy.as_of
        store_outputs(session, running.renew(replace(policy, as_of=now)), targets)

    writer = (
        changes.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .queryName("replenishment_refresh")
    )
    return _trigger(writer, trigger, policy).start()
