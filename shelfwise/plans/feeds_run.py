"""From raw feeds to published orders: load, merge, plan from the stored tables, publish.

The sales feed is stored by day with each transaction once, and the stock changes are merged
into the stored stock table. The plan reads those stored tables, so a run scans only the days
of its history window. Lines, alert and notifications appear in plain catalog tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ..operators.changes import STOCK_COLUMNS
from ..policy import Policy
from ..sources import feeds, schemas, sinks, store
from ..sources.tables import InputTables, read_table, table_path
from .run import ALERT_TABLE, OUTBOX_TABLE, QUEUE_TABLE, RunTargets, alert_id, run_replenishment


def publish_outputs(
    spark: SparkSession, targets: RunTargets, database: str, submission: str | None = None, alert: str | None = None
) -> None:
    """Show stored lines, alerts and notifications as tables of ``database``: one submission's, or all."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, folder, schema, key in (
        (QUEUE_TABLE, targets.approval_queue, schemas.APPROVAL_QUEUE, submission),
        (ALERT_TABLE, targets.dashboard_alerts, schemas.DASHBOARD_ALERTS, alert),
        (OUTBOX_TABLE, targets.notification_outbox, schemas.NOTIFICATION_OUTBOX, submission),
    ):
        sinks.publish(spark, f"{database}.{name}", folder, schema, key)


def run_from_feeds(
    spark: SparkSession, root: str, base: str, database: str, policy: Policy | None = None
) -> DataFrame:
    """Run on the feeds below ``root``, keep stored tables below ``base`` and publish to
    ``database``. Returns the submission's lines as the published table shows them."""
    policy = policy or Policy()
    given = InputTables.load(spark, root)
    sales = feeds.load_sales_feed(spark, table_path(root, "sales_transactions"), f"{base}/sales_history")
    stock = feeds.merge_inventory_changes(
        spark, f"{base}/inventory_state", read_table(spark, root, "inventory_updates"),
        initial=given.inventory_current,
    )
    tables = replace(given, sales_transactions=sales, inventory_current=stock.select(*STOCK_COLUMNS))
    targets = RunTargets.under(f"{base}/outputs")
    sid = run_replenishment(spark, tables, targets, policy).submission_id
    publish_outputs(spark, targets, database, sid, alert_id(policy))
    if not spark.catalog.tableExists(f"{database}.{QUEUE_TABLE}"):
        return spark.createDataFrame([], schemas.APPROVAL_QUEUE)
    lines = spark.table(f"{database}.{QUEUE_TABLE}").where(f"run_key = '{sid}'")
    return lines.select(*schemas.APPROVAL_QUEUE.fieldNames())
