"""Stored outputs of a run: approval queue, dashboard alerts, notification outbox.

Each is a keyed commit table (see ``store``): approval lines and notifications
per submission, alerts per alert id. Final status is set before the write, so
there is no later update, and writing a key again supersedes its earlier
commit: a rerun replaces, never duplicates.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.approvals import QUEUE_COLUMNS
from . import schemas, store

log = logging.getLogger(__name__)

OUTBOX_COLUMNS = schemas.NOTIFICATION_OUTBOX.fieldNames()
ALERT_COLUMNS = schemas.DASHBOARD_ALERTS.fieldNames()


def write_approval_lines(
    lines: DataFrame, table: str, submission_id: str, known_nonempty: bool = False
) -> bool:
    """Store one submission's final lines; no lines means no write. A caller
    that already knows there are lines skips the emptiness check."""
    lines = lines.select(*QUEUE_COLUMNS)
    if not known_nonempty and lines.isEmpty():
        return False
    store.commit_keyed(lines, table, submission_id)
    return True


def holds(spark: SparkSession, table: str, key: str) -> bool:
    """Whether anything was stored under a submission or alert id."""
    return store.latest_commit(spark, store.key_folder(table, key)) is not None


def read_approval_lines(
    spark: SparkSession, table: str, submission_ids: list[str] | None = None
) -> DataFrame:
    return store.read_keyed(spark, table, schemas.APPROVAL_QUEUE, submission_ids)


def write_dashboard_alert(
    alert: DataFrame, table: str, alert_id: str, known_nonempty: bool = False
) -> bool:
    """Store an alert; a failure is logged and reported, never raised."""
    try:
        alert = alert.select(*ALERT_COLUMNS)
        if not known_nonempty and alert.isEmpty():
            return False
        store.commit_keyed(alert, table, alert_id)
        return True
    except Exception:  # an alert must not fail the run
        log.exception("dashboard alert %s was not written", alert_id)
        return False


def read_dashboard_alerts(
    spark: SparkSession, table: str, alert_ids: list[str] | None = None
) -> DataFrame:
    return store.read_keyed(spark, table, schemas.DASHBOARD_ALERTS, alert_ids)


def write_run_alerts(alerts: Callable[[], DataFrame], table: str, alerts_id: str) -> bool:
    """Store all alerts of a run in place of earlier ones; a failure to build or store them is logged
    and reported, never raised."""
    try:
        store.commit_keyed(alerts().select(*schemas.RUN_ALERTS.fieldNames()), table, alerts_id)
        return True
    except Exception:  # alerts must not fail the run
        log.exception("run alerts %s were not written", alerts_id)
        return False


def read_run_alerts(spark: SparkSession, table: str, alerts_ids: list[str] | None = None) -> DataFrame:
    return store.read_keyed(spark, table, schemas.RUN_ALERTS, alerts_ids)


def write_outbox(
    outbox: DataFrame, table: str, submission_id: str, known_nonempty: bool = False
) -> bool:
    rows = outbox.orderBy("recipient_order").select(*OUTBOX_COLUMNS)
    if not known_nonempty and rows.isEmpty():
        return False
    store.commit_keyed(rows, table, submission_id)
    return True


def read_outbox(
    spark: SparkSession, table: str, submission_ids: list[str] | None = None
) -> DataFrame:
    return store.read_keyed(spark, table, schemas.NOTIFICATION_OUTBOX, submission_ids)


def write_release(lines: DataFrame, table: str, release_id: str) -> None:
    """Store a release: its orders and, with a reason, the lines set aside."""
    store.commit_keyed(lines.select(*schemas.ORDER_RELEASE.fieldNames()), table, release_id)


def read_release(spark: SparkSession, table: str, release_ids: list[str] | None = None, set_aside: bool = False) -> DataFrame:
    """The stored orders of releases, or the lines they set aside."""
    lines = store.read_keyed(spark, table, schemas.ORDER_RELEASE, release_ids)
    if set_aside:
        return lines.filter("set_aside_reason IS NOT NULL")
    return lines.filter("set_aside_reason IS NULL").drop("set_aside_reason")


def publish(spark: SparkSession, name: str, table: str, schema: T.StructType, key: str | None = None) -> None:
    """Show stored rows in the catalog table ``name``: those of ``key``, or of every key.

    The table has a partition per key (column ``run_key``), which points to the key's
    newest commit. A plain SELECT therefore sees every row once, publishing a key again
    replaces its rows only, and no file is moved or deleted. Where the catalog does not know the
    table yet, as in a new session without a shared catalog, all stored keys are shown, not just this one.
    """
    known = spark.catalog.tableExists(name)
    keys = [key] if known and key else store.list_dirs(spark, table)
    newest = {k: path for k in keys if (path := store.latest_commit(spark, store.key_folder(table, k)))}
    if not newest:
        return
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, run_key string) USING parquet "
        f"PARTITIONED BY (run_key) LOCATION '{table}-published'"
    )
    places = {f"PARTITION (run_key = '{k}')": path for k, path in newest.items()}
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(f"{p} LOCATION '{path}'" for p, path in places.items()))
    if known:
        for partition, path in places.items():
            spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION '{path}'")
