"""The whole scheduled run: plan, store approval lines, alert and outbox.

The approval lines are written first and read back; everything sent to people
(notifications, the dashboard alert) is derived from the stored lines, so the
stored table is the run's durable result and cuts the lineage behind it.
Rerunning with the same as_of writes the same keys again and supersedes the
earlier commits, so every stored output looks as after one run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators import notifications
from ..policy import Policy
from ..sources import sinks
from ..sources.tables import InputTables
from .replenishment import ReplenishmentPlan

QUEUE_TABLE = "approval_queue"
ALERT_TABLE = "dashboard_alerts"
OUTBOX_TABLE = "notification_outbox"


@dataclass(frozen=True)
class RunTargets:
    """Folders of the three stored outputs."""

    approval_queue: str
    dashboard_alerts: str
    notification_outbox: str

    @classmethod
    def under(cls, root: str) -> "RunTargets":
        root = root.rstrip("/")
        return cls(f"{root}/{QUEUE_TABLE}", f"{root}/{ALERT_TABLE}", f"{root}/{OUTBOX_TABLE}")


@dataclass
class RunResult:
    submission_id: str
    lines: DataFrame
    wrote_lines: bool
    wrote_alert: bool
    wrote_outbox: bool


def alert_id(policy: Policy) -> str:
    return "ALERT_" + policy.submission_id


def run_replenishment(
    spark: SparkSession,
    tables: InputTables,
    targets: RunTargets,
    policy: Policy | None = None,
    daily_demand: DataFrame | None = None,
    open_orders: DataFrame | None = None,
) -> RunResult:
    """Plan, then store lines, outbox and alert of the run's submission."""
    plan = ReplenishmentPlan(
        tables, policy, cut_lineage=True, daily_demand=daily_demand, open_orders=open_orders
    )
    return store_outputs(spark, plan, targets)


def store_outputs(spark: SparkSession, plan: ReplenishmentPlan, targets: RunTargets) -> RunResult:
    """Store lines, outbox and alert of a plan's submission.

    With nothing short there are no lines and no alert, but the outbox still tells
    the inventory team so. Planning a submission again supersedes all that was stored for it.

    Whether anything is written is decided from the submission's one-row
    header and summary (bounded: one row per submission), so no extra job
    scans a result just to learn that it is empty.
    """
    plan.persist_shared()
    sid = plan.policy.submission_id
    try:
        head = plan.header.first()
        has_lines = head["transfers_recommended"] + head["purchase_orders_recommended"] > 0
        # lines of an earlier plan for the same submission are superseded, by none if need be
        wrote_lines = has_lines or sinks.holds(spark, targets.approval_queue, sid)
        if wrote_lines:
            sinks.write_approval_lines(
                plan.approved_lines, targets.approval_queue, sid, known_nonempty=True
            )
        stored = sinks.read_approval_lines(spark, targets.approval_queue, [sid])
        summary = plan.keep(plan.submission_summary(stored))
        critical = summary.first()["critical_count"]
        outbox = notifications.notification_outbox(notifications.recipient_rows(summary, plan.policy))
        wrote_outbox = sinks.write_outbox(outbox, targets.notification_outbox, sid, known_nonempty=True)
        due = critical > 0 or sinks.holds(spark, targets.dashboard_alerts, alert_id(plan.policy))
        wrote_alert = due and sinks.write_dashboard_alert(
            notifications.dashboard_alert(summary, plan.policy), targets.dashboard_alerts,
            alert_id(plan.policy), known_nonempty=True,
        )
        return RunResult(sid, stored, wrote_lines, wrote_alert, wrote_outbox)
    finally:
        plan.release()
