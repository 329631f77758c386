"""Storing what a run must announce, also when it fails."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality, run_alerts
from ..policy import Policy
from ..sources import sinks
from ..sources.tables import InputTables
from .replenishment import ReplenishmentPlan


def alerts_of_run(tables: InputTables, lines: DataFrame, history: DataFrame, policy: Policy) -> DataFrame:
    """Alerts about the input tables, the run's final ``lines`` and the runs in ``history``."""
    reports = {
        "inventory_current": quality.inventory_quality_report(
            tables.inventory_current, tables.products, tables.locations, policy),
        "sales_transactions": quality.sales_quality_report(tables.sales_transactions, tables.products, policy),
    }
    return run_alerts.run_alerts(ReplenishmentPlan(tables, policy).low_stock_alerts, lines, reports, history, policy)


@contextmanager
def announced_failure(spark: SparkSession, table: str, policy: Policy) -> Iterator[None]:
    """Store a failed_run alert if the block stops on an error, which then goes on to the caller."""
    try:
        yield
    except Exception:
        sinks.write_run_alerts(lambda: run_alerts.failed_run(spark, policy), table, policy.alerts_id)
        raise
