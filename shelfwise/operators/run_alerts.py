"""Everything a run must announce, as rows of one alert table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..policy import Policy

RUN_SECONDS = 15 * 60


def slot_start(policy: Policy) -> int:
    """When the run for ``as_of`` was due, in seconds since 1970."""
    return int(policy.as_of.timestamp()) // RUN_SECONDS * RUN_SECONDS


def _slot_name(slot: Column) -> Column:
    utc = F.convert_timezone(None, F.lit("UTC"), F.timestamp_seconds(slot))
    return F.date_format(utc, "yyyyMMdd_HHmmss")


def missed_runs(history: DataFrame, policy: Policy) -> DataFrame:
    """(alert_type, subject, items) of each quarter-hour without stored lines, from that of the first run to
    the last one over by ``as_of``."""
    slot = F.floor(F.unix_seconds("submitted_at") / F.lit(RUN_SECONDS)).cast("long") * F.lit(RUN_SECONDS)
    # one row per run: a year of runs every 15 minutes is some 35,000 rows
    held = history.select(slot.alias("slot")).distinct()
    last = F.lit(slot_start(policy) - RUN_SECONDS).cast("long")
    due = held.agg(F.min("slot").alias("first")).filter(F.col("first") <= last).select(
        F.explode(F.sequence("first", last, F.lit(RUN_SECONDS).cast("long"))).alias("slot"))
    return due.join(held, "slot", "left_anti").select(
        F.lit("failed_run").alias("alert_type"), _slot_name(F.col("slot")).alias("subject"), F.lit(1).alias("items"))


def failed_run(spark, policy: Policy) -> DataFrame:
    """The alert of a run that stopped on an error."""
    return _dated(spark.range(1).select(
        F.lit("failed_run").alias("alert_type"), _slot_name(F.lit(slot_start(policy))).alias("subject"),
        F.lit(1).alias("items")), policy)


def _dated(alerts: DataFrame, policy: Policy) -> DataFrame:
    return alerts.select("alert_type", "subject", F.col("items").cast("long").alias("items"),
                         F.lit(policy.as_of).alias("created_at"))


def run_alerts(
    low_stock: DataFrame, lines: DataFrame, reports: dict[str, DataFrame], history: DataFrame, policy: Policy
) -> DataFrame:
    """Critical stock per location, submissions that wait for approval, failed checks of the quality ``reports``
    (by the name of their table) and missed runs."""
    def counted(rows: DataFrame, kind: str, subject: str) -> DataFrame:
        return rows.groupBy(F.col(subject).alias("subject")).agg(F.count(F.lit(1)).alias("items")).select(
            F.lit(kind).alias("alert_type"), "subject", "items")

    alerts = [
        counted(low_stock, "critical_stock", "location_id"),
        counted(lines.filter(F.col("status") == "pending"), "approval_required", "submission_id"),
        missed_runs(history, policy),
    ]
    for table, report in reports.items():
        alerts.append(report.filter(F.col("rows") > 0).select(
            F.lit("data_quality").alias("alert_type"), F.concat(F.lit(table + "."), "check_name").alias("subject"),
            F.col("rows").alias("items")))
    return _dated(reduce(DataFrame.unionByName, alerts), policy)
