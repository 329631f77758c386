"""The run from raw feeds: plans from the stored tables and publishes plain catalog tables."""

from __future__ import annotations

import os
from dataclasses import replace

from conftest import data_dir
from shelfwise.__main__ import _policy
from shelfwise.operators.changes import STOCK_COLUMNS
from shelfwise.plans import jobs
from shelfwise.plans.feeds_run import run_from_feeds
from shelfwise.plans.run import RunTargets, run_replenishment
from shelfwise.policy import Policy
from shelfwise.sources import schemas, sinks
from shelfwise.sources.tables import InputTables


def rows(df):
    return sorted(map(str, df.collect()))


def test_published_lines_equal_a_run_on_the_loaded_tables(spark, store_dir):
    root, base = data_dir("sf0.001"), os.path.join(store_dir, "feeds")
    published = rows(run_from_feeds(spark, root, base, "feeds_test"))
    loaded = replace(
        InputTables.load(spark, root), sales_transactions=jobs.sales_feed_load(spark, root),
        inventory_current=jobs.inventory_change_merge(spark, root).select(*STOCK_COLUMNS),
    )
    planned = run_replenishment(spark, loaded, RunTargets.under(os.path.join(store_dir, "direct")))
    assert published and published == rows(planned.lines)

    later = Policy(as_of=Policy().as_of.replace(minute=15))
    more = rows(run_from_feeds(spark, root, base, "feeds_test", later))
    assert rows(run_from_feeds(spark, root, base, "feeds_test")) == published
    everything = spark.sql("SELECT * FROM feeds_test.approval_queue").drop("run_key")
    assert rows(everything) == sorted(published + more)
    assert spark.table("feeds_test.notification_outbox").groupBy("notification_id").count().where("count > 1").isEmpty()


def test_publishing_no_rows_replaces_earlier_ones(spark, store_dir):
    table = os.path.join(store_dir, "alerts")
    alert = jobs.dashboard_alert(spark, data_dir("sf0.001"))
    for stored in (alert, alert.limit(0)):
        sinks.write_dashboard_alert(stored, table, "A", known_nonempty=True)
        sinks.publish(spark, "default.alerts_test", table, schemas.DASHBOARD_ALERTS, "A")
        assert spark.table("default.alerts_test").count() == stored.count()


def test_settings_given_at_launch():
    policy = _policy("2026-12-01T12:00:00Z", ["history_days=60", "transfer_cost_per_unit=1.5"])
    assert (policy.as_of, policy.history_days, policy.transfer_cost_per_unit) == (Policy().as_of, 60, 1.5)
