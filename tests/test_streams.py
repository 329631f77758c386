"""Streams give the batch answer whatever the batch split, order or restarts."""

from __future__ import annotations

import os

from compare import normalise
from conftest import data_dir
from shelfwise.operators.changes import latest_stock_state
from shelfwise.plans import jobs
from shelfwise.plans.run import RunTargets
from shelfwise.policy import Policy
from shelfwise.sources import sinks
from shelfwise.sources.tables import InputTables, read_table
from shelfwise.streaming import streams

AVAILABLE_NOW = {"availableNow": True}


def _split(spark, root, name, folder, parts, order):
    """Write a table as several files, in the given order, into ``folder``."""
    key = "update_id" if name == "inventory_updates" else "transaction_id"
    df = read_table(spark, root, name)
    df = df.withColumn("_part", df[key] % parts)
    for i in order:
        df.filter(df["_part"] == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"batch-{i}"))


def _landing(tmp_path):
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    return folder


def test_inventory_state_stream_equals_batch_across_restarts(spark, tmp_path):
    root = data_dir("odd")
    landing = _landing(tmp_path)
    target, checkpoint = str(tmp_path / "state"), str(tmp_path / "ckpt")
    # late parts arrive first; the stream is stopped and restarted between arrivals
    _split(spark, root, "inventory_updates", landing, 4, [3, 1])
    streams.inventory_state_stream(spark, landing + "/*/*.parquet", target, checkpoint, AVAILABLE_NOW,
                                   max_files_per_trigger=1).awaitTermination()
    _split(spark, root, "inventory_updates", landing, 4, [0, 2])
    streams.inventory_state_stream(spark, landing + "/*/*.parquet", target, checkpoint, AVAILABLE_NOW,
                                   max_files_per_trigger=1).awaitTermination()
    got = streams.read_inventory_state(spark, target).collect()
    want = latest_stock_state(read_table(spark, root, "inventory_updates")).collect()
    assert normalise(got) == normalise(want)


def test_daily_demand_stream_equals_batch(spark, tmp_path):
    root = data_dir("odd")
    landing = _landing(tmp_path)
    target, checkpoint = str(tmp_path / "demand"), str(tmp_path / "ckpt")
    _split(spark, root, "sales_transactions", landing, 3, [2, 0])
    streams.daily_demand_stream(spark, landing + "/*/*.parquet", target, checkpoint, AVAILABLE_NOW,
                                max_files_per_trigger=1).awaitTermination()
    _split(spark, root, "sales_transactions", landing, 3, [1])
    streams.daily_demand_stream(spark, landing + "/*/*.parquet", target, checkpoint, AVAILABLE_NOW,
                                max_files_per_trigger=1).awaitTermination()
    got = streams.read_daily_demand(spark, target).collect()
    want = jobs.daily_demand(spark, root).collect()
    assert normalise(got) == normalise(want)


def test_refresh_stream_equals_run_on_merged_stock(spark, tmp_path, store_dir):
    root = data_dir("sf0.001")
    landing = _landing(tmp_path)
    _split(spark, root, "inventory_updates", landing, 2, [1, 0])
    targets = RunTargets.under(str(tmp_path / "outputs"))
    policy = Policy()
    streams.replenishment_refresh_stream(
        spark, landing + "/*/*.parquet", InputTables.load(spark, root), str(tmp_path / "stock"), targets,
        str(tmp_path / "ckpt"), AVAILABLE_NOW, policy, max_files_per_trigger=1,
    ).awaitTermination()
    got = sinks.read_approval_lines(spark, targets.approval_queue, [policy.submission_id])
    want = jobs.stream_replenishment_refresh(spark, root)
    assert normalise(got.collect()) == normalise(want.collect())


def test_refresh_can_read_maintained_daily_demand(spark, tmp_path, store_dir):
    root = data_dir("sf0.001")
    demand_target = str(tmp_path / "demand")
    streams.daily_demand_stream(
        spark, root + "/sales_transactions.parquet", demand_target, str(tmp_path / "dckpt"),
        AVAILABLE_NOW,
    ).awaitTermination()
    targets = RunTargets.under(str(tmp_path / "outputs"))
    streams.replenishment_refresh_stream(
        spark, root + "/inventory_updates.parquet", InputTables.load(spark, root),
        str(tmp_path / "stock"), targets, str(tmp_path / "ckpt"), AVAILABLE_NOW,
        daily_demand_table=demand_target,
    ).awaitTermination()
    got = sinks.read_approval_lines(spark, targets.approval_queue, [Policy().submission_id])
    want = jobs.stream_replenishment_refresh(spark, root)
    assert normalise(got.collect()) == normalise(want.collect())


def test_plan_over_stored_sales_history_prunes_days(spark, store_dir):
    import contextlib
    import io

    from shelfwise.plans.replenishment import ReplenishmentPlan

    root = data_dir("sf0.001")
    history = jobs.sales_feed_load(spark, root)
    tables = InputTables.load(spark, root)
    plan = ReplenishmentPlan(InputTables(
        tables.inventory_current, tables.products, tables.suppliers, tables.locations, history))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        plan.daily_demand.explain("formatted")
    assert "PartitionFilters: [isnotnull(transaction_day" in out.getvalue()
    # the stored history holds each transaction once, so repeated deliveries,
    # which the raw feed counts, are counted once here
    from shelfwise.operators.demand import daily_demand

    once = daily_demand(read_table(spark, root, "sales_transactions").dropDuplicates(
        ["transaction_id"]), Policy())
    assert normalise(plan.daily_demand.collect()) == normalise(once.collect())


def test_refresh_stream_resumes_after_a_restart(spark, tmp_path, store_dir):
    root = data_dir("sf0.001")
    landing = _landing(tmp_path)
    targets = RunTargets.under(str(tmp_path / "outputs"))
    args = (InputTables.load(spark, root), str(tmp_path / "stock"), targets,
            str(tmp_path / "ckpt"), AVAILABLE_NOW, Policy())
    _split(spark, root, "inventory_updates", landing, 3, [2])
    streams.replenishment_refresh_stream(spark, landing + "/*/*.parquet", *args).awaitTermination()
    _split(spark, root, "inventory_updates", landing, 3, [0, 1])
    query = streams.replenishment_refresh_stream(spark, landing + "/*/*.parquet", *args)
    query.awaitTermination()
    assert len(query.recentProgress) >= 1
    got = sinks.read_approval_lines(spark, targets.approval_queue, [Policy().submission_id])
    want = jobs.stream_replenishment_refresh(spark, root)
    assert normalise(got.collect()) == normalise(want.collect())
