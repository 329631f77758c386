"""The command line runs a whole run and shows a job's result."""

from __future__ import annotations

from conftest import data_dir
from shelfwise.__main__ import main


def test_run_and_query_commands(spark, store_dir, capsys):
    root = data_dir("sf0.001")
    main(["--store", store_dir, "run", root, "--as-of", "2026-12-01T12:00:00Z"])
    assert "APPROVAL_20261201_120000:" in capsys.readouterr().out
    main(["--store", store_dir, "query", root, "transfer_summary", "--rows", "1"])
    assert "transfers_recommended" in capsys.readouterr().out


def test_refresh_command_processes_arrived_changes_once(spark, store_dir, tmp_path):
    from shelfwise.plans import jobs
    from shelfwise.plans.run import RunTargets
    from shelfwise.policy import Policy
    from shelfwise.sources import sinks, store

    root = data_dir("sf0.001")
    main(["--store", store_dir, "refresh", root, root + "/inventory_updates.parquet", "--once",
          "--as-of", "2026-12-01T12:00:00Z"])
    base = f"{store.dataset_store(spark, root)}/streams/replenishment_refresh"
    targets = RunTargets.under(f"{base}/outputs")
    got = sinks.read_approval_lines(spark, targets.approval_queue, [Policy().submission_id])
    # the job resumes from the same checkpoint: nothing new, same stored lines
    want = jobs.stream_replenishment_refresh(spark, root)
    assert len(got.collect()) > 0
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_compare_command_takes_named_policies(spark, store_dir, capsys):
    main(["--store", store_dir, "compare", data_dir("sf0.001"), "--as-of", "2026-12-01T12:00:00Z",
          "--policy", "fresher freshness=24h", "--policy", "two history_days=60 tiers=lead:0:a,b"])
    shown = capsys.readouterr().out
    assert all(f"|{name}" in shown for name in ("default", "fresher", "two")) and "lead" in shown
