"""Command line: ``python -m shelfwise run|feeds|refresh|query ...``.

    run DATASET [--as-of 2026-12-01T12:00:00Z]       whole run, outputs stored
    feeds DATASET DATABASE [--as-of ...]             load feeds, plan, publish tables to DATABASE
    refresh DATASET UPDATES [--once] [--demand-table DIR]
                                                      stream stock changes, replan per batch
    query DATASET NAME [--rows 20]                     show one job's result

    compare DATASET [--policy "NAME SETTING=VALUE ..."] [--as-of ...]
                                                      totals of the plan under several policies

``--set NAME=VALUE`` changes a setting of the policy, as in ``--set history_days=60``, ``--set freshness=24h`` or
``--set "tiers=director:50000:finance;supervisor:0:shift_lead,buyer"``. A run also stores its alerts; one that
stops on an error leaves a failed_run alert.
Stored outputs go to --store (or shelfwise.store.dir / spark.checkpoint.dir).
"""

from __future__ import annotations

import argparse
import shlex
from datetime import datetime, timezone

from .plans import jobs
from .plans.alerting import alerts_of_run, announced_failure
from .plans.comparison import common_changes, policy_comparison
from .plans.feeds_run import run_from_feeds
from .plans.run import RunTargets, run_replenishment
from .policy import Policy
from .session import build_session
from .sources import sinks, store
from .sources.tables import InputTables


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def _policy(as_of: str | None, settings: list[str]) -> Policy:
    """Plan for the given time, or for the present one, with the given settings."""
    moment = datetime.fromisoformat(as_of.replace("Z", "+00:00")) if as_of else _now()
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return Policy(as_of=moment).with_settings(settings)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise")
    parser.add_argument("--master", default=None)
    parser.add_argument("--store", default=None, help="folder for stored outputs")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run")
    run.add_argument("dataset")
    run.add_argument("--as-of", default=None)
    from_feeds = sub.add_parser("feeds")
    from_feeds.add_argument("dataset")
    from_feeds.add_argument("database", help="catalog database for the published tables")
    from_feeds.add_argument("--as-of", default=None)
    refresh = sub.add_parser("refresh")
    refresh.add_argument("dataset")
    refresh.add_argument("updates", help="folder the stock change files land in")
    refresh.add_argument("--as-of", default=None)
    refresh.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    refresh.add_argument(
        "--demand-table", default=None,
        help="maintained daily-demand table to plan from instead of the raw sales history",
    )
    compare = sub.add_parser("compare")
    compare.add_argument("dataset")
    compare.add_argument("--as-of", default=None)
    compare.add_argument("--policy", action="append", default=[], metavar='"NAME SETTING=VALUE ..."')
    for command in (run, from_feeds, refresh, compare):
        command.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    query = sub.add_parser("query")
    query.add_argument("dataset")
    query.add_argument("name")
    query.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    conf = {store.STORE_CONF: args.store} if args.store else {}
    spark = build_session(args.master, **conf)
    if args.command == "query":
        getattr(jobs, args.name)(spark, args.dataset).show(args.rows, truncate=False)
        return
    policy = _policy(args.as_of, args.set)
    if args.command == "feeds":
        base = f"{store.dataset_store(spark, args.dataset)}/feeds_to_orders"
        lines = run_from_feeds(spark, args.dataset, base, args.database, policy)
        print(f"{policy.submission_id}: {lines.count()} approval lines published")
        return
    targets = RunTargets.under(store.dataset_store(spark, args.dataset))
    tables = InputTables.load(spark, args.dataset)
    if args.command == "compare":
        named = {name: policy.with_settings(changes) for name, *changes in map(shlex.split, args.policy)}
        policies = {"default": policy, **named} if named else common_changes(policy)
        policy_comparison(tables, policies).show(len(policies), truncate=False)
        return
    if args.command == "run":
        alerts = f"{store.dataset_store(spark, args.dataset)}/run_alerts"
        with announced_failure(spark, alerts, policy):
            result = run_replenishment(spark, tables, targets, policy)
        history = sinks.read_approval_lines(spark, targets.approval_queue)
        sinks.write_run_alerts(lambda: alerts_of_run(tables, result.lines, history, policy), alerts, policy.alerts_id)
        print(f"{result.submission_id}: {result.lines.count()} approval lines stored")
        return
    from .streaming.streams import replenishment_refresh_stream

    # same layout as the refresh job, so both resume from one checkpoint
    base = f"{store.dataset_store(spark, args.dataset)}/streams/replenishment_refresh"
    stream = replenishment_refresh_stream(
        spark, args.updates, tables, f"{base}/stock_state", RunTargets.under(f"{base}/outputs"),
        f"{base}/checkpoint",
        {"availableNow": True} if args.once else None, policy,
        daily_demand_table=args.demand_table, clock=None if args.as_of else _now,
    )
    stream.awaitTermination()


if __name__ == "__main__":
    main()
