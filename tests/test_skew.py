"""Hot keys: a product with a third of all sales, a transaction delivered thousands
of times, a stock key flooded with changes. Results stay exact, and every hot
key is reduced map-side (partial aggregate) before its shuffle."""

from __future__ import annotations

import contextlib
import io
from collections import Counter, defaultdict
from datetime import timedelta

from builders import AS_OF, frame
from shelfwise.operators import demand
from shelfwise.operators.changes import latest_stock_state
from shelfwise.policy import Policy
from shelfwise.sources.feeds import sales_history

POLICY = Policy()


def explain(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _sales():
    # made-up sales: product 1 holds a third of the rows; transaction 999 is
    # delivered 3,000 times as identical rows
    rows, tid = [], 0
    for day in range(40):
        when = AS_OF - timedelta(days=day + 1, hours=3)
        for _ in range(150):
            tid += 1
            rows.append((tid, 1, when, 2, "sale"))
        for p in range(2, 32):
            for _ in range(10):
                tid += 1
                rows.append((tid, p, when, 1, "sale"))
    rows += [(999_999, 7, AS_OF - timedelta(days=2), 5, "sale")] * 3000
    return rows


def test_hot_product_demand_is_exact_and_partially_aggregated(spark):
    rows = _sales()
    sales = frame(spark, "sales_transactions", rows).repartition(16)
    daily = demand.daily_demand(sales, POLICY)
    plan = explain(daily)
    assert plan.index("partial_sum(quantity") > plan.index("Exchange hashpartitioning")
    want = defaultdict(int)
    for _, pid, when, qty, _ in rows:
        want[(pid, when.date())] += qty
    got = {(r["product_id"], r["transaction_date"]): r["daily_demand"] for r in daily.collect()}
    assert got == dict(want)


def test_hot_copy_group_collapses_before_the_shuffle(spark):
    rows = _sales()
    history = sales_history(frame(spark, "sales_transactions", rows).repartition(16))
    plan = explain(history)
    # a hash (not sort) aggregate, with its partial phase below the shuffle
    assert "SortAggregate" not in plan
    assert plan.rindex("HashAggregate") > plan.index("Exchange hashpartitioning")
    got = Counter(r["transaction_id"] for r in history.collect())
    assert got[999_999] == 1 and len(got) == len({r[0] for r in rows})


def test_flooded_stock_key_keeps_the_newest_change(spark):
    base = AS_OF - timedelta(hours=5)
    rows = [
        (i, 1, "s", "n", "wh_01", "warehouse", i, 0, i, base + timedelta(seconds=i % 5000), True)
        for i in range(1, 20_001)
    ] + [(50_000, 2, "s", "n", "wh_01", "warehouse", 1, 0, 1, base, True)]
    updates = frame(spark, "inventory_updates", rows).repartition(16)
    state = latest_stock_state(updates)
    plan = explain(state)
    assert plan.index("partial_max(") > plan.index("Exchange hashpartitioning")
    got = {r["product_id"]: r["update_id"] for r in state.collect()}
    # latest time is offset 4999, reached by ids 4999, 9999, 14999, 19999: highest id wins
    assert got == {1: 19_999, 2: 50_000}
