"""The Spark fold equals a plain loop written from the allocation rule."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.operators import transfers
from shelfwise.policy import Policy

POLICY = Policy()
SCHEMA = ("product_id long, location_id string, location_name string, transferrable_qty long, "
          "shortage_qty double, avg_daily_demand double, unit_cost double, "
          "priority_label string, excess_qty double, donor_rank int")


def loop(shortage, unit_cost, excesses):
    """Donors in rank order; accept offers of at least 10 that save money."""
    remainder, moves = shortage, []
    for loc, excess in excesses:
        if remainder <= 0:
            break
        offer = min(excess, remainder)
        savings = offer * unit_cost - math.trunc(offer) * 2.5 * 1.0
        if offer >= 10 and savings > 0:
            moves.append((loc, math.trunc(offer)))
            remainder -= offer
    return remainder, moves


product = st.tuples(
    st.floats(0, 300, allow_nan=False).map(lambda x: round(x, 2)),
    st.sampled_from([1.0, 2.3, 2.375, 2.45, 2.5, 2.6, 4.0, 12.5]),
    st.lists(st.floats(0, 200, allow_nan=False).map(lambda x: round(x, 2)), max_size=6),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(product, min_size=1, max_size=40))
def test_fold_matches_loop(spark, products):
    rows, expected = [], {}
    for pid, (shortage, cost, excesses) in enumerate(products):
        ranked = sorted(((f"loc_{i:02d}", e) for i, e in enumerate(excesses)),
                        key=lambda t: (-t[1], t[0]))
        for rank, (loc, e) in enumerate(ranked, start=1):
            rows.append((pid, loc, loc.upper(), 0, shortage, 1.0, cost, "NORMAL", e, rank))
        if ranked:
            expected[pid] = loop(shortage, cost, ranked)
    if not rows:
        return
    state = transfers.allocation_state(spark.createDataFrame(rows, SCHEMA), POLICY)
    got_rem = {r["product_id"]: r["remainder"] for r in state.collect()}
    got_moves = {}
    for r in transfers.transfer_allocation(state, POLICY).collect():
        got_moves.setdefault(r["product_id"], []).append((r["from_location_id"], r["transfer_quantity"]))
        assert r["transfer_quantity"] >= 10 and r["cost_savings"] > 0
    for pid, (remainder, moves) in expected.items():
        assert got_rem[pid] == remainder
        assert sorted(got_moves.get(pid, [])) == sorted(moves)
        assert sum(q for _, q in moves) <= products[pid][0]
