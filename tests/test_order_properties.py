"""Order sizing respects minimums and packs; results ignore the partition count."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from compare import normalise
from conftest import data_dir
from shelfwise.operators.reorder import reorder_recommendations
from shelfwise.plans import jobs
from shelfwise.policy import Policy

TERMS = ("product_id long, stock_status string, total_available long, reorder_point double, "
         "safety_stock_standard double, avg_daily_demand double, supplier_id long, "
         "supplier_name string, unit_cost double, moq long, lead_time_days int, pack_size long")

line = st.tuples(
    st.integers(0, 500),                                   # available
    st.floats(0, 800, allow_nan=False).map(lambda x: float(round(x))),   # reorder point
    st.floats(0, 100, allow_nan=False).map(lambda x: float(round(x))),   # safety stock
    st.floats(0.1, 60, allow_nan=False),                   # mean demand
    st.one_of(st.none(), st.integers(0, 2000)),            # moq
    st.integers(0, 45),                                    # lead time
    st.one_of(st.none(), st.integers(0, 48)),              # pack size
)


@settings(max_examples=6, deadline=None)
@given(st.lists(line, min_size=1, max_size=60))
def test_quantity_meets_moq_and_packs(spark, lines):
    rows = [(i, "critical", a, rp, ss, avg, 1, "Acme", 3.5, moq, lead, pack)
            for i, (a, rp, ss, avg, moq, lead, pack) in enumerate(lines)]
    got = {r["product_id"]: r for r in reorder_recommendations(
        spark.createDataFrame(rows, TERMS), Policy()).collect()}
    for i, (a, rp, ss, avg, moq, lead, pack) in enumerate(lines):
        q = got[i]["recommended_order_qty"]
        shortage = max(rp - a, 0.0)
        floored = max(round(shortage + avg * lead + ss), 1 if moq is None else moq)
        expected = math.ceil(floored / pack) * pack if pack else floored
        assert q == expected
        assert q >= (1 if moq is None else moq)
        if pack:
            assert q % pack == 0 and q - pack < floored
        assert got[i]["shortage_qty"] == shortage
        assert got[i]["total_order_value"] == q * 3.5


def test_results_do_not_depend_on_partition_count(spark, store_dir):
    root = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = normalise(jobs.auto_approval(spark, root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = normalise(jobs.auto_approval(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and len(one) > 0
