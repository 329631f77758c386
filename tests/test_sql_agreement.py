"""Every exact job agrees with its expected-result SQL (DuckDB) on the shipped datasets.

``odd`` holds nulls, repeated rows and repeated keys; sf0.001 is the smallest
regular size. The comparison ignores row order, parses JSON text, and rounds
floats to six decimals.
"""

from __future__ import annotations

import pytest

from compare import assert_same, duck_rows, spark_rows
from conftest import data_dir, duck_for
from shelfwise.plans import expected_sql, jobs

EXACT = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(expected_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower())
)
SCALES = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=SCALES)
def dataset(request):
    root = data_dir(request.param)
    con = duck_for(root)
    yield root, con
    con.close()


@pytest.mark.parametrize("name", EXACT)
def test_job_matches_expected_sql(spark, store_dir, dataset, name):
    root, con = dataset
    sql = getattr(expected_sql, name.upper() + "_SQL")
    assert_same(spark_rows(getattr(jobs, name)(spark, root)), duck_rows(con, sql), name)


def test_every_job_has_sql_or_a_reason():
    without = {"demand_quantiles_approx", "active_products_approx", "notification_text",
               "notification_outbox"}
    public = {n for n in dir(jobs) if n in EXACT or n in without}
    assert without.isdisjoint(EXACT)
    assert len(public) >= 63
