"""A plan that is kept current by planning only the products that changed.

A product's order and transfers depend on its own stock, demand and terms alone. A batch therefore plans the
products it touches and logs their lines; only the submission's totals, tier and approval lines are
computed from the lines of all short products.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.changes import STOCK_COLUMNS, merge_stock_changes
from ..policy import Policy
from ..sources import store
from ..sources.change_log import ChangeLog
from ..sources.tables import InputTables
from .replenishment import ReplenishmentPlan

PRODUCT = T.StructType([T.StructField("product_id", T.LongType())])


class RunningPlan:
    """``stock`` logs the newest change per product and location over ``tables.inventory_current``; ``demand``, if
    given, logs maintained daily demand. What is planned goes below ``folder``.

    The first plan, and the first of each day, covers all products: history windows and delivery dates move with
    the date, and tables may have been edited before a restart."""

    def __init__(self, tables: InputTables, stock: ChangeLog, folder: str, demand: ChangeLog | None = None):
        self.tables, self.stock, self.folder, self.demand = tables, stock, folder, demand
        self.last: Policy | None = None
        self.stock_seen = self.demand_seen = 0

    def _touched(self, policy: Policy) -> DataFrame | None:
        """Products to plan again, stored; None for all."""
        last = self.last
        if last is None or policy.run_date != last.run_date or policy.as_of < last.as_of:
            return None
        expired = (F.col("last_updated") >= F.lit(last.fresh_since)) & (F.col("last_updated") < F.lit(policy.fresh_since))
        parts = [self.stock.rows(after=self.stock_seen)]
        if policy.fresh_since > last.fresh_since:
            parts += [self.tables.inventory_current.filter(expired), self.stock.rows().filter(expired)]
        if self.demand:
            parts.append(self.demand.rows(after=self.demand_seen))
        products = reduce(DataFrame.union, [p.select("product_id") for p in parts]).distinct()
        path = store.commit(products, f"{self.folder}/touched")
        return products.sparkSession.read.schema(PRODUCT).parquet(path)

    def _reorder_points(self, policy: Policy, only) -> DataFrame:
        """Reorder points of the touched products, from maintained demand or from those stored with the last whole plan."""
        folder = f"{self.folder}/reorder_points"
        if self.demand:
            return ReplenishmentPlan(self.tables, policy, daily_demand=only(self.demand.read())).reorder_point
        if self.last is None or policy.run_date != self.last.run_date or policy.as_of < self.last.as_of:
            store.commit(ReplenishmentPlan(self.tables, policy).reorder_point, folder)
        return only(self.stock.spark.read.parquet(store.latest_commit(self.stock.spark, folder)))

    def renew(self, policy: Policy) -> ReplenishmentPlan:
        """The plan for the stock as logged by now. Equals planning everything from the merged stock table."""
        stock_now, demand_now = self.stock.latest(), self.demand.latest() if self.demand else 0
        touched = self._touched(policy)
        only = (lambda rows: rows) if touched is None else (lambda rows: rows.join(touched, "product_id", "left_semi"))
        points = self._reorder_points(policy, only)
        stock = merge_stock_changes(only(self.tables.inventory_current), only(self.stock.rows()))
        changed = ReplenishmentPlan(
            self.tables.with_inventory(stock.select(*STOCK_COLUMNS)), policy, reorder_point=points
        ).allocated
        line = F.struct(*changed.columns)
        lines = changed.select("product_id", line.alias("line"))
        log = ChangeLog(self.stock.spark, f"{self.folder}/lines", lines.schema, ("product_id",))
        if touched is None:
            log.replace(lines)
        else:
            # a touched product that is no longer short gets a row without a line
            log.append(touched.join(lines, "product_id", "left"))
        self.last, self.stock_seen, self.demand_seen = policy, stock_now, demand_now
        return ReplenishmentPlan(
            self.tables, policy, cut_lineage=True,
            allocated=log.read().filter(F.col("line").isNotNull()).select("line.*"),
        )
