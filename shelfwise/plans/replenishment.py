"""The replenishment plan: every stage of a run as one lazy DataFrame graph.

Stages are computed on first access and shared, so a stage used by several
outputs (the reorder list feeds donors, unsourced orders and the summary) is
one node of the plan. Spark reuses identical exchanges within a query; a run
that writes several outputs can ``persist_shared()`` the few stages every
output reads, which keeps recomputation bounded if an executor is lost.

Data flow::

    inventory + products -> snapshot -> warehouse / store rollups --+
    sales -> daily demand -> statistics -> safety stock -> reorder point
          -> network availability -> stock status -> reorder list
    reorder list + transferable stock -> donors -> fold -> transfers + POs
          -> submission -> approval lines -> notifications, alert
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import approvals, demand, inventory, notifications, positions, purchasing, reorder, transfers
from ..policy import Policy
from ..sources.store import checkpoint_dir
from ..sources.tables import InputTables


class ReplenishmentPlan:
    """Lazy stages of one run.

    The reorder list, the donors and the allocation all come from ``allocated``, one
    row per short product, for which each input table is read once.

    With ``cut_lineage`` that table is written with ``DataFrame.checkpoint`` to the
    session's checkpoint folder when first used. Everything after it (transfers,
    orders, the submission and its lines) then plans and runs against those
    small files instead of re-planning the whole sales and stock graph, and a
    lost executor only recomputes from the checkpoint.
    """

    def __init__(
        self,
        tables: InputTables,
        policy: Policy | None = None,
        cut_lineage: bool = False,
        daily_demand: DataFrame | None = None,
        open_orders: DataFrame | None = None,
        **given: DataFrame,
    ):
        """``daily_demand`` may be a maintained table (product_id,
        transaction_date, daily_demand) such as the one the daily-demand stream
        keeps; the plan then reads it instead of aggregating raw sales, which
        is what keeps a frequent refresh cheap on a long sales history.
        ``open_orders`` (product_id, open_quantity) counts as stock on its way.
        Any other stage may be ``given`` by its name instead of being computed."""
        self.tables = tables
        self.policy = policy or Policy()
        self.cut_lineage = cut_lineage
        self._daily_demand = daily_demand
        self._open_orders = open_orders
        self._persisted: list[DataFrame] = []
        self.__dict__.update(given)

    def _cut(self, df: DataFrame) -> DataFrame:
        if not self.cut_lineage:
            return df
        checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)

    # stock health -------------------------------------------------------------
    @cached_property
    def snapshot(self) -> DataFrame:
        return inventory.inventory_snapshot(
            self.tables.inventory_current, self.tables.products, self.policy
        )

    @cached_property
    def snapshot_summary(self) -> DataFrame:
        return inventory.snapshot_summary(self.snapshot, self.policy)

    @cached_property
    def warehouse_turnover(self) -> DataFrame:
        return inventory.warehouse_turnover(self.snapshot)

    @cached_property
    def warehouse_days_of_supply(self) -> DataFrame:
        return inventory.warehouse_days_of_supply(self.warehouse_turnover)

    @cached_property
    def warehouse_summary(self) -> DataFrame:
        return inventory.warehouse_summary(self.warehouse_turnover)

    @cached_property
    def warehouse_metrics(self) -> DataFrame:
        return inventory.warehouse_metrics(self.warehouse_turnover)

    @cached_property
    def store_risk_flags(self) -> DataFrame:
        return inventory.store_risk_flags(self.snapshot, self.policy)

    @cached_property
    def store_summary(self) -> DataFrame:
        return inventory.store_summary(self.store_risk_flags)

    @cached_property
    def store_alerts(self) -> DataFrame:
        return inventory.store_alerts(self.store_risk_flags)

    @cached_property
    def stale_stock(self) -> DataFrame:
        return inventory.stale_stock_report(self.tables.inventory_current, self.policy)

    @cached_property
    def low_stock_alerts(self) -> DataFrame:
        return inventory.low_stock_alerts(self.snapshot, self.policy)

    # demand ---------------------------------------------------------------------
    @cached_property
    def daily_demand(self) -> DataFrame:
        if self._daily_demand is not None:
            # a maintained table reaches back further than this run's history window
            return self._daily_demand.select("product_id", "transaction_date", "daily_demand").filter(
                F.col("transaction_date") >= F.lit(self.policy.history_start.date())
            )
        return demand.daily_demand(self.tables.sales_transactions, self.policy)

    @cached_property
    def demand_statistics(self) -> DataFrame:
        return demand.demand_statistics(self.daily_demand, self.policy)

    @cached_property
    def safety_stock(self) -> DataFrame:
        return demand.safety_stock(self.demand_statistics, self.policy)

    @cached_property
    def reorder_point(self) -> DataFrame:
        return demand.reorder_point(self.safety_stock, self.policy)

    @cached_property
    def network_availability(self) -> DataFrame:
        available = demand.network_availability(
            self.reorder_point, inventory.network_rollup(self.snapshot)
        )
        if self._open_orders is None:
            return available
        return purchasing.count_open_orders(available, self._open_orders)

    @cached_property
    def stock_status(self) -> DataFrame:
        return demand.stock_status(self.network_availability)

    @cached_property
    def stock_status_summary(self) -> DataFrame:
        return demand.stock_status_summary(self.stock_status, self.policy)

    @cached_property
    def days_of_cover(self) -> DataFrame:
        return demand.days_of_cover(self.stock_status)

    @cached_property
    def demand_quantiles(self) -> DataFrame:
        return demand.demand_quantiles_approx(self.daily_demand, self.policy)

    @cached_property
    def active_products(self) -> DataFrame:
        return demand.active_products_approx(self.tables.sales_transactions, self.policy)

    # reorders ---------------------------------------------------------------------
    @cached_property
    def reorder_candidates(self) -> DataFrame:
        return reorder.reorder_candidates(self.stock_status)

    @cached_property
    def supplier_terms(self) -> DataFrame:
        return reorder.supplier_terms(
            self.reorder_candidates, self.tables.products, self.tables.suppliers
        )

    @cached_property
    def order_quantity(self) -> DataFrame:
        return reorder.order_quantity(self.supplier_terms)

    @cached_property
    def moq_floor(self) -> DataFrame:
        return reorder.moq_floor(self.supplier_terms)

    @cached_property
    def pack_size_rounding(self) -> DataFrame:
        return reorder.pack_size_rounding(self.supplier_terms)

    @cached_property
    def reorder_priority(self) -> DataFrame:
        return reorder.reorder_priority(self.reorder_candidates)

    @cached_property
    def expected_delivery(self) -> DataFrame:
        return reorder.expected_delivery(self.supplier_terms, self.policy)

    @cached_property
    def allocated(self) -> DataFrame:
        """The reorder list with each line's donors and what the allocation took from them."""
        stock = positions.stock_positions(self.tables.inventory_current, self.tables.locations, self.policy)
        found = positions.network_positions(self.reorder_point, stock, self.tables.products, self.tables.suppliers)
        if self._open_orders is not None:
            found = purchasing.count_open_orders(found, self._open_orders)
        short = reorder.reorder_candidates(demand.stock_status(found))
        lines = reorder.reorder_recommendations(short, self.policy, "donors")
        return self._cut(transfers.allocated_lines(lines, self.policy))

    @cached_property
    def recommendations(self) -> DataFrame:
        return self.allocated.select(*reorder.RECOMMENDATION_COLUMNS)

    @cached_property
    def reorder_summary(self) -> DataFrame:
        return reorder.reorder_summary(self.recommendations)

    # transfers ----------------------------------------------------------------------
    @cached_property
    def transferable(self) -> DataFrame:
        return transfers.transferable_stock(self.tables.inventory_current, self.tables.locations)

    @cached_property
    def donors(self) -> DataFrame:
        return transfers.line_donors(self.allocated)

    @cached_property
    def donor_excess(self) -> DataFrame:
        return transfers.donor_excess(self.donors, self.policy)

    @cached_property
    def transfer_economics(self) -> DataFrame:
        return transfers.transfer_economics(self.donor_excess, self.policy)

    @cached_property
    def allocation_state(self) -> DataFrame:
        return self.allocated.filter(F.col("moves").isNotNull()).select(
            "product_id", "shortage_qty", "unit_cost", "priority_label", "remainder", "moves"
        )

    @cached_property
    def transfers(self) -> DataFrame:
        return transfers.transfer_allocation(self.allocation_state, self.policy)

    @cached_property
    def unsourced_orders(self) -> DataFrame:
        return transfers.unsourced_purchase_orders(self.recommendations, self.donors)

    @cached_property
    def residual_orders(self) -> DataFrame:
        return transfers.residual_purchase_orders(self.recommendations, self.allocation_state)

    @cached_property
    def final_orders(self) -> DataFrame:
        """Final purchase orders, with ``_list_value`` kept for list order."""
        return transfers.final_purchase_orders(self.recommendations, self.allocation_state)

    @cached_property
    def transfer_summary(self) -> DataFrame:
        return transfers.transfer_summary(self.transfers, self.final_orders, self.recommendations)

    @cached_property
    def donor_location_flows(self) -> DataFrame:
        return transfers.donor_location_flows(self.transfers, self.tables.locations)

    @cached_property
    def supplier_order_totals(self) -> DataFrame:
        return transfers.supplier_order_totals(self.final_orders)

    # approval ---------------------------------------------------------------------
    @cached_property
    def header(self) -> DataFrame:
        return approvals.submission_header(self.transfer_summary, self.policy)

    @cached_property
    def transfer_lines(self) -> DataFrame:
        return approvals.transfer_approval_records(self.transfers, self.header, self.policy)

    @cached_property
    def purchase_lines(self) -> DataFrame:
        return approvals.purchase_approval_records(self.final_orders, self.header, self.policy)

    @cached_property
    def queue(self) -> DataFrame:
        return approvals.approval_queue(self.transfer_lines, self.purchase_lines)

    @cached_property
    def approved_lines(self) -> DataFrame:
        return approvals.auto_approval(self.queue, self.header, self.policy)

    def submission_summary(self, lines: DataFrame | None = None) -> DataFrame:
        return approvals.submission_summary(
            self.approved_lines if lines is None else lines, self.header
        )

    # notifications ---------------------------------------------------------------
    def recipient_rows(self, lines: DataFrame | None = None) -> DataFrame:
        return notifications.recipient_rows(self.submission_summary(lines), self.policy)

    def recipients(self, lines: DataFrame | None = None) -> DataFrame:
        return notifications.notification_recipients(self.recipient_rows(lines))

    def texts(self, lines: DataFrame | None = None) -> DataFrame:
        return notifications.notification_text(self.recipient_rows(lines))

    def outbox(self, lines: DataFrame | None = None) -> DataFrame:
        return notifications.notification_outbox(self.recipient_rows(lines))

    def dashboard_alert(self, lines: DataFrame | None = None) -> DataFrame:
        return notifications.dashboard_alert(self.submission_summary(lines), self.policy)

    # materialisation ---------------------------------------------------------------
    def persist_shared(self) -> "ReplenishmentPlan":
        """Keep the stages every output of a run reads: the allocated reorder list and the
        submission header. Both are bounded by the number of products, not by
        sales or stock rows."""
        names = ["header"] if self.cut_lineage else ["allocated", "header"]
        for name in names:
            self.__dict__[name] = self.keep(getattr(self, name))
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist a small result until ``release``."""
        self._persisted.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()
