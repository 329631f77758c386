"""Expected-result SQL (DuckDB) stating what the jobs return, for testing them.

Each constant is one self-contained statement over the input tables registered
as views under their own names, with the default policy written out as
literals (as_of 2026-12-01 12:00:00 UTC). The statements share one chain of
common table expressions; the transfer fold is a recursive CTE that visits a
product's donors one rank at a time, which is an independent way of writing
the same sequential rule as the Spark ``aggregate``.

Jobs whose results are approximate (quantile and distinct-count sketches) or
whose text wording is free (notification bodies) have no statement here.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2026-12-01 12:00:00+00'"
FRESH_SINCE = "TIMESTAMPTZ '2026-12-01 11:00:00+00'"
HISTORY_START = "TIMESTAMPTZ '2026-09-02 00:00:00+00'"
SUBMISSION = "'APPROVAL_20261201_120000'"

_CHAIN = f"""
snapshot AS (
  SELECT i.product_id, i.sku, i.product_name, i.location_id, i.location_type,
         i.quantity_on_hand, i.quantity_reserved, i.quantity_available, i.last_updated,
         p.unit_cost, p.unit_price, p.supplier_id, p.lead_time_days
  FROM inventory_current i JOIN products p ON p.product_id = i.product_id
  WHERE i.is_active AND i.last_updated >= {FRESH_SINCE}
),
wh AS (
  SELECT product_id, location_id, quantity_on_hand, quantity_reserved, quantity_available,
         CAST(quantity_available AS DOUBLE)
           / CAST(CASE WHEN quantity_reserved = 0 THEN 1 ELSE quantity_reserved END AS DOUBLE)
           AS stock_turnover_ratio
  FROM snapshot WHERE location_type = 'warehouse'
),
wh_sum AS (
  SELECT product_id,
         CAST(COALESCE(SUM(quantity_on_hand), 0) AS BIGINT) AS total_on_hand,
         CAST(COALESCE(SUM(quantity_available), 0) AS BIGINT) AS total_available,
         CAST(COALESCE(SUM(quantity_reserved), 0) AS BIGINT) AS total_reserved,
         COUNT(location_id) AS warehouse_count
  FROM wh GROUP BY product_id
),
st AS (
  SELECT product_id, location_id, quantity_on_hand, quantity_reserved, quantity_available,
         CAST(CASE WHEN quantity_available <= quantity_reserved THEN 1 ELSE 0 END AS INTEGER)
           AS stockout_risk,
         CAST(CASE WHEN quantity_available > 3 * quantity_reserved THEN 1 ELSE 0 END AS INTEGER)
           AS overstock_flag
  FROM snapshot WHERE location_type = 'store'
),
st_sum AS (
  SELECT product_id,
         CAST(COALESCE(SUM(quantity_on_hand), 0) AS BIGINT) AS total_on_hand,
         CAST(COALESCE(SUM(quantity_available), 0) AS BIGINT) AS total_available,
         CAST(COALESCE(SUM(quantity_reserved), 0) AS BIGINT) AS total_reserved,
         CAST(COALESCE(SUM(stockout_risk), 0) AS BIGINT) AS stores_at_risk,
         CAST(COALESCE(SUM(overstock_flag), 0) AS BIGINT) AS stores_overstocked,
         COUNT(*) AS store_count
  FROM st GROUP BY product_id
),
daily AS (
  SELECT product_id, CAST(timezone('UTC', transaction_date) AS DATE) AS transaction_date,
         CAST(SUM(quantity) AS BIGINT) AS daily_demand
  FROM sales_transactions
  WHERE transaction_type = 'sale' AND transaction_date >= {HISTORY_START}
  GROUP BY 1, 2
),
stats AS (
  SELECT product_id,
         CAST(SUM(daily_demand) AS DOUBLE) / CAST(COUNT(daily_demand) AS DOUBLE) AS avg_daily_demand,
         STDDEV_SAMP(daily_demand) AS stddev_daily_demand,
         MAX(daily_demand) AS max_daily_demand, MIN(daily_demand) AS min_daily_demand,
         COUNT(*) AS days_of_history
  FROM daily GROUP BY product_id HAVING COUNT(*) >= 30
),
safety AS (
  SELECT *,
    round_even(CAST(1.6448536269514715 AS DOUBLE) * stddev_daily_demand * sqrt(CAST(7 AS DOUBLE)), 0)
      AS safety_stock_standard,
    round_even(CAST(2.3263478740408408 AS DOUBLE) * stddev_daily_demand * sqrt(CAST(7 AS DOUBLE)), 0)
      AS safety_stock_high,
    round_even(CAST(2.5758293035489 AS DOUBLE) * stddev_daily_demand * sqrt(CAST(7 AS DOUBLE)), 0)
      AS safety_stock_critical
  FROM stats
),
points AS (
  SELECT product_id, avg_daily_demand, stddev_daily_demand, safety_stock_standard,
         safety_stock_high, safety_stock_critical,
         round_even(avg_daily_demand * 7 + safety_stock_standard, 0) AS reorder_point
  FROM safety
),
avail AS (
  SELECT p.product_id, p.avg_daily_demand, p.safety_stock_standard, p.safety_stock_high,
         p.safety_stock_critical, p.reorder_point,
         w.total_available AS total_available_warehouse,
         s.total_available AS total_available_store,
         CAST(COALESCE(w.total_available, 0) + COALESCE(s.total_available, 0) AS BIGINT)
           AS total_available
  FROM points p LEFT JOIN wh_sum w ON w.product_id = p.product_id
                LEFT JOIN st_sum s ON s.product_id = p.product_id
),
status AS (
  SELECT *, CASE WHEN total_available < safety_stock_critical THEN 'critical'
                 WHEN total_available < safety_stock_standard THEN 'low'
                 WHEN total_available < reorder_point THEN 'adequate'
                 ELSE 'excess' END AS stock_status
  FROM avail
),
cand AS (
  SELECT * FROM status
  WHERE stock_status IN ('critical', 'low', 'adequate') AND total_available <= reorder_point
),
terms AS (
  SELECT c.product_id, c.stock_status, c.total_available, c.reorder_point,
         c.safety_stock_standard, c.avg_daily_demand,
         ps.supplier_id, ps.supplier_name, ps.unit_cost, ps.moq, ps.lead_time_days, ps.pack_size
  FROM cand c LEFT JOIN (
    SELECT p.product_id, p.supplier_id, s.supplier_name, p.unit_cost, p.moq,
           p.lead_time_days, p.pack_size
    FROM products p JOIN suppliers s ON s.supplier_id = p.supplier_id
  ) ps ON ps.product_id = c.product_id
),
oq AS (
  SELECT product_id, stock_status, total_available, reorder_point, safety_stock_standard,
         avg_daily_demand, lead_time_days, shortage_quantity, lead_time_demand,
         round_even(shortage_quantity + lead_time_demand + safety_stock_standard, 0)
           AS recommended_order_qty
  FROM (
    SELECT *,
      CASE WHEN reorder_point - total_available IS NULL THEN NULL
           ELSE GREATEST(reorder_point - total_available, CAST(0 AS DOUBLE)) END AS shortage_quantity,
      avg_daily_demand * lead_time_days AS lead_time_demand
    FROM terms)
),
floored AS (
  SELECT o.product_id, o.recommended_order_qty AS raw_order_qty, t.moq,
         CASE WHEN o.recommended_order_qty IS NULL THEN NULL
              ELSE GREATEST(o.recommended_order_qty, CAST(COALESCE(t.moq, 1) AS DOUBLE)) END
           AS recommended_order_qty
  FROM oq o JOIN terms t ON t.product_id = o.product_id
),
packed AS (
  SELECT product_id, pack_size, unit_cost, recommended_order_qty,
         recommended_order_qty * unit_cost AS order_value
  FROM (
    SELECT f.product_id, t.pack_size, t.unit_cost,
           CASE WHEN t.pack_size > 0
                THEN CAST(CEIL(f.recommended_order_qty / t.pack_size) * t.pack_size AS DOUBLE)
                ELSE f.recommended_order_qty END AS recommended_order_qty
    FROM floored f JOIN terms t ON t.product_id = f.product_id)
),
prio AS (
  SELECT product_id, stock_status,
         CAST(CASE stock_status WHEN 'critical' THEN 1 WHEN 'low' THEN 2 WHEN 'adequate' THEN 3 END
              AS INTEGER) AS priority,
         CASE stock_status WHEN 'critical' THEN 'CRITICAL' WHEN 'low' THEN 'HIGH'
                           WHEN 'adequate' THEN 'NORMAL' END AS priority_label
  FROM cand
),
deliv AS (
  SELECT product_id, lead_time_days,
         strftime(DATE '2026-12-01' + lead_time_days, '%Y-%m-%d') AS expected_delivery_date
  FROM terms
),
recs AS (
  SELECT t.product_id, CAST(t.total_available AS DOUBLE) AS current_stock, t.reorder_point,
         t.safety_stock_standard AS safety_stock, o.shortage_quantity AS shortage_qty,
         CAST(k.recommended_order_qty AS BIGINT) AS recommended_order_qty, t.unit_cost,
         k.order_value AS total_order_value, t.supplier_id, t.supplier_name, r.priority,
         r.priority_label, t.lead_time_days, d.expected_delivery_date, t.avg_daily_demand, t.moq
  FROM terms t JOIN oq o ON o.product_id = t.product_id
               JOIN packed k ON k.product_id = t.product_id
               JOIN prio r ON r.product_id = t.product_id
               JOIN deliv d ON d.product_id = t.product_id
),
transferable AS (
  SELECT i.product_id, i.location_id, l.location_name, l.location_type, l.region,
         i.quantity_available, i.quantity_reserved,
         i.quantity_available - i.quantity_reserved AS transferrable_qty
  FROM inventory_current i JOIN locations l ON l.location_id = i.location_id
  WHERE i.is_active AND i.quantity_available > 0
),
donors AS (
  SELECT s.product_id, s.location_id, s.location_name, s.transferrable_qty, r.shortage_qty,
         r.avg_daily_demand, r.unit_cost, r.priority_label
  FROM transferable s JOIN recs r ON r.product_id = s.product_id
  WHERE r.recommended_order_qty IS NOT NULL AND s.transferrable_qty > 0
),
ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_id
                                    ORDER BY excess_qty DESC, location_id) AS INTEGER) AS donor_rank
  FROM (SELECT *, GREATEST(transferrable_qty - 14 * avg_daily_demand, CAST(0 AS DOUBLE)) AS excess_qty
        FROM donors)
),
alloc AS (
  SELECT DISTINCT product_id, 0 AS step, shortage_qty AS remainder,
         CAST(NULL AS VARCHAR) AS location_id, CAST(NULL AS VARCHAR) AS location_name,
         CAST(NULL AS DOUBLE) AS amount, FALSE AS accepted
  FROM ranked
  UNION ALL
  SELECT product_id, step,
         CASE WHEN acc THEN remainder - offer ELSE remainder END,
         location_id, location_name, offer, acc
  FROM (
    SELECT y.*, COALESCE(y.offer >= 10
                         AND y.offer * y.unit_cost - trunc(y.offer) * 2.5 * 1.0 > 0, FALSE) AS acc
    FROM (
      SELECT a.product_id, a.step + 1 AS step, a.remainder, d.location_id, d.location_name,
             d.unit_cost, LEAST(d.excess_qty, a.remainder) AS offer
      FROM alloc a JOIN ranked d ON d.product_id = a.product_id AND d.donor_rank = a.step + 1
    ) y
  )
),
final_rem AS (
  SELECT product_id, arg_max(remainder, step) AS remainder FROM alloc GROUP BY product_id
),
line_terms AS (
  SELECT DISTINCT product_id, unit_cost, priority_label FROM donors
),
transfers AS (
  SELECT a.product_id, a.location_id AS from_location_id, a.location_name AS from_location_name,
         'warehouse_central' AS to_location_id, 'Central Warehouse' AS to_location_name,
         CAST(trunc(a.amount) AS BIGINT) AS transfer_quantity,
         trunc(a.amount) * 2.5 * 1.0 AS transfer_cost,
         a.amount * t.unit_cost AS purchase_cost_avoided,
         a.amount * t.unit_cost - trunc(a.amount) * 2.5 * 1.0 AS cost_savings,
         t.priority_label AS priority,
         'Excess inventory available at source location' AS reason,
         CAST(2 AS INTEGER) AS estimated_transfer_days
  FROM alloc a JOIN line_terms t ON t.product_id = a.product_id
  WHERE a.accepted
),
unsourced AS (
  SELECT r.*, CAST(NULL AS VARCHAR) AS notes, r.total_order_value AS list_value
  FROM recs r
  WHERE r.recommended_order_qty IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM donors d WHERE d.product_id = r.product_id)
),
residual AS (
  SELECT r.product_id, r.current_stock, r.reorder_point, r.safety_stock, r.shortage_qty,
         CAST(trunc(f.remainder) AS BIGINT) AS recommended_order_qty, r.unit_cost,
         f.remainder * r.unit_cost AS total_order_value, r.supplier_id, r.supplier_name,
         r.priority, r.priority_label, r.lead_time_days, r.expected_delivery_date,
         r.avg_daily_demand, r.moq,
         'Reduced by ' || CAST(CAST(trunc(r.shortage_qty - f.remainder) AS BIGINT) AS VARCHAR)
           || ' units due to transfers' AS notes,
         r.total_order_value AS list_value
  FROM recs r JOIN final_rem f ON f.product_id = r.product_id
  WHERE f.remainder > 0 AND r.recommended_order_qty IS NOT NULL
),
final_po AS (
  SELECT * FROM unsourced UNION ALL SELECT * FROM residual
),
summary AS (
  SELECT
    (SELECT COUNT(*) FROM transfers) AS transfers_recommended,
    (SELECT COUNT(*) FROM final_po) AS purchase_orders_recommended,
    CAST((SELECT COALESCE(SUM(transfer_quantity), 0) FROM transfers) AS BIGINT) AS units_via_transfer,
    CAST((SELECT COALESCE(SUM(recommended_order_qty), 0) FROM final_po) AS BIGINT) AS units_via_purchase,
    (SELECT COALESCE(SUM(transfer_cost), 0.0) FROM transfers) AS transfer_cost,
    (SELECT COALESCE(SUM(total_order_value), 0.0) FROM final_po) AS purchase_order_value,
    (SELECT COALESCE(SUM(cost_savings), 0.0) FROM transfers) AS cost_savings_from_transfers,
    (SELECT COUNT(*) FROM recs) AS original_po_count,
    (SELECT COALESCE(SUM(total_order_value), 0.0) FROM recs) AS original_po_value
),
submission AS (
  SELECT {SUBMISSION} AS submission_id,
         CAST(transfer_cost + purchase_order_value AS DOUBLE) AS total_value, *
  FROM summary
),
tier AS (
  SELECT submission_id, total_value,
    CASE WHEN total_value > 100000 THEN 'executive' WHEN total_value > 50000 THEN 'director'
         WHEN total_value > 10000 THEN 'manager' ELSE 'supervisor' END AS approval_level,
    CASE WHEN total_value > 100000 THEN ['vp_operations', 'cfo', 'ceo']
         WHEN total_value > 50000 THEN ['director_supply_chain', 'director_finance']
         WHEN total_value > 10000 THEN ['inventory_manager', 'procurement_manager']
         ELSE ['inventory_supervisor'] END AS approvers,
    CAST(CASE WHEN total_value > 100000 THEN 100000 WHEN total_value > 50000 THEN 50000
              WHEN total_value > 10000 THEN 10000 ELSE 0 END AS DOUBLE) AS threshold
  FROM submission
),
transfer_lines AS (
  SELECT {SUBMISSION} AS submission_id, 'transfer' AS approval_type, product_id,
         from_location_id AS from_location, to_location_id AS to_location,
         CAST(NULL AS BIGINT) AS supplier_id, transfer_quantity AS quantity,
         transfer_cost AS estimated_cost, priority, (SELECT approval_level FROM tier) AS approval_level,
         'pending' AS status, {AS_OF} AS submitted_at,
         CAST(json_object('cost_savings', cost_savings, 'reason', reason,
                          'estimated_days', estimated_transfer_days) AS VARCHAR) AS metadata,
         CAST(NULL AS TIMESTAMPTZ) AS approved_at, CAST(NULL AS VARCHAR) AS approved_by
  FROM transfers
),
purchase_lines AS (
  SELECT {SUBMISSION} AS submission_id, 'purchase_order' AS approval_type, product_id,
         CAST(NULL AS VARCHAR) AS from_location, CAST(NULL AS VARCHAR) AS to_location,
         supplier_id, recommended_order_qty AS quantity, total_order_value AS estimated_cost,
         priority_label AS priority, (SELECT approval_level FROM tier) AS approval_level,
         'pending' AS status, {AS_OF} AS submitted_at,
         CAST(json_object('supplier_name', supplier_name, 'lead_time_days', lead_time_days,
                          'expected_delivery', expected_delivery_date,
                          'current_stock', current_stock, 'reorder_point', reorder_point)
              AS VARCHAR) AS metadata,
         CAST(NULL AS TIMESTAMPTZ) AS approved_at, CAST(NULL AS VARCHAR) AS approved_by
  FROM final_po
),
queue AS (
  SELECT * FROM transfer_lines UNION ALL SELECT * FROM purchase_lines
),
approved AS (
  SELECT q.submission_id, q.approval_type, q.product_id, q.from_location, q.to_location,
         q.supplier_id, q.quantity, q.estimated_cost, q.priority, q.approval_level,
         CASE WHEN s.total_value <= 5000 THEN 'auto_approved' ELSE q.status END AS status,
         q.submitted_at, q.metadata,
         CASE WHEN s.total_value <= 5000 THEN {AS_OF} ELSE q.approved_at END AS approved_at,
         CASE WHEN s.total_value <= 5000 THEN 'system' ELSE q.approved_by END AS approved_by
  FROM queue q JOIN submission s ON s.submission_id = q.submission_id
),
sub_summary AS (
  SELECT t.submission_id, t.approval_level, t.approvers,
         COALESCE(c.total_items, 0) AS total_items,
         COALESCE(c.transfer_items, 0) AS transfer_items,
         COALESCE(c.purchase_order_items, 0) AS purchase_order_items,
         t.total_value,
         CASE WHEN COALESCE(c.auto_lines, 0) > 0 THEN 'auto_approved' ELSE 'pending_approval' END
           AS status,
         COALESCE(c.auto_lines, 0) > 0 AS auto_approved,
         s.units_via_transfer, s.units_via_purchase, s.cost_savings_from_transfers,
         COALESCE(c.critical_count, 0) AS critical_count
  FROM tier t JOIN submission s ON s.submission_id = t.submission_id
  LEFT JOIN (
    SELECT submission_id, COUNT(*) AS total_items,
           COUNT(*) FILTER (WHERE approval_type = 'transfer') AS transfer_items,
           COUNT(*) FILTER (WHERE approval_type = 'purchase_order') AS purchase_order_items,
           COUNT(*) FILTER (WHERE status = 'auto_approved') AS auto_lines,
           COUNT(*) FILTER (WHERE priority = 'CRITICAL') AS critical_count
    FROM approved GROUP BY submission_id
  ) c ON c.submission_id = t.submission_id
),
approver_rows AS (
  SELECT submission_id, critical_count, status,
         unnest(approvers) AS approver, generate_subscripts(approvers, 1) AS pos,
         len(approvers) AS n_approvers
  FROM sub_summary
),
recipients AS (
  SELECT submission_id, 'inventory_team' AS recipient_role,
         string_split('inventory@company.com', ',') AS recipient_emails,
         'summary' AS notification_type, critical_count, 1 AS recipient_order
  FROM sub_summary
  UNION ALL
  SELECT submission_id, approver, [approver || '@company.com'], 'approval_required',
         critical_count, 1 + pos
  FROM approver_rows WHERE status = 'pending_approval'
  UNION ALL
  SELECT submission_id, 'executives', string_split('executives@company.com', ','),
         'critical_alert', critical_count,
         2 + CASE WHEN status = 'pending_approval' THEN len(approvers) ELSE 0 END
  FROM sub_summary WHERE critical_count > 0
)
"""


def _with(select: str, recursive: bool = True) -> str:
    return f"WITH {'RECURSIVE ' if recursive else ''}{_CHAIN}\n{select}"


INVENTORY_SNAPSHOT_SQL = _with("SELECT * FROM snapshot")
SNAPSHOT_SUMMARY_SQL = _with(f"""
SELECT {AS_OF} AS as_of, COUNT(*) AS total_skus, COUNT(DISTINCT location_id) AS total_locations,
       CAST(COALESCE(SUM(quantity_on_hand), 0) AS BIGINT) AS total_units,
       COALESCE(SUM(quantity_on_hand * unit_cost), 0.0) AS total_value,
       COUNT(*) FILTER (WHERE location_type = 'warehouse') AS warehouses,
       COUNT(*) FILTER (WHERE location_type = 'store') AS stores
FROM snapshot""")
WAREHOUSE_TURNOVER_SQL = _with("SELECT * FROM wh")
WAREHOUSE_DAYS_OF_SUPPLY_SQL = _with("""
SELECT w.product_id, w.location_id, w.quantity_available, w.quantity_reserved,
       w.stock_turnover_ratio,
       w.quantity_available / CASE WHEN m.mean_reserved = 0 THEN 1 ELSE m.mean_reserved END
         AS days_of_supply
FROM wh w JOIN (SELECT product_id, AVG(quantity_reserved) AS mean_reserved FROM wh
                GROUP BY product_id) m ON m.product_id = w.product_id""")
WAREHOUSE_SUMMARY_SQL = _with("SELECT * FROM wh_sum")
WAREHOUSE_METRICS_SQL = _with("""
SELECT COUNT(DISTINCT location_id) AS warehouse_count, COUNT(DISTINCT product_id) AS total_products,
       CAST(COALESCE(SUM(quantity_on_hand), 0) AS BIGINT) AS total_capacity_utilized,
       AVG(stock_turnover_ratio) AS avg_turnover_ratio
FROM wh""")
STORE_RISK_FLAGS_SQL = _with("SELECT * FROM st")
STORE_SUMMARY_SQL = _with("SELECT * FROM st_sum")
STORE_ALERTS_SQL = _with("""
SELECT COUNT(DISTINCT location_id) AS store_count, COUNT(DISTINCT product_id) AS total_products,
       CAST(COALESCE(SUM(stockout_risk), 0) AS BIGINT) AS stockout_risk_count,
       CAST(COALESCE(SUM(overstock_flag), 0) AS BIGINT) AS overstock_count
FROM st""")
STALE_STOCK_REPORT_SQL = f"""
SELECT product_id, location_id, location_type, last_updated,
       CAST(epoch_us({AS_OF}) - epoch_us(last_updated) AS DOUBLE) / CAST(3600000000 AS DOUBLE)
         AS age_hours,
       quantity_available
FROM inventory_current
WHERE is_active AND last_updated < {FRESH_SINCE}"""
LOW_STOCK_ALERTS_SQL = _with("""
SELECT product_id, location_id, location_type, quantity_available
FROM snapshot WHERE quantity_available < 5""")

DAILY_DEMAND_SQL = _with("SELECT * FROM daily")
DEMAND_STATISTICS_SQL = _with("SELECT * FROM stats")
SAFETY_STOCK_SQL = _with("SELECT * FROM safety")
REORDER_POINT_SQL = _with("SELECT * FROM points")
NETWORK_AVAILABILITY_SQL = _with("SELECT * FROM avail")
STOCK_STATUS_SQL = _with("SELECT * FROM status")
STOCK_STATUS_SUMMARY_SQL = _with("""
SELECT COUNT(*) AS products_analyzed,
       COUNT(*) FILTER (WHERE stock_status = 'critical') AS critical_stock_items,
       COUNT(*) FILTER (WHERE stock_status = 'low') AS low_stock_items,
       COUNT(*) FILTER (WHERE stock_status = 'adequate') AS adequate_stock_items,
       COUNT(*) FILTER (WHERE stock_status = 'excess') AS excess_stock_items,
       AVG(safety_stock_standard) AS avg_safety_stock_units,
       COALESCE(SUM(safety_stock_standard), 0.0) AS total_safety_stock_needed,
       CAST(7 AS INTEGER) AS planning_lead_time_days,
       CAST(0.95 AS DOUBLE) AS service_level_standard, CAST(0.99 AS DOUBLE) AS service_level_high,
       CAST(0.995 AS DOUBLE) AS service_level_critical
FROM status""")
DAYS_OF_COVER_SQL = _with("""
SELECT product_id, total_available, avg_daily_demand, stock_status,
       CASE WHEN avg_daily_demand > 0 THEN total_available / avg_daily_demand END AS days_of_cover
FROM status""")

REORDER_CANDIDATES_SQL = _with("SELECT * FROM cand")
SUPPLIER_TERMS_SQL = _with("SELECT * FROM terms")
ORDER_QUANTITY_SQL = _with("SELECT * FROM oq")
MOQ_FLOOR_SQL = _with("SELECT * FROM floored")
PACK_SIZE_ROUNDING_SQL = _with("SELECT * FROM packed")
REORDER_PRIORITY_SQL = _with("SELECT * FROM prio")
EXPECTED_DELIVERY_SQL = _with("SELECT * FROM deliv")
REORDER_RECOMMENDATIONS_SQL = _with(
    "SELECT * FROM recs ORDER BY priority, total_order_value DESC NULLS LAST, product_id"
)
REORDER_SUMMARY_SQL = _with("""
SELECT COUNT(*) AS items_needing_reorder,
       COALESCE(SUM(total_order_value), 0.0) AS total_order_value,
       CAST(COALESCE(SUM(recommended_order_qty), 0) AS BIGINT) AS total_units_to_order,
       COUNT(*) FILTER (WHERE priority = 1) AS critical_orders,
       COUNT(*) FILTER (WHERE priority = 2) AS high_priority_orders,
       COUNT(*) FILTER (WHERE priority = 3) AS normal_priority_orders,
       COUNT(DISTINCT supplier_id) AS unique_suppliers,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE AVG(total_order_value) END AS avg_order_value
FROM recs""")

TRANSFERABLE_STOCK_SQL = _with("SELECT * FROM transferable")
TRANSFER_DONORS_SQL = _with("SELECT * FROM donors")
DONOR_EXCESS_SQL = _with("SELECT * FROM ranked")
TRANSFER_ECONOMICS_SQL = _with("""
SELECT product_id, location_id, offer_qty, transfer_cost, purchase_cost_avoided,
       purchase_cost_avoided - transfer_cost AS cost_savings,
       COALESCE(offer_qty >= 10 AND purchase_cost_avoided - transfer_cost > 0, FALSE) AS pays
FROM (SELECT product_id, location_id, offer_qty, trunc(offer_qty) * 2.5 * 1.0 AS transfer_cost,
             offer_qty * unit_cost AS purchase_cost_avoided
      FROM (SELECT *, CASE WHEN excess_qty IS NULL OR shortage_qty IS NULL THEN NULL
                           ELSE LEAST(excess_qty, shortage_qty) END AS offer_qty FROM ranked))""")
TRANSFER_ALLOCATION_SQL = _with("SELECT * FROM transfers")
_PO_COLUMNS = """product_id, current_stock, reorder_point, safety_stock, shortage_qty,
       recommended_order_qty, unit_cost, total_order_value, supplier_id, supplier_name, priority,
       priority_label, lead_time_days, expected_delivery_date, avg_daily_demand, moq, notes"""
UNSOURCED_PURCHASE_ORDERS_SQL = _with(f"SELECT {_PO_COLUMNS} FROM unsourced")
RESIDUAL_PURCHASE_ORDERS_SQL = _with(f"SELECT {_PO_COLUMNS} FROM residual")
FINAL_PURCHASE_ORDERS_SQL = _with(
    f"SELECT {_PO_COLUMNS} FROM final_po "
    "ORDER BY priority, list_value DESC NULLS LAST, product_id"
)
TRANSFER_SUMMARY_SQL = _with("SELECT * FROM summary")
SUPPLIER_ORDER_TOTALS_SQL = _with("""
SELECT supplier_id, MAX(supplier_name) AS supplier_name, COUNT(*) AS order_lines,
       CAST(COALESCE(SUM(recommended_order_qty), 0) AS BIGINT) AS total_units,
       COALESCE(SUM(total_order_value), 0.0) AS total_value,
       COUNT(*) FILTER (WHERE priority_label = 'CRITICAL') AS critical_lines
FROM final_po GROUP BY supplier_id""")

DONOR_LOCATION_FLOWS_SQL = _with("""
SELECT f.location_id, f.location_name, p.location_type, p.region, f.transfers, f.products,
       f.units, f.transfer_cost, f.cost_savings
FROM (
  SELECT from_location_id AS location_id, from_location_name AS location_name,
         COUNT(*) AS transfers, COUNT(DISTINCT product_id) AS products,
         CAST(COALESCE(SUM(transfer_quantity), 0) AS BIGINT) AS units,
         COALESCE(SUM(transfer_cost), 0.0) AS transfer_cost,
         COALESCE(SUM(cost_savings), 0.0) AS cost_savings
  FROM transfers GROUP BY from_location_id, from_location_name
) f LEFT JOIN (SELECT DISTINCT location_id, location_type, region FROM transferable) p
  ON p.location_id = f.location_id""")
SUBMISSION_VALUE_SQL = _with("SELECT submission_id, total_value FROM submission")
APPROVAL_TIER_SQL = _with("SELECT * FROM tier")
TRANSFER_APPROVAL_RECORDS_SQL = _with("SELECT * FROM transfer_lines")
PURCHASE_APPROVAL_RECORDS_SQL = _with("SELECT * FROM purchase_lines")
APPROVAL_QUEUE_SQL = _with("SELECT * FROM queue")
AUTO_APPROVAL_SQL = _with("SELECT * FROM approved")
SUBMISSION_SUMMARY_SQL = _with("""
SELECT submission_id, approval_level, approvers, total_items, transfer_items,
       purchase_order_items, total_value, status, auto_approved, units_via_transfer,
       units_via_purchase, cost_savings_from_transfers
FROM sub_summary""")
NOTIFICATION_RECIPIENTS_SQL = _with("""
SELECT submission_id, recipient_role, recipient_emails, notification_type, critical_count,
       CAST(recipient_order AS INTEGER) AS recipient_order
FROM recipients""")
NOTIFICATION_SUMMARY_SQL = _with("""
SELECT submission_id, COUNT(*) AS notifications_sent, COUNT(*) AS total_recipients,
       COUNT(*) FILTER (WHERE notification_type = 'approval_required') AS approval_notifications,
       COUNT(*) FILTER (WHERE notification_type = 'critical_alert') AS alert_notifications,
       COUNT(*) FILTER (WHERE notification_type = 'summary') AS summary_notifications
FROM recipients GROUP BY submission_id""")
DASHBOARD_ALERT_SQL = _with(f"""
SELECT 'ALERT_' || s.submission_id AS alert_id, 'critical_inventory' AS alert_type,
       'high' AS severity, 'Critical inventory items in submission ' || s.submission_id AS message,
       {AS_OF} AS created_at, 'active' AS status,
       CAST(json_object('transfers_recommended', s.transfers_recommended,
                        'purchase_orders_recommended', s.purchase_orders_recommended,
                        'units_via_transfer', s.units_via_transfer,
                        'units_via_purchase', s.units_via_purchase,
                        'transfer_cost', s.transfer_cost,
                        'purchase_order_value', s.purchase_order_value,
                        'cost_savings_from_transfers', s.cost_savings_from_transfers,
                        'original_po_count', s.original_po_count,
                        'original_po_value', s.original_po_value) AS VARCHAR) AS metadata
FROM submission s JOIN sub_summary u ON u.submission_id = s.submission_id
WHERE u.critical_count > 0""")

INVENTORY_QUALITY_REPORT_SQL = f"""
WITH flagged AS (
  SELECT
    (i.quantity_on_hand IS NULL OR i.quantity_reserved IS NULL OR i.quantity_available IS NULL)
      AS null_quantity,
    COALESCE(i.quantity_available < 0, FALSE) AS negative_available,
    COALESCE(i.quantity_available <> i.quantity_on_hand - i.quantity_reserved, FALSE)
      AS available_mismatch,
    NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_id = i.location_id) AS unknown_location,
    NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id) AS unknown_product,
    (i.location_type IS NULL OR i.location_type NOT IN (SELECT location_type FROM locations))
      AS type_variant,
    NOT COALESCE(i.is_active, FALSE) AS not_active,
    COALESCE(i.last_updated > {AS_OF}, FALSE) AS future_update
  FROM inventory_current i
), counts AS (
  SELECT COUNT(*) AS total,
         COUNT(*) FILTER (WHERE null_quantity) AS null_quantity,
         COUNT(*) FILTER (WHERE negative_available) AS negative_available,
         COUNT(*) FILTER (WHERE available_mismatch) AS available_mismatch,
         COUNT(*) FILTER (WHERE unknown_location) AS unknown_location,
         COUNT(*) FILTER (WHERE unknown_product) AS unknown_product,
         COUNT(*) FILTER (WHERE type_variant) AS type_variant,
         COUNT(*) FILTER (WHERE not_active) AS not_active,
         COUNT(*) FILTER (WHERE future_update) AS future_update
  FROM flagged
)
SELECT check_name, CAST(n AS BIGINT) AS rows,
       CASE WHEN total = 0 THEN NULL ELSE CAST(n AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM (
  SELECT 'null_quantity' AS check_name, null_quantity AS n, total FROM counts UNION ALL
  SELECT 'negative_available', negative_available, total FROM counts UNION ALL
  SELECT 'available_mismatch', available_mismatch, total FROM counts UNION ALL
  SELECT 'unknown_location', unknown_location, total FROM counts UNION ALL
  SELECT 'unknown_product', unknown_product, total FROM counts UNION ALL
  SELECT 'type_variant', type_variant, total FROM counts UNION ALL
  SELECT 'not_active', not_active, total FROM counts UNION ALL
  SELECT 'future_update', future_update, total FROM counts
)"""

SALES_QUALITY_REPORT_SQL = f"""
WITH counts AS (
  SELECT COUNT(*) AS total,
         COUNT(*) - COUNT(DISTINCT transaction_id) AS repeated_delivery,
         COUNT(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
         COUNT(*) FILTER (WHERE quantity <= 0) AS nonpositive_quantity,
         COUNT(*) FILTER (WHERE transaction_type IS NULL
                          OR transaction_type <> lower(trim(transaction_type))) AS type_variant,
         COUNT(*) FILTER (WHERE transaction_date > {AS_OF}) AS future_date,
         COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products p
                                            WHERE p.product_id = s.product_id)) AS unknown_product
  FROM sales_transactions s
)
SELECT check_name, CAST(n AS BIGINT) AS rows,
       CASE WHEN total = 0 THEN NULL ELSE CAST(n AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM (
  SELECT 'repeated_delivery' AS check_name, repeated_delivery AS n, total FROM counts UNION ALL
  SELECT 'null_quantity', null_quantity, total FROM counts UNION ALL
  SELECT 'nonpositive_quantity', nonpositive_quantity, total FROM counts UNION ALL
  SELECT 'type_variant', type_variant, total FROM counts UNION ALL
  SELECT 'future_date', future_date, total FROM counts UNION ALL
  SELECT 'unknown_product', unknown_product, total FROM counts
)"""

_STOCK = """product_id, sku, product_name, location_id, location_type, quantity_on_hand,
       quantity_reserved, quantity_available, last_updated, is_active"""

INVENTORY_FEED_LOAD_SQL = f"""
SELECT {_STOCK} FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY product_id, location_id) AS n FROM inventory_current
  WHERE product_id IS NOT NULL AND location_id IS NOT NULL
) WHERE n = 1"""

SALES_FEED_LOAD_SQL = """
SELECT DISTINCT transaction_id, product_id, transaction_date, quantity, transaction_type,
       CAST(timezone('UTC', transaction_date) AS DATE) AS transaction_day
FROM sales_transactions"""

MERGED_STOCK = f"""
SELECT {_STOCK}, source_update_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id, location_id
                               ORDER BY last_updated DESC NULLS LAST, src DESC,
                                        source_update_id DESC NULLS LAST) AS rn
  FROM (
    SELECT {_STOCK}, CAST(NULL AS BIGINT) AS source_update_id, 0 AS src FROM inventory_current
    UNION ALL
    SELECT {_STOCK}, update_id, 1 FROM inventory_updates
  )
) WHERE rn = 1"""
INVENTORY_CHANGE_MERGE_SQL = MERGED_STOCK

STREAM_INVENTORY_STATE_SQL = f"""
SELECT update_id, {_STOCK} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id, location_id
                               ORDER BY last_updated DESC, update_id DESC) AS rn
  FROM inventory_updates
) WHERE rn = 1"""

STREAM_DAILY_DEMAND_SQL = DAILY_DEMAND_SQL
APPROVAL_QUEUE_WRITE_SQL = AUTO_APPROVAL_SQL
DASHBOARD_ALERT_WRITE_SQL = DASHBOARD_ALERT_SQL
REPLENISHMENT_RUN_SQL = AUTO_APPROVAL_SQL

# the refresh plans against the merged stock table in place of inventory_current
STREAM_REPLENISHMENT_REFRESH_SQL = (
    f"WITH RECURSIVE merged_stock AS ({MERGED_STOCK}),\n"
    + _CHAIN.replace("FROM inventory_current i", "FROM merged_stock i")
    + "\nSELECT * FROM approved"
)


SUPPLIER_PERFORMANCE_SQL = f"""
SELECT o.supplier_id, ANY_VALUE(s.supplier_name) AS supplier_name, COUNT(*) AS order_lines,
       COUNT(received_at) AS delivered_lines,
       AVG(CAST(received_at AS DATE) - CAST(ordered_at AS DATE)) AS mean_lead_days,
       AVG(CASE WHEN received_at IS NOT NULL AND expected_delivery IS NOT NULL
                THEN CAST(CAST(received_at AS DATE) <= expected_delivery AS INTEGER) END) AS on_time_rate,
       CAST(SUM(quantity_received) FILTER (received_at IS NOT NULL AND quantity_ordered IS NOT NULL) AS DOUBLE)
         / NULLIF(SUM(quantity_ordered) FILTER (received_at IS NOT NULL AND quantity_received IS NOT NULL), 0)
         AS fill_rate,
       COUNT(*) FILTER (received_at IS NULL AND expected_delivery < CAST({AS_OF} AS DATE)) AS overdue_lines
FROM purchase_orders o LEFT JOIN suppliers s ON s.supplier_id = o.supplier_id
WHERE o.supplier_id IS NOT NULL AND cancelled_at IS NULL
GROUP BY o.supplier_id
"""

STOCKOUT_HOURS_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM inventory_updates WHERE last_updated <= {AS_OF}),
held AS (
  SELECT product_id, location_id, last_updated, update_id,
         CASE WHEN is_active AND quantity_available IS NOT NULL
              THEN CAST(quantity_available <= 0 AS INTEGER) END AS is_out,
         epoch_us(LEAD(last_updated, 1, {AS_OF}) OVER w)
           - epoch_us(GREATEST(last_updated, {AS_OF} - INTERVAL 7 DAY)) AS us
  FROM u WINDOW w AS (PARTITION BY product_id, location_id ORDER BY last_updated, update_id)
),
steps AS (
  SELECT *, LAG(is_out) OVER (PARTITION BY product_id, location_id ORDER BY last_updated, update_id) AS before
  FROM held WHERE us > 0
)
SELECT product_id, location_id, SUM(us) / 3.6e9 AS observed_hours,
       COALESCE(SUM(us) FILTER (is_out = 1), 0) / 3.6e9 AS stockout_hours,
       COALESCE(SUM(us) FILTER (is_out = 1), 0) / SUM(us) AS stockout_share,
       COUNT(*) FILTER (is_out = 1 AND before IS DISTINCT FROM 1) AS stockouts
FROM steps WHERE is_out IS NOT NULL GROUP BY product_id, location_id
"""

REORDER_HISTORY_DIFF_SQL = """
WITH RECURSIVE runs AS (
  SELECT submission_id, ROW_NUMBER() OVER (ORDER BY submission_id) AS run
  FROM (SELECT DISTINCT submission_id FROM approval_history)
),
lines AS (
  SELECT run, h.submission_id, approval_type, product_id, from_location,
         CAST(SUM(quantity) AS BIGINT) AS quantity, COUNT(approved_at) > 0 AS approved
  FROM approval_history h JOIN runs USING (submission_id) GROUP BY ALL
),
chain AS (
  SELECT l.*, CAST(NULL AS VARCHAR) AS previous_submission_id, CAST(NULL AS BIGINT) AS previous_quantity,
         CAST(1 AS BIGINT) AS n, false AS earlier
  FROM lines l WHERE NOT EXISTS (
    SELECT 1 FROM lines p WHERE p.run = l.run - 1 AND p.approval_type = l.approval_type
      AND p.product_id = l.product_id AND p.from_location IS NOT DISTINCT FROM l.from_location)
  UNION ALL
  SELECT l.*, c.submission_id, c.quantity, c.n + 1, c.earlier OR c.approved
  FROM chain c JOIN lines l ON l.run = c.run + 1 AND l.approval_type = c.approval_type
    AND l.product_id = c.product_id AND l.from_location IS NOT DISTINCT FROM c.from_location
)
SELECT submission_id, approval_type, product_id, from_location, previous_submission_id, quantity,
       previous_quantity, quantity - previous_quantity AS quantity_change, n AS runs_in_a_row,
       earlier AS approved_earlier
FROM chain WHERE n > 1
"""

STOCK_PROJECTION_SQL = _with(f"""
SELECT * FROM (
  WITH RECURSIVE due AS (
    SELECT product_id, expected_delivery AS day,
           SUM(GREATEST(COALESCE(quantity_ordered - COALESCE(quantity_received, 0), 0), 0)) AS units
    FROM purchase_orders WHERE cancelled_at IS NULL GROUP BY ALL
  ),
  days AS (
    SELECT product_id, CAST({AS_OF} AS DATE) - 1 AS day, CAST(0 AS BIGINT) AS arriving_units,
           CAST(GREATEST(total_available, 0) AS DOUBLE) AS closing_stock, CAST(0 AS DOUBLE) AS unmet_demand,
           GREATEST(avg_daily_demand, 0) AS demand
    FROM avail WHERE avg_daily_demand IS NOT NULL
    UNION ALL
    SELECT s.product_id, s.day + 1, CAST(COALESCE(units, 0) AS BIGINT),
           CASE WHEN closing_stock + COALESCE(units, 0) - demand >= 1e-6
                THEN closing_stock + COALESCE(units, 0) - demand ELSE 0 END,
           CASE WHEN demand - closing_stock - COALESCE(units, 0) >= 1e-6
                THEN demand - closing_stock - COALESCE(units, 0) ELSE 0 END,
           demand
    FROM days s LEFT JOIN due ON due.product_id = s.product_id AND due.day = s.day + 1
    WHERE s.day < CAST({AS_OF} AS DATE) + 27
  )
  SELECT product_id, day AS projection_date, arriving_units, closing_stock, unmet_demand
  FROM days WHERE day >= CAST({AS_OF} AS DATE)
)
""")

SEASONAL_DEMAND_PROFILE_SQL = _with(f"""
SELECT product_id, CAST(weekday AS INTEGER) AS weekday, mean_demand,
       CASE WHEN overall > 0 THEN mean_demand / overall END AS seasonal_index,
       SUM(12 * (mean_demand - overall) ** 2) OVER (PARTITION BY product_id) / NULLIF(variation, 0) AS explained_share
FROM (
  SELECT product_id, weekday, AVG(demand) AS mean_demand, ANY_VALUE(overall) AS overall,
         SUM(SUM((demand - overall) ** 2)) OVER (PARTITION BY product_id) AS variation
  FROM (
    SELECT s.product_id, isodow(day) AS weekday, COALESCE(daily_demand, 0) AS demand,
           AVG(COALESCE(daily_demand, 0)) OVER (PARTITION BY s.product_id) AS overall
    FROM stats s CROSS JOIN (SELECT CAST({AS_OF} AS DATE) - CAST(n AS INTEGER) AS day FROM range(1, 85) r(n))
    LEFT JOIN daily d ON d.product_id = s.product_id AND d.transaction_date = day
  ) GROUP BY product_id, weekday
)
""")

EXCESS_STOCK_REPORT_SQL = _with(f"""
SELECT product_id, available_units, units_sold, excess_units, excess_value,
       CASE WHEN excess_value IS NOT NULL THEN
         SUM(excess_value) OVER (ORDER BY excess_value DESC NULLS LAST, product_id ROWS UNBOUNDED PRECEDING)
         / NULLIF(SUM(excess_value) OVER (), 0) END AS cumulative_share
FROM (
  SELECT product_id, available_units, units_sold, available_units - units_sold * 14 / 90.0 AS excess_units,
         (available_units - units_sold * 14 / 90.0) * unit_cost AS excess_value
  FROM (
    SELECT product_id, CAST(SUM(quantity_available) AS BIGINT) AS available_units, ANY_VALUE(unit_cost) AS unit_cost,
           GREATEST(COALESCE((SELECT CAST(SUM(daily_demand) AS BIGINT) FROM daily d
                              WHERE d.product_id = s.product_id AND transaction_date < CAST({AS_OF} AS DATE)), 0), 0)
             AS units_sold
    FROM snapshot s GROUP BY product_id
  )
) WHERE excess_units > 0.000001
""")

APPROVED_ORDERS_RELEASE_SQL = f"""
WITH decided AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY approval_type, product_id, from_location
                               ORDER BY submitted_at DESC, line_id DESC) AS age
  FROM approval_history
  WHERE submitted_at <= {AS_OF} AND status IN ('approved', 'auto_approved', 'rejected')
)
SELECT line_id, approval_type, product_id, from_location, to_location, supplier_id, quantity, estimated_cost
FROM decided d
WHERE age = 1 AND status <> 'rejected' AND quantity > 0
  AND (approval_type <> 'purchase_order'
       OR supplier_id IN (SELECT supplier_id FROM suppliers)
          AND NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.product_id = d.product_id AND cancelled_at IS NULL
                          AND ordered_at BETWEEN d.submitted_at AND {AS_OF}))
"""

RUN_ALERTS_SQL = _with(f"""
SELECT alert_type, subject, items, {AS_OF} AS created_at FROM (
  SELECT 'critical_stock' AS alert_type, location_id AS subject, COUNT(*) AS items
  FROM snapshot WHERE quantity_available < 5 GROUP BY location_id
  UNION ALL
  SELECT 'approval_required', submission_id, COUNT(*) FROM approved WHERE status = 'pending' GROUP BY submission_id
  UNION ALL
  SELECT 'data_quality', 'inventory_current.' || check_name, rows FROM ({INVENTORY_QUALITY_REPORT_SQL}) WHERE rows > 0
  UNION ALL
  SELECT 'data_quality', 'sales_transactions.' || check_name, rows FROM ({SALES_QUALITY_REPORT_SQL}) WHERE rows > 0
  UNION ALL
  SELECT 'failed_run', strftime(timezone('UTC', due), '%Y%m%d_%H%M%S'), 1
  FROM (SELECT UNNEST(generate_series(
          (SELECT time_bucket(INTERVAL 15 MINUTE, MIN(submitted_at)) FROM approval_history),
          {AS_OF} - INTERVAL 15 MINUTE, INTERVAL 15 MINUTE)) AS due)
  WHERE NOT EXISTS (SELECT 1 FROM approval_history
                    WHERE submitted_at >= due AND submitted_at < due + INTERVAL 15 MINUTE)
)
""")
