-- Headline metric of each report with every report on its rule branch.
SELECT 'I1.1' AS info_code, 'Forecasting' AS method, 'MAPE' AS metric_name, NULL::DOUBLE AS metric_value,
       'holt_winters series=0; rolling_average series=all' AS notes
UNION ALL SELECT 'I1.2', 'Classification', 'Accuracy', NULL, 'branch=rule; target=delay_minutes>=30'
UNION ALL SELECT 'I1.3', 'Clustering', 'Silhouette Score', NULL, 'branch=rule'
UNION ALL SELECT 'I2.1', 'Classification', 'Accuracy', NULL, 'branch=rule'
UNION ALL SELECT 'I2.2', 'Risk Scoring', 'High Priority Fleet Count',
  (SELECT COUNT_IF(service_priority_python = 'High')::DOUBLE FROM (
WITH latest AS (
  SELECT * FROM (
    SELECT m.*, ROW_NUMBER() OVER (PARTITION BY fleet_id ORDER BY date DESC, maintenance_id DESC) AS rn
    FROM maintenance m WHERE fleet_id IS NOT NULL AND date IS NOT NULL)
  WHERE rn = 1),
p AS (
  SELECT *,
    COALESCE(km_since_service::DOUBLE, 0) AS x1,
    COALESCE(GREATEST(30 - days_to_service, 0)::DOUBLE, 0) AS x2,
    CASE WHEN isfinite(health_score) THEN GREATEST(100.0 - health_score, 0) ELSE 0 END AS x3,
    CASE WHEN isfinite(downtime_hours) THEN downtime_hours ELSE 0 END AS x4,
    CASE WHEN lower(recurring_issue) = 'ya' THEN 1.0 ELSE 0.0 END AS x5
  FROM latest),
s AS (SELECT MIN(x1) l1, MAX(x1) h1, MIN(x2) l2, MAX(x2) h2, MIN(x3) l3, MAX(x3) h3,
             MIN(x4) l4, MAX(x4) h4, MIN(x5) l5, MAX(x5) h5 FROM p),
n AS (
  SELECT p.*,
    CASE WHEN h1 = l1 THEN 0 ELSE (x1 - l1) / (h1 - l1) * 100 END AS n1,
    CASE WHEN h2 = l2 THEN 0 ELSE (x2 - l2) / (h2 - l2) * 100 END AS n2,
    CASE WHEN h3 = l3 THEN 0 ELSE (x3 - l3) / (h3 - l3) * 100 END AS n3,
    CASE WHEN h4 = l4 THEN 0 ELSE (x4 - l4) / (h4 - l4) * 100 END AS n4,
    CASE WHEN h5 = l5 THEN 0 ELSE (x5 - l5) / (h5 - l5) * 100 END AS n5
  FROM p CROSS JOIN s),
sc AS (
  SELECT n.*, round_even((0.25 * n1 + 0.20 * n2 + 0.25 * n3 + 0.15 * n4 + 0.15 * n5) * 100, 0) / 100 AS score
  FROM n)
SELECT CAST(timezone('UTC', date) AS DATE) AS date, fleet_id, fleet_type, bus_class, km_since_service,
       days_to_service, health_score, risk_score, downtime_hours, recurring_issue, maintenance_priority,
       score AS service_priority_score,
       CASE WHEN score > -0.01 AND score <= 35 THEN 'Low'
            WHEN score > 35 AND score <= 65 THEN 'Medium'
            WHEN score > 65 AND score <= 100 THEN 'High' END AS service_priority_python,
       action_recommendation
FROM sc
  )), 'vehicles banded High'
UNION ALL SELECT 'I2.3', 'Association / Rule-Based Alert', 'Critical Part Count',
  (SELECT COUNT_IF(alert_level = 'Critical')::DOUBLE FROM (
WITH k AS (
  SELECT * FROM maintenance
  WHERE spare_part_id IS NOT NULL AND spare_part_name IS NOT NULL AND spare_part_category IS NOT NULL),
g AS (
  SELECT spare_part_id, spare_part_name, spare_part_category,
         AVG(stock_qty) AS avg_stock_qty, MIN(stock_qty)::BIGINT AS min_stock_qty,
         AVG(min_stock) AS avg_min_stock, AVG(reorder_point) AS avg_reorder_point,
         COUNT_IF(lower(reorder_status) = 'critical')::BIGINT AS critical_records
  FROM k GROUP BY ALL),
vc AS (
  SELECT spare_part_id, spare_part_name, spare_part_category, reorder_status, COUNT(*) AS c
  FROM k WHERE reorder_status IS NOT NULL GROUP BY ALL),
md AS (
  SELECT spare_part_id, spare_part_name, spare_part_category,
         arg_min(reorder_status, (-c, reorder_status)) AS reorder_status
  FROM vc GROUP BY ALL)
SELECT g.*, md.reorder_status,
       CASE WHEN min_stock_qty <= avg_min_stock THEN 'Critical'
            WHEN avg_stock_qty <= avg_reorder_point THEN 'Reorder' ELSE 'OK' END AS alert_level,
       'Stock min ' || min_stock_qty::VARCHAR
         || '; avg stock ' || printf('%.1f', round_even(avg_stock_qty * 10, 0) / 10)
         || '; reorder point ' || printf('%.1f', round_even(avg_reorder_point * 10, 0) / 10) AS alert_detail
FROM g LEFT JOIN md USING (spare_part_id, spare_part_name, spare_part_category)
  )), 'spare parts at Critical'
UNION ALL SELECT 'I3.1', 'Classification / Rule-Based Reconciliation', 'Non-Matched Transaction Count',
  (SELECT COUNT_IF(lower(settlement_status) IS DISTINCT FROM 'cocok')::DOUBLE FROM finance),
  'input rows whose status is not cocok'
UNION ALL SELECT 'I3.2', 'Estimation', 'Loss Route Count',
  (SELECT COUNT_IF(profitability_status = 'Rugi')::DOUBLE FROM (
WITH g AS (
  SELECT route_id, route_name,
         COUNT(*)::BIGINT AS trip_count,
         COALESCE(SUM(tickets_sold), 0)::BIGINT AS tickets_sold,
         COALESCE(SUM(net_revenue), 0)::BIGINT AS net_revenue,
         COALESCE(SUM(total_operational_cost), 0)::BIGINT AS total_operational_cost,
         COALESCE(SUM(net_profit), 0)::BIGINT AS net_profit,
         AVG(CASE WHEN isfinite(profit_margin) THEN profit_margin END) AS avg_profit_margin,
         AVG(break_even_load_factor) AS avg_break_even_load_factor
  FROM finance
  WHERE route_id IS NOT NULL AND route_name IS NOT NULL
  GROUP BY route_id, route_name)
SELECT *,
       CASE WHEN avg_profit_margin < 0 THEN 'Rugi'
            WHEN avg_profit_margin < 0.1 THEN 'Margin Tipis'
            ELSE 'Untung' END AS profitability_status,
       DENSE_RANK() OVER (ORDER BY net_profit DESC)::BIGINT AS profit_rank
FROM g
  )), 'routes at Rugi'
UNION ALL SELECT 'I3.3', 'Estimation / Classification', 'Anomaly Group Count',
  (SELECT COUNT_IF(anomaly_flag = 'Anomaly')::DOUBLE FROM (
WITH x AS (
  SELECT *,
         CASE WHEN isfinite(budget_usage_pct) THEN budget_usage_pct ELSE 0 END AS u,
         COALESCE(ABS(variance_amount)::DOUBLE, 0) AS v
  FROM finance),
s AS (SELECT AVG(u) AS mu, STDDEV_POP(u) AS su, AVG(v) AS mv, STDDEV_POP(v) AS sv FROM x),
z AS (
  SELECT x.*,
         CASE WHEN s.su = 0 OR s.su IS NULL THEN 0.0 ELSE (u - s.mu) / s.su END AS usage_z,
         CASE WHEN s.sv = 0 OR s.sv IS NULL THEN 0.0 ELSE (v - s.mv) / s.sv END AS variance_z
  FROM x CROSS JOIN s),
f AS (
  SELECT *, (ABS(usage_z) + ABS(variance_z)) / 2 AS anomaly_score,
         CASE WHEN u > 1 OR (ABS(usage_z) + ABS(variance_z)) / 2 >= 2 THEN 'Anomaly' ELSE 'Normal' END AS anomaly_flag
  FROM z)
SELECT budget_category, budget_status, anomaly_flag,
       COUNT(*)::BIGINT AS record_count,
       COALESCE(SUM(budget_amount), 0)::BIGINT AS budget_amount,
       COALESCE(SUM(actual_amount), 0)::BIGINT AS actual_amount,
       COALESCE(SUM(variance_amount), 0)::BIGINT AS variance_amount,
       AVG(CASE WHEN isfinite(budget_usage_pct) THEN budget_usage_pct END) AS avg_budget_usage_pct,
       AVG(anomaly_score) AS avg_anomaly_score,
       GREATEST(COALESCE(SUM(actual_amount), 0) - COALESCE(SUM(budget_amount), 0), 0)::BIGINT AS overbudget_amount
FROM f
WHERE budget_category IS NOT NULL AND budget_status IS NOT NULL
GROUP BY budget_category, budget_status, anomaly_flag
  )), 'branch=zscore; flagged output groups'
