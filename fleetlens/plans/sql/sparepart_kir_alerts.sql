-- Non-OK spare-part and certificate alerts in one feed.
WITH parts AS (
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
),
kir AS (
WITH latest AS (
  SELECT * FROM (
    SELECT m.*, ROW_NUMBER() OVER (PARTITION BY fleet_id ORDER BY date DESC, maintenance_id DESC) AS rn
    FROM maintenance m WHERE fleet_id IS NOT NULL AND date IS NOT NULL)
  WHERE rn = 1)
SELECT fleet_id,
       COALESCE(try_strptime(regexp_replace(kir_expiry_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                try_strptime(regexp_replace(kir_expiry_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y'))::DATE
         AS kir_expiry_date,
       days_to_kir_expiry, kir_status, inspection_result, action_recommendation,
       CASE WHEN lower(kir_status) IS DISTINCT FROM 'aktif' OR days_to_kir_expiry <= 0 THEN 'Expired/Invalid'
            WHEN days_to_kir_expiry <= 30 THEN 'Due <= 30 Days' ELSE 'OK' END AS alert_level,
       'KIR status ' || kir_status || '; expires in ' || days_to_kir_expiry::VARCHAR || ' days' AS alert_detail
FROM latest
)
SELECT 'Spare Part' AS alert_type, alert_level, spare_part_id AS entity_id, spare_part_name AS entity_name,
       alert_detail, spare_part_category, avg_stock_qty, min_stock_qty, avg_min_stock, avg_reorder_point,
       critical_records, reorder_status, NULL::DATE AS kir_expiry_date, NULL::BIGINT AS days_to_kir_expiry,
       NULL::VARCHAR AS kir_status, NULL::VARCHAR AS inspection_result, NULL::VARCHAR AS action_recommendation
FROM parts WHERE alert_level <> 'OK'
UNION ALL
SELECT 'KIR', alert_level, fleet_id, fleet_id, alert_detail, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       kir_expiry_date, days_to_kir_expiry, kir_status, inspection_result, action_recommendation
FROM kir WHERE alert_level <> 'OK'
