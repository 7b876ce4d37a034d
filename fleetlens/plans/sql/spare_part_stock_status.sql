-- Stock position and Critical / Reorder / OK level of every spare part over all records.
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
