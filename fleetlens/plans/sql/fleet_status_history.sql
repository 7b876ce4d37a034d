-- Periods of unbroken roadworthiness per bus.
WITH inspections AS (
  SELECT fleet_id, date, MAX(CASE WHEN (isfinite(health_score) AND health_score < 65) OR risk_score >= 70
                 OR lower(inspection_result) IS DISTINCT FROM 'lulus' THEN 3
            WHEN (isfinite(health_score) AND health_score < 78) OR risk_score >= 40 OR days_to_service <= 7 THEN 2
            ELSE 1 END) AS status
  FROM maintenance WHERE fleet_id IS NOT NULL AND date IS NOT NULL GROUP BY fleet_id, date),
islands AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY fleet_id ORDER BY date)
            - ROW_NUMBER() OVER (PARTITION BY fleet_id, status ORDER BY date) AS island
  FROM inspections),
periods AS (
  SELECT fleet_id, status, MIN(date) AS valid_from, COUNT(*) AS inspection_count
  FROM islands GROUP BY fleet_id, status, island)
SELECT fleet_id, timezone('UTC', valid_from) AS valid_from,
       timezone('UTC', LEAD(valid_from) OVER (PARTITION BY fleet_id ORDER BY valid_from)) AS valid_to,
       ['Siap Jalan', 'Butuh Servis', 'Tidak Layak Jalan'][status] AS predicted_fleet_status, inspection_count
FROM periods
