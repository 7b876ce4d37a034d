-- Per bus: trip delay record beside the rule health status of its latest record.
WITH d AS (
  SELECT fleet_id, COUNT(*)::BIGINT AS trip_count, AVG(delay_minutes) AS avg_delay_minutes,
         COUNT_IF(delay_minutes >= 30)::BIGINT AS high_delay_count
  FROM trips WHERE fleet_id IS NOT NULL GROUP BY ALL),
latest AS (
  SELECT * FROM (
    SELECT m.*, ROW_NUMBER() OVER (PARTITION BY fleet_id ORDER BY date DESC, maintenance_id DESC) AS rn
    FROM maintenance m WHERE fleet_id IS NOT NULL AND date IS NOT NULL)
  WHERE rn = 1),
h AS (
  SELECT fleet_id, health_score, risk_score,
         CASE WHEN (isfinite(health_score) AND health_score < 65) OR risk_score >= 70
                   OR lower(inspection_result) IS DISTINCT FROM 'lulus' THEN 'Tidak Layak Jalan'
              WHEN (isfinite(health_score) AND health_score < 78) OR risk_score >= 40 OR days_to_service <= 7
                   THEN 'Butuh Servis'
              ELSE 'Siap Jalan' END AS predicted_fleet_status
  FROM latest)
SELECT d.*, h.health_score, h.risk_score, h.predicted_fleet_status FROM d LEFT JOIN h USING (fleet_id)
