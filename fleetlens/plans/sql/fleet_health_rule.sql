-- Threshold roadworthiness rule on each bus's latest maintenance record.
WITH latest AS (
  SELECT * FROM (
    SELECT m.*, ROW_NUMBER() OVER (PARTITION BY fleet_id ORDER BY date DESC, maintenance_id DESC) AS rn
    FROM maintenance m WHERE fleet_id IS NOT NULL AND date IS NOT NULL)
  WHERE rn = 1)
SELECT CAST(timezone('UTC', date) AS DATE) AS date, fleet_id, fleet_type, bus_class, health_score, risk_score,
       engine_score, brake_score, tire_score, inspection_result, fleet_status,
       CASE WHEN (isfinite(health_score) AND health_score < 65) OR risk_score >= 70
                 OR lower(inspection_result) IS DISTINCT FROM 'lulus' THEN 'Tidak Layak Jalan'
            WHEN (isfinite(health_score) AND health_score < 78) OR risk_score >= 40 OR days_to_service <= 7
                 THEN 'Butuh Servis'
            ELSE 'Siap Jalan' END AS predicted_fleet_status,
       maintenance_priority
FROM latest
