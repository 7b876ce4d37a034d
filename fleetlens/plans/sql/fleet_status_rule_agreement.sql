-- Agreement of the threshold rule with the recorded status, per status and overall.
WITH r AS (
  SELECT fleet_status,
         CASE WHEN (isfinite(health_score) AND health_score < 65) OR risk_score >= 70
                   OR lower(inspection_result) IS DISTINCT FROM 'lulus' THEN 'Tidak Layak Jalan'
              WHEN (isfinite(health_score) AND health_score < 78) OR risk_score >= 40 OR days_to_service <= 7
                   THEN 'Butuh Servis'
              ELSE 'Siap Jalan' END AS rule
  FROM maintenance WHERE fleet_status IS NOT NULL),
g AS (
  SELECT fleet_status, COUNT(*)::BIGINT AS record_count, COUNT_IF(rule = fleet_status)::BIGINT AS agree_count
  FROM r GROUP BY fleet_status
  UNION ALL
  SELECT NULL, COUNT(*)::BIGINT, COUNT_IF(rule = fleet_status)::BIGINT FROM r)
SELECT *, agree_count / record_count AS agreement FROM g
