-- Inspections followed by a breakdown within 30 days, per status of the rule.
WITH inspections AS (
  SELECT fleet_id, date, MAX(CASE WHEN (isfinite(health_score) AND health_score < 65) OR risk_score >= 70
                 OR lower(inspection_result) IS DISTINCT FROM 'lulus' THEN 3
            WHEN (isfinite(health_score) AND health_score < 78) OR risk_score >= 40 OR days_to_service <= 7 THEN 2
            ELSE 1 END) AS status
  FROM maintenance WHERE fleet_id IS NOT NULL AND date IS NOT NULL GROUP BY fleet_id, date),
judged AS (
  SELECT status, EXISTS (
    SELECT 1 FROM workshop_jobs k WHERE k.fleet_id = i.fleet_id AND lower(trim(k.job_type)) = 'darurat'
      AND k.opened_at > i.date AND k.opened_at <= i.date + INTERVAL 30 DAY) AS broke
  FROM inspections i WHERE date <= (SELECT MAX(opened_at) FROM workshop_jobs) - INTERVAL 30 DAY)
SELECT ['Siap Jalan', 'Butuh Servis', 'Tidak Layak Jalan'][status] AS predicted_fleet_status, COUNT(*) AS inspection_count,
       COUNT(*) FILTER (broke) AS breakdown_count, COUNT(*) FILTER (broke) / COUNT(*) AS breakdown_share
FROM judged GROUP BY status
