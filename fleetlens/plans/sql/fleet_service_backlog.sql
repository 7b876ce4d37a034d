-- Buses flagged by their latest record, since when, and the repairs that followed.
WITH records AS (
  SELECT fleet_id, date, maintenance_id, CASE WHEN (isfinite(health_score) AND health_score < 65) OR risk_score >= 70
                 OR lower(inspection_result) IS DISTINCT FROM 'lulus' THEN 3
            WHEN (isfinite(health_score) AND health_score < 78) OR risk_score >= 40 OR days_to_service <= 7 THEN 2
            ELSE 1 END AS status
  FROM maintenance WHERE fleet_id IS NOT NULL AND date IS NOT NULL),
latest AS (
  SELECT fleet_id, date, status FROM records
  QUALIFY ROW_NUMBER() OVER (PARTITION BY fleet_id ORDER BY date DESC, maintenance_id DESC) = 1)
SELECT fleet_id, ['Siap Jalan', 'Butuh Servis', 'Tidak Layak Jalan'][status] AS predicted_fleet_status, timezone('UTC', date) AS inspected_at,
       timezone('UTC', (SELECT MIN(r.date) FROM records r WHERE r.fleet_id = l.fleet_id AND NOT EXISTS (
          SELECT 1 FROM records ok WHERE ok.fleet_id = r.fleet_id AND ok.status = 1 AND ok.date >= r.date))) AS flagged_since,
       COALESCE(done, 0) AS completed_jobs, COALESCE(waiting, 0) AS open_jobs,
       CASE WHEN done > 0 THEN 'done' WHEN waiting > 0 THEN 'open' ELSE 'none' END AS followup
FROM latest l LEFT JOIN (
  SELECT k.fleet_id, COUNT(k.completed_at) AS done, COUNT(*) - COUNT(k.completed_at) AS waiting
  FROM (SELECT DISTINCT * FROM workshop_jobs) k JOIN latest USING (fleet_id)
  WHERE k.opened_at >= latest.date AND lower(trim(k.job_type)) IN ('servis', 'perbaikan', 'darurat')
  GROUP BY k.fleet_id) USING (fleet_id)
WHERE status > 1
