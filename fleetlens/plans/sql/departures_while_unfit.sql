-- Departures per bus and month that the last inspection before them, or the certificate, should have stopped.
WITH latest AS (SELECT operational_id, max(recorded_at) AS recorded_at FROM trips GROUP BY operational_id),
buses AS (
  SELECT DISTINCT ON (t.operational_id) t.operational_id, t.fleet_id
  FROM trips t JOIN latest l USING (operational_id, recorded_at)),
moved AS (
  SELECT fleet_id, epoch_us(coalesce(actual_departure, scheduled_departure)) AS moved_at
  FROM (SELECT DISTINCT * FROM departures) d JOIN buses USING (operational_id)
  WHERE fleet_id IS NOT NULL AND coalesce(actual_departure, scheduled_departure) IS NOT NULL),
checks AS (
  SELECT fleet_id, epoch_us(date) AS checked,
         bool_or((isfinite(health_score) AND health_score < 65) OR risk_score >= 70
                 OR lower(inspection_result) IS DISTINCT FROM 'lulus') AS unfit,
         min(days_to_kir_expiry) AS days_left
  FROM maintenance WHERE fleet_id IS NOT NULL AND date IS NOT NULL GROUP BY fleet_id, date),
judged AS (
  SELECT m.fleet_id, moved_at, checked, unfit, days_left FROM moved m ASOF LEFT JOIN checks c ON m.fleet_id = c.fleet_id AND m.moved_at >= c.checked)
SELECT fleet_id, date_trunc('month', make_timestamp(moved_at))::date AS month, COUNT(*) AS departure_count,
       COUNT(*) FILTER (checked IS NULL) AS uninspected_count, COUNT(*) FILTER (unfit) AS unfit_count,
       COUNT(*) FILTER (checked // 86400000000 + days_left <= moved_at // 86400000000) AS expired_count
FROM judged GROUP BY ALL
