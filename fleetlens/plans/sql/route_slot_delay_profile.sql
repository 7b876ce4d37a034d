-- Delays at the gate per route, slot and scheduled hour.
WITH gate AS (
  SELECT DISTINCT operational_id, scheduled_departure,
         (epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60000000 AS delay
  FROM departures WHERE scheduled_departure IS NOT NULL AND actual_departure IS NOT NULL),
latest AS (
  SELECT operational_id, route_id, departure_slot FROM trips
  QUALIFY ROW_NUMBER() OVER (PARTITION BY operational_id ORDER BY recorded_at DESC) = 1)
SELECT route_id, departure_slot, hour(timezone('UTC', scheduled_departure)) AS departure_hour, COUNT(*) AS departure_count,
       AVG(delay) AS avg_delay_minutes, quantile_cont(delay, 0.5) AS median_delay_minutes,
       quantile_cont(delay, 0.9) AS p90_delay_minutes, MAX(delay) AS max_delay_minutes,
       COUNT(*) FILTER (delay >= 30) AS high_delay_count
FROM gate JOIN latest USING (operational_id)
WHERE route_id IS NOT NULL AND departure_slot IS NOT NULL
GROUP BY ALL
