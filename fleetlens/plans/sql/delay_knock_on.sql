-- Late departures per route that followed a late departure of the same bus.
WITH latest AS (
  SELECT operational_id, max(recorded_at) AS recorded_at
  FROM trips GROUP BY operational_id),
buses AS (
  SELECT DISTINCT ON (t.operational_id) t.operational_id, t.fleet_id, t.route_id
  FROM trips t JOIN latest l USING (operational_id, recorded_at)),
gate AS (
  SELECT DISTINCT operational_id, scheduled_departure, actual_departure FROM departures
  WHERE scheduled_departure IS NOT NULL AND actual_departure IS NOT NULL),
timed AS (
  SELECT g.operational_id, fleet_id, route_id, epoch_us(scheduled_departure) AS planned,
         (epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 6e7 AS delay
  FROM gate g JOIN buses b USING (operational_id) WHERE fleet_id IS NOT NULL),
ordered AS (
  SELECT *, LAG(planned) OVER bus AS planned_before, LAG(delay) OVER bus AS delay_before
  FROM timed WINDOW bus AS (PARTITION BY fleet_id ORDER BY planned, operational_id)),
judged AS (
  SELECT *, coalesce(delay >= 30 AND delay_before >= 30 AND planned - planned_before <= 86400000000, FALSE) AS knocked FROM ordered)
SELECT route_id, COUNT(*) AS departure_count, COUNT(*) FILTER (delay >= 30) AS late_count,
       COUNT(*) FILTER (knocked) AS knock_on_count,
       coalesce(SUM(least(delay, delay_before)) FILTER (knocked), 0) AS knock_on_minutes
FROM judged WHERE route_id IS NOT NULL GROUP BY route_id
