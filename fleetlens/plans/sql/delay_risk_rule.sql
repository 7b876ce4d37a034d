-- Delay risk per route, slot and bus: ranked and banded mean rule score.
WITH b AS (
  SELECT *, CASE WHEN delay_minutes < 0 THEN 0 ELSE delay_minutes END AS b FROM trips),
st AS (SELECT quantile_cont(b::DOUBLE, 0.95) AS q, MAX(b)::DOUBLE AS mx FROM b),
sc AS (
  SELECT b.*, COALESCE(delay_minutes >= 30, false) AS high_delay,
         CASE WHEN b IS NOT NULL THEN LEAST(b / COALESCE(CASE WHEN q <> 0 THEN q END, CASE WHEN mx <> 0 THEN mx END, 1.0), 1.0) END
           AS delay_risk_probability
  FROM b CROSS JOIN st),
k AS (
  SELECT * FROM sc
  WHERE route_id IS NOT NULL AND route_name IS NOT NULL AND departure_slot IS NOT NULL AND fleet_id IS NOT NULL),
g AS (
  SELECT route_id, route_name, departure_slot, fleet_id,
         COUNT(*)::BIGINT AS trip_count, AVG(delay_minutes) AS avg_delay_minutes,
         MAX(delay_minutes)::BIGINT AS max_delay_minutes, COUNT_IF(high_delay)::BIGINT AS high_delay_count,
         AVG(delay_risk_probability) AS avg_delay_risk_probability
  FROM k GROUP BY ALL),
rc AS (
  SELECT route_id, route_name, departure_slot, fleet_id, delay_reason, COUNT(*) AS c
  FROM k WHERE delay_reason IS NOT NULL GROUP BY ALL),
md AS (
  SELECT route_id, route_name, departure_slot, fleet_id, arg_min(delay_reason, (-c, delay_reason)) AS main_delay_reason
  FROM rc GROUP BY ALL)
SELECT g.*, md.main_delay_reason,
       ROW_NUMBER() OVER (ORDER BY round_even(avg_delay_risk_probability * 1e12, 0) DESC NULLS LAST,
                          round_even(avg_delay_minutes * 1e12, 0) DESC NULLS LAST,
                          g.route_id, g.route_name, g.departure_slot, g.fleet_id)::BIGINT AS risk_rank,
       CASE WHEN avg_delay_risk_probability > -0.01 AND avg_delay_risk_probability <= 0.33 THEN 'Low'
            WHEN avg_delay_risk_probability > 0.33 AND avg_delay_risk_probability <= 0.66 THEN 'Medium'
            WHEN avg_delay_risk_probability > 0.66 AND avg_delay_risk_probability <= 1 THEN 'High' END
         AS risk_category
FROM g LEFT JOIN md USING (route_id, route_name, departure_slot, fleet_id)
