-- Seven-day rolling-average forecast per route and slot with departures needed.
WITH d AS (
  SELECT route_id, route_name, departure_slot, date, COALESCE(SUM(tickets_sold), 0)::DOUBLE AS v
  FROM trips
  WHERE route_id IS NOT NULL AND route_name IS NOT NULL AND departure_slot IS NOT NULL AND date IS NOT NULL
  GROUP BY ALL),
n AS (
  SELECT *, LEAD(date) OVER w AS nd, LEAD(v) OVER w AS nv
  FROM d WINDOW w AS (PARTITION BY route_id, route_name, departure_slot ORDER BY date)),
filled AS (
  SELECT route_id, route_name, departure_slot, (date + k::INTEGER)::DATE AS date,
         CASE WHEN k = 0 THEN v ELSE v + (nv - v) * k / (nd - date) END AS tickets_sold,
         k > 0 AS is_filled
  FROM n, range(0, COALESCE(nd - date, 1)) AS t(k)),
prof AS (
  SELECT route_id, route_name, departure_slot, MIN(date) AS first_date, MAX(date) AS last_date,
         COUNT_IF(NOT is_filled)::BIGINT AS observed_days, COUNT(*)::BIGINT AS filled_days,
         COUNT(*) >= 28 AND MIN(tickets_sold) <> MAX(tickets_sold) AS eligible
  FROM filled GROUP BY ALL),
tail AS (
  SELECT f.route_id, f.route_name, f.departure_slot, list_reduce(list(f.tickets_sold ORDER BY f.date), lambda x, y: x + y) / COUNT(*) AS fc
  FROM filled f JOIN prof p USING (route_id, route_name, departure_slot)
  WHERE p.last_date - f.date < 7
  GROUP BY ALL),
cap AS (SELECT route_id, departure_slot, AVG(capacity_seats) AS c FROM trips GROUP BY ALL)
SELECT (p.last_date + h::INTEGER)::DATE AS forecast_date, p.route_id, p.route_name, p.departure_slot,
       round_even(GREATEST(t.fc, 0) * 100, 0) / 100 AS predicted_tickets_sold,
       round_even(cap.c * 100, 0) / 100 AS avg_capacity_seats,
       CASE WHEN cap.c > 0 THEN CEIL(GREATEST(t.fc, 0) / cap.c) END::BIGINT AS recommended_frequency_python,
       'rolling_average' AS model_method
FROM prof p JOIN tail t USING (route_id, route_name, departure_slot)
LEFT JOIN cap ON cap.route_id = p.route_id AND cap.departure_slot = p.departure_slot,
     range(1, 8) AS r(h)
