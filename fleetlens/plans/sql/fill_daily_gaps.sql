-- Dense daily ticket series per route and slot, missing days linearly interpolated.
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
  FROM n, range(0, COALESCE(nd - date, 1)) AS t(k))
SELECT * FROM filled
