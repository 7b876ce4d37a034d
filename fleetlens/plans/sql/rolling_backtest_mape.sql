-- Rolling-average backtest on each eligible series' last seven filled days.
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
x AS (
  SELECT f.*, p.last_date - f.date AS back
  FROM filled f JOIN prof p USING (route_id, route_name, departure_slot) WHERE p.eligible),
pr AS (SELECT route_id, route_name, departure_slot, AVG(tickets_sold) AS p
       FROM x WHERE back >= 7 AND back < 14 GROUP BY ALL),
s AS (
  SELECT route_id, route_name, departure_slot,
         COUNT_IF(tickets_sold <> 0)::BIGINT AS holdout_days,
         AVG(CASE WHEN tickets_sold <> 0 THEN ABS((tickets_sold - p) / tickets_sold) END) AS series_mape
  FROM x JOIN pr USING (route_id, route_name, departure_slot)
  WHERE back < 7 GROUP BY ALL)
SELECT * FROM s
UNION ALL
SELECT NULL, NULL, NULL, COUNT(series_mape)::BIGINT, AVG(series_mape) FROM s
