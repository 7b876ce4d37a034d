-- Profit and loss per month and route, and per month for the company (null route).
WITH days AS (
  SELECT DISTINCT ON (finance_id) finance_id, route_id, net_revenue, total_operational_cost, net_profit,
         COALESCE(try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                  try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y'))::DATE AS day
  FROM finance),
levels AS (
  SELECT date_trunc('month', day)::DATE AS month, route_id, FALSE AS company, * EXCLUDE (route_id, day)
  FROM days WHERE day IS NOT NULL AND route_id IS NOT NULL
  UNION ALL
  SELECT date_trunc('month', day)::DATE, NULL, TRUE, * EXCLUDE (route_id, day) FROM days WHERE day IS NOT NULL),
months AS (
  SELECT month, route_id, company, COUNT(*)::BIGINT AS transaction_count,
         COALESCE(SUM(net_revenue), 0)::BIGINT AS net_revenue,
         COALESCE(SUM(total_operational_cost), 0)::BIGINT AS total_operational_cost,
         COALESCE(SUM(net_profit), 0)::BIGINT AS net_profit
  FROM levels GROUP BY month, route_id, company)
SELECT m.month, m.route_id, m.transaction_count, m.net_revenue, m.total_operational_cost, m.net_profit,
       CASE WHEN m.net_revenue <> 0 THEN m.net_profit / m.net_revenue END AS profit_margin,
       (m.net_profit - b.net_profit)::BIGINT AS profit_change,
       (SELECT SUM(y.net_profit) FROM months y
        WHERE y.route_id IS NOT DISTINCT FROM m.route_id AND year(y.month) = year(m.month) AND y.month <= m.month)::BIGINT AS ytd_net_profit
FROM months m
LEFT JOIN months b ON b.route_id IS NOT DISTINCT FROM m.route_id AND b.month + INTERVAL 1 MONTH = m.month
