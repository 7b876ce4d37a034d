-- Per route: delays and rating from trips beside profit and margin status from finance.
WITH o AS (
  SELECT route_id, COUNT(*)::BIGINT AS trip_count, COUNT_IF(delay_minutes >= 30)::BIGINT AS high_delay_count,
         AVG(passenger_rating) AS avg_passenger_rating
  FROM trips WHERE route_id IS NOT NULL GROUP BY ALL),
f AS (
  SELECT route_id, COALESCE(SUM(net_profit), 0)::BIGINT AS net_profit,
         AVG(CASE WHEN isfinite(profit_margin) THEN profit_margin END) AS avg_profit_margin
  FROM finance WHERE route_id IS NOT NULL GROUP BY ALL)
SELECT o.*, f.net_profit, f.avg_profit_margin,
       CASE WHEN f.route_id IS NULL THEN NULL
            WHEN f.avg_profit_margin < 0 THEN 'Rugi'
            WHEN f.avg_profit_margin < 0.1 THEN 'Margin Tipis' ELSE 'Untung' END AS profitability_status
FROM o LEFT JOIN f USING (route_id)
