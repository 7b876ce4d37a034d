-- Revenue, cost and profit per route with margin status and dense profit rank.
WITH g AS (
  SELECT route_id, route_name,
         COUNT(*)::BIGINT AS trip_count,
         COALESCE(SUM(tickets_sold), 0)::BIGINT AS tickets_sold,
         COALESCE(SUM(net_revenue), 0)::BIGINT AS net_revenue,
         COALESCE(SUM(total_operational_cost), 0)::BIGINT AS total_operational_cost,
         COALESCE(SUM(net_profit), 0)::BIGINT AS net_profit,
         AVG(CASE WHEN isfinite(profit_margin) THEN profit_margin END) AS avg_profit_margin,
         AVG(break_even_load_factor) AS avg_break_even_load_factor
  FROM finance
  WHERE route_id IS NOT NULL AND route_name IS NOT NULL
  GROUP BY route_id, route_name)
SELECT *,
       CASE WHEN avg_profit_margin < 0 THEN 'Rugi'
            WHEN avg_profit_margin < 0.1 THEN 'Margin Tipis'
            ELSE 'Untung' END AS profitability_status,
       DENSE_RANK() OVER (ORDER BY net_profit DESC)::BIGINT AS profit_rank
FROM g
