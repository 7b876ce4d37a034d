-- Per route: trips demand beside finance tickets, revenue and profit.
WITH o AS (SELECT route_id, COUNT(*) AS trip_rows, COALESCE(SUM(tickets_sold), 0) AS trip_tickets
           FROM trips WHERE route_id IS NOT NULL GROUP BY ALL),
f AS (SELECT route_id, COUNT(*) AS finance_rows, COALESCE(SUM(tickets_sold), 0) AS finance_tickets,
             COALESCE(SUM(net_revenue), 0) AS net_revenue, COALESCE(SUM(net_profit), 0) AS net_profit
      FROM finance WHERE route_id IS NOT NULL GROUP BY ALL),
j AS (
  SELECT COALESCE(o.route_id, f.route_id) AS route_id,
         COALESCE(trip_rows, 0)::BIGINT AS trip_rows, COALESCE(trip_tickets, 0)::BIGINT AS trip_tickets,
         COALESCE(finance_rows, 0)::BIGINT AS finance_rows, COALESCE(finance_tickets, 0)::BIGINT AS finance_tickets,
         COALESCE(net_revenue, 0)::BIGINT AS net_revenue, COALESCE(net_profit, 0)::BIGINT AS net_profit
  FROM o FULL OUTER JOIN f ON o.route_id = f.route_id)
SELECT *, CASE WHEN finance_tickets <> 0 THEN net_revenue / finance_tickets END AS revenue_per_ticket,
       finance_tickets - trip_tickets AS ticket_gap
FROM j
