-- Per bus and service day: trips, routes, tickets, seats offered and load factor on trips with seats recorded.
SELECT fleet_id, date, COUNT(*)::BIGINT AS trip_count, COUNT(DISTINCT route_id)::BIGINT AS route_count,
       COALESCE(SUM(tickets_sold), 0)::BIGINT AS tickets_sold,
       COALESCE(SUM(capacity_seats), 0)::BIGINT AS seats_offered,
       SUM(CASE WHEN capacity_seats > 0 THEN COALESCE(tickets_sold, 0) END)
         / SUM(CASE WHEN capacity_seats > 0 THEN capacity_seats END) AS load_factor
FROM trips WHERE fleet_id IS NOT NULL AND date IS NOT NULL GROUP BY fleet_id, date
