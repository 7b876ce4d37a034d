-- Weekly demand shape per route and slot: days, trips, tickets and occupancy per weekday (0 = Monday).
SELECT route_id, departure_slot, (isodow(date) - 1)::BIGINT AS weekday,
       COUNT(DISTINCT date)::BIGINT AS day_count, COUNT(*)::BIGINT AS trip_count,
       COALESCE(SUM(tickets_sold), 0)::BIGINT AS tickets_sold,
       COALESCE(SUM(tickets_sold), 0) / COUNT(DISTINCT date) AS avg_daily_tickets,
       AVG(CASE WHEN isfinite(occupancy_rate) THEN occupancy_rate END) AS avg_occupancy_rate
FROM trips
WHERE route_id IS NOT NULL AND departure_slot IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
