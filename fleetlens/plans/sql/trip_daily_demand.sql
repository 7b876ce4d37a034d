-- Daily roll-up of trips per route, route name, slot and day.
SELECT route_id, route_name, departure_slot, date,
       COALESCE(SUM(tickets_sold), 0)::BIGINT AS tickets_sold,
       COUNT(*)::BIGINT AS trip_count,
       AVG(CASE WHEN isfinite(occupancy_rate) THEN occupancy_rate END) AS avg_occupancy_rate,
       AVG(current_frequency) AS avg_current_frequency,
       AVG(recommended_frequency) AS avg_recommended_frequency
FROM trips
WHERE route_id IS NOT NULL AND route_name IS NOT NULL AND departure_slot IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
