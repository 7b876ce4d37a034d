-- Tickets per service day as known 1, 7 and 30 days later, and now.
WITH days AS (SELECT DISTINCT date FROM trips WHERE date IS NOT NULL),
versions AS (
  SELECT operational_id, date, tickets_sold, timezone('UTC', recorded_at) AS entered,
         LEAD(timezone('UTC', recorded_at)) OVER (PARTITION BY operational_id ORDER BY recorded_at) AS replaced
  FROM (SELECT * FROM trips QUALIFY ROW_NUMBER() OVER (PARTITION BY operational_id, recorded_at) = 1))
SELECT d.date,
       COALESCE(SUM(tickets_sold) FILTER (entered < d.date + INTERVAL 2 DAY AND (replaced IS NULL OR replaced >= d.date + INTERVAL 2 DAY)), 0)::BIGINT AS tickets_after_1,
       COALESCE(SUM(tickets_sold) FILTER (entered < d.date + INTERVAL 8 DAY AND (replaced IS NULL OR replaced >= d.date + INTERVAL 8 DAY)), 0)::BIGINT AS tickets_after_7,
       COALESCE(SUM(tickets_sold) FILTER (entered < d.date + INTERVAL 31 DAY AND (replaced IS NULL OR replaced >= d.date + INTERVAL 31 DAY)), 0)::BIGINT AS tickets_after_30,
       COALESCE(SUM(tickets_sold) FILTER (replaced IS NULL), 0)::BIGINT AS tickets_final,
       COUNT(operational_id) FILTER (replaced IS NULL) AS final_trip_count
FROM days d LEFT JOIN versions v ON v.date = d.date
GROUP BY d.date
