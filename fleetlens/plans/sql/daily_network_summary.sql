-- Per day: network trips, tickets and delays beside sales, revenue and unmatched settlements.
WITH o AS (
  SELECT date AS day, COUNT(*) AS trip_count, COALESCE(SUM(tickets_sold), 0) AS tickets_sold,
         COUNT_IF(delay_minutes >= 30) AS high_delay_count
  FROM trips WHERE date IS NOT NULL GROUP BY ALL),
fd AS (
  SELECT *, COALESCE(try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                     try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'),
                     try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y'))::DATE AS day
  FROM finance),
f AS (
  SELECT day, COUNT(*) AS transaction_count, COALESCE(SUM(net_revenue), 0) AS net_revenue,
         COUNT_IF(lower(settlement_status) IS DISTINCT FROM 'cocok') AS unmatched_count
  FROM fd WHERE day IS NOT NULL GROUP BY ALL)
SELECT COALESCE(o.day, f.day) AS day,
       COALESCE(trip_count, 0)::BIGINT AS trip_count, COALESCE(tickets_sold, 0)::BIGINT AS tickets_sold,
       COALESCE(high_delay_count, 0)::BIGINT AS high_delay_count,
       COALESCE(transaction_count, 0)::BIGINT AS transaction_count, COALESCE(net_revenue, 0)::BIGINT AS net_revenue,
       COALESCE(unmatched_count, 0)::BIGINT AS unmatched_count
FROM o FULL OUTER JOIN f ON o.day = f.day
