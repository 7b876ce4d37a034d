-- Per trip: 30-minute delay label and score relative to the 95th percentile of delay.
WITH b AS (
  SELECT *, CASE WHEN delay_minutes < 0 THEN 0 ELSE delay_minutes END AS b FROM trips),
st AS (SELECT quantile_cont(b::DOUBLE, 0.95) AS q, MAX(b)::DOUBLE AS mx FROM b),
sc AS (
  SELECT b.*, COALESCE(delay_minutes >= 30, false) AS high_delay,
         CASE WHEN b IS NOT NULL THEN LEAST(b / COALESCE(CASE WHEN q <> 0 THEN q END, CASE WHEN mx <> 0 THEN mx END, 1.0), 1.0) END
           AS delay_risk_probability
  FROM b CROSS JOIN st)
SELECT operational_id, delay_minutes, high_delay, delay_risk_probability FROM sc
