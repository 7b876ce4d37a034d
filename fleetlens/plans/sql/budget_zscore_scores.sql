-- Rule anomaly score per finance row: mean of |z(usage)| and |z(|variance|)|.
WITH x AS (
  SELECT finance_id,
         CASE WHEN isfinite(budget_usage_pct) THEN budget_usage_pct ELSE 0 END AS u,
         COALESCE(ABS(variance_amount)::DOUBLE, 0) AS v
  FROM finance),
s AS (SELECT AVG(u) AS mu, STDDEV_POP(u) AS su, AVG(v) AS mv, STDDEV_POP(v) AS sv FROM x),
z AS (
  SELECT finance_id, u,
         CASE WHEN sd.su = 0 OR sd.su IS NULL THEN 0.0 ELSE (u - sd.mu) / sd.su END AS usage_z,
         CASE WHEN sd.sv = 0 OR sd.sv IS NULL THEN 0.0 ELSE (v - sd.mv) / sd.sv END AS variance_z
  FROM x CROSS JOIN s AS sd)
SELECT finance_id, usage_z, variance_z,
       (ABS(usage_z) + ABS(variance_z)) / 2 AS anomaly_score,
       CASE WHEN u > 1 OR (ABS(usage_z) + ABS(variance_z)) / 2 >= 2 THEN 'Anomaly' ELSE 'Normal' END AS anomaly_flag
FROM z
