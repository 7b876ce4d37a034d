-- Z-score flagged budget lines totalled per category, status and flag.
WITH x AS (
  SELECT *,
         CASE WHEN isfinite(budget_usage_pct) THEN budget_usage_pct ELSE 0 END AS u,
         COALESCE(ABS(variance_amount)::DOUBLE, 0) AS v
  FROM finance),
s AS (SELECT AVG(u) AS mu, STDDEV_POP(u) AS su, AVG(v) AS mv, STDDEV_POP(v) AS sv FROM x),
z AS (
  SELECT x.*,
         CASE WHEN s.su = 0 OR s.su IS NULL THEN 0.0 ELSE (u - s.mu) / s.su END AS usage_z,
         CASE WHEN s.sv = 0 OR s.sv IS NULL THEN 0.0 ELSE (v - s.mv) / s.sv END AS variance_z
  FROM x CROSS JOIN s),
f AS (
  SELECT *, (ABS(usage_z) + ABS(variance_z)) / 2 AS anomaly_score,
         CASE WHEN u > 1 OR (ABS(usage_z) + ABS(variance_z)) / 2 >= 2 THEN 'Anomaly' ELSE 'Normal' END AS anomaly_flag
  FROM z)
SELECT budget_category, budget_status, anomaly_flag,
       COUNT(*)::BIGINT AS record_count,
       COALESCE(SUM(budget_amount), 0)::BIGINT AS budget_amount,
       COALESCE(SUM(actual_amount), 0)::BIGINT AS actual_amount,
       COALESCE(SUM(variance_amount), 0)::BIGINT AS variance_amount,
       AVG(CASE WHEN isfinite(budget_usage_pct) THEN budget_usage_pct END) AS avg_budget_usage_pct,
       AVG(anomaly_score) AS avg_anomaly_score,
       GREATEST(COALESCE(SUM(actual_amount), 0) - COALESCE(SUM(budget_amount), 0), 0)::BIGINT AS overbudget_amount
FROM f
WHERE budget_category IS NOT NULL AND budget_status IS NOT NULL
GROUP BY budget_category, budget_status, anomaly_flag
