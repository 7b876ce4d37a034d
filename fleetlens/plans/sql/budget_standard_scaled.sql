-- The five budget features standardised (population deviation) over all rows.
WITH x AS (
  SELECT finance_id,
         COALESCE(budget_amount::DOUBLE, 0) AS a,
         COALESCE(actual_amount::DOUBLE, 0) AS b,
         COALESCE(variance_amount::DOUBLE, 0) AS c,
         CASE WHEN isfinite(budget_usage_pct) THEN budget_usage_pct ELSE 0 END AS d,
         COALESCE(total_operational_cost::DOUBLE, 0) AS e
  FROM finance),
s AS (SELECT AVG(a) ma, STDDEV_POP(a) sa, AVG(b) mb, STDDEV_POP(b) sb, AVG(c) mc, STDDEV_POP(c) sc,
             AVG(d) md, STDDEV_POP(d) sd, AVG(e) me, STDDEV_POP(e) se FROM x)
SELECT finance_id,
       CASE WHEN sa = 0 OR sa IS NULL THEN 0.0 ELSE (a - ma) / sa END AS budget_amount_z,
       CASE WHEN sb = 0 OR sb IS NULL THEN 0.0 ELSE (b - mb) / sb END AS actual_amount_z,
       CASE WHEN sc = 0 OR sc IS NULL THEN 0.0 ELSE (c - mc) / sc END AS variance_amount_z,
       CASE WHEN sd = 0 OR sd IS NULL THEN 0.0 ELSE (d - md) / sd END AS budget_usage_pct_z,
       CASE WHEN se = 0 OR se IS NULL THEN 0.0 ELSE (e - me) / se END AS total_operational_cost_z
FROM x CROSS JOIN s
