-- Weighted 0-100 service urgency per bus from min-max scaled parts of its latest record.
WITH latest AS (
  SELECT * FROM (
    SELECT m.*, ROW_NUMBER() OVER (PARTITION BY fleet_id ORDER BY date DESC, maintenance_id DESC) AS rn
    FROM maintenance m WHERE fleet_id IS NOT NULL AND date IS NOT NULL)
  WHERE rn = 1),
p AS (
  SELECT *,
    COALESCE(km_since_service::DOUBLE, 0) AS x1,
    COALESCE(GREATEST(30 - days_to_service, 0)::DOUBLE, 0) AS x2,
    CASE WHEN isfinite(health_score) THEN GREATEST(100.0 - health_score, 0) ELSE 0 END AS x3,
    CASE WHEN isfinite(downtime_hours) THEN downtime_hours ELSE 0 END AS x4,
    CASE WHEN lower(recurring_issue) = 'ya' THEN 1.0 ELSE 0.0 END AS x5
  FROM latest),
s AS (SELECT MIN(x1) l1, MAX(x1) h1, MIN(x2) l2, MAX(x2) h2, MIN(x3) l3, MAX(x3) h3,
             MIN(x4) l4, MAX(x4) h4, MIN(x5) l5, MAX(x5) h5 FROM p),
n AS (
  SELECT p.*,
    CASE WHEN h1 = l1 THEN 0 ELSE (x1 - l1) / (h1 - l1) * 100 END AS n1,
    CASE WHEN h2 = l2 THEN 0 ELSE (x2 - l2) / (h2 - l2) * 100 END AS n2,
    CASE WHEN h3 = l3 THEN 0 ELSE (x3 - l3) / (h3 - l3) * 100 END AS n3,
    CASE WHEN h4 = l4 THEN 0 ELSE (x4 - l4) / (h4 - l4) * 100 END AS n4,
    CASE WHEN h5 = l5 THEN 0 ELSE (x5 - l5) / (h5 - l5) * 100 END AS n5
  FROM p CROSS JOIN s),
sc AS (
  SELECT n.*, round_even((0.25 * n1 + 0.20 * n2 + 0.25 * n3 + 0.15 * n4 + 0.15 * n5) * 100, 0) / 100 AS score
  FROM n)
SELECT CAST(timezone('UTC', date) AS DATE) AS date, fleet_id, fleet_type, bus_class, km_since_service,
       days_to_service, health_score, risk_score, downtime_hours, recurring_issue, maintenance_priority,
       score AS service_priority_score,
       CASE WHEN score > -0.01 AND score <= 35 THEN 'Low'
            WHEN score > 35 AND score <= 65 THEN 'Medium'
            WHEN score > 65 AND score <= 100 THEN 'High' END AS service_priority_python,
       action_recommendation
FROM sc
