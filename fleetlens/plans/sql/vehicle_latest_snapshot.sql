-- Latest maintenance record per bus (greatest date, then greatest id), with its row count.
SELECT * EXCLUDE (rn)
FROM (
  SELECT m.*,
         COUNT(*) OVER (PARTITION BY fleet_id)::BIGINT AS record_count,
         ROW_NUMBER() OVER (PARTITION BY fleet_id ORDER BY date DESC, maintenance_id DESC) AS rn
  FROM maintenance m
  WHERE fleet_id IS NOT NULL AND date IS NOT NULL)
WHERE rn = 1
