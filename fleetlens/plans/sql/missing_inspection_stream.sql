WITH moments AS (
    SELECT DISTINCT fleet_id, date FROM maintenance WHERE fleet_id IS NOT NULL AND date IS NOT NULL
), followed AS (
    SELECT fleet_id, date, lead(date) OVER (PARTITION BY fleet_id ORDER BY date) AS next_date FROM moments
)
SELECT fleet_id, date AS last_inspected_at, date + INTERVAL 14 DAY AS alert_at, next_date AS resumed_at
FROM followed
WHERE (next_date IS NULL OR next_date > date + INTERVAL 14 DAY)
    AND date + INTERVAL 14 DAY < (SELECT max(date) FROM maintenance)
