-- Members of the dashboard's dimensions, with their most frequent name.
WITH places AS (
  SELECT 'route' AS dimension, route_id AS member_id, route_name AS name FROM trips
  UNION ALL SELECT 'route', route_id, route_name FROM finance
  UNION ALL SELECT 'bus', fleet_id, NULL FROM trips
  UNION ALL SELECT 'bus', fleet_id, fleet_type FROM maintenance
  UNION ALL SELECT 'part', spare_part_id, spare_part_name FROM maintenance),
labels AS (
  SELECT dimension, member_id, trim(name) AS label FROM places WHERE trim(name) <> '' GROUP BY dimension, member_id, trim(name)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY dimension, member_id ORDER BY COUNT(*) DESC, trim(name)) = 1)
SELECT dimension, member_id, ANY_VALUE(label) AS label, COUNT(DISTINCT name) AS label_variants, COUNT(*) AS fact_rows
FROM places LEFT JOIN labels USING (dimension, member_id)
WHERE member_id IS NOT NULL
GROUP BY dimension, member_id
