-- Stock per spare part at the end of each week, from all moves in order.
WITH moves AS (
  SELECT DISTINCT move_id, moved_at, spare_part_id, lower(trim(move_type)) AS kind, quantity FROM part_moves
  WHERE moved_at IS NOT NULL AND spare_part_id IS NOT NULL AND quantity IS NOT NULL
    AND lower(trim(move_type)) IN ('masuk', 'keluar', 'opname')),
weeks AS (
  SELECT spare_part_id, UNNEST(generate_series(date_trunc('week', MIN(timezone('UTC', moved_at))),
           (SELECT date_trunc('week', MAX(timezone('UTC', moved_at))) FROM moves), INTERVAL 7 DAY))::DATE AS week_start
  FROM moves GROUP BY spare_part_id),
counted AS (
  SELECT w.*, MAX((m.moved_at, m.move_id, m.quantity)) AS take
  FROM weeks w LEFT JOIN moves m
    ON m.spare_part_id = w.spare_part_id AND m.kind = 'opname' AND timezone('UTC', m.moved_at) < w.week_start + INTERVAL 7 DAY
  GROUP BY ALL),
levels AS (
  SELECT c.spare_part_id, c.week_start,
         COALESCE(ANY_VALUE(c.take[3]), 0) + COALESCE(SUM(CASE m.kind WHEN 'masuk' THEN m.quantity ELSE -m.quantity END)
           FILTER (m.kind <> 'opname' AND (c.take[1] IS NULL OR (m.moved_at, m.move_id) > (c.take[1], c.take[2]))), 0) AS stock_level,
         COALESCE(SUM(m.quantity) FILTER (m.kind = 'keluar' AND timezone('UTC', m.moved_at) >= c.week_start), 0) AS used_qty,
         COALESCE(SUM(m.quantity) FILTER (m.kind = 'keluar' AND timezone('UTC', m.moved_at) >= c.week_start - INTERVAL 21 DAY), 0) / 28
           AS daily_usage
  FROM counted c LEFT JOIN moves m
    ON m.spare_part_id = c.spare_part_id AND timezone('UTC', m.moved_at) < c.week_start + INTERVAL 7 DAY
  GROUP BY c.spare_part_id, c.week_start)
SELECT spare_part_id, week_start, stock_level::BIGINT AS stock_level, used_qty::BIGINT AS used_qty, daily_usage,
       CASE WHEN daily_usage > 0 THEN GREATEST(stock_level, 0) / daily_usage END AS days_of_cover
FROM levels
