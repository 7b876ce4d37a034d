-- Code of each complaint category by first appearance among kept feedback; null is -1.
WITH kept AS (
  SELECT * FROM trips
  WHERE regexp_matches(feedback_text_clean, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')),
g AS (SELECT complaint_category, MIN(operational_id) AS first_operational_id, COUNT(*)::BIGINT AS row_count
      FROM kept GROUP BY ALL)
SELECT complaint_category,
       CASE WHEN complaint_category IS NULL THEN -1
            ELSE ROW_NUMBER() OVER (PARTITION BY complaint_category IS NULL
                                    ORDER BY first_operational_id, complaint_category) - 1 END::BIGINT AS code,
       first_operational_id, row_count
FROM g
