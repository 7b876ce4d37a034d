-- Feedback grouped by complaint category: size, rating, dominant route, sample and keywords.
WITH kept AS (
  SELECT * FROM trips
  WHERE regexp_matches(feedback_text_clean, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')),
pieces AS (
  SELECT complaint_category, operational_id,
         unnest(regexp_split_to_array(lower(feedback_text_clean),
                '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS piece,
         generate_subscripts(regexp_split_to_array(lower(feedback_text_clean),
                '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), 1) AS pos
  FROM kept),
words AS (
  SELECT complaint_category, operational_id, pos, regexp_replace(piece, '[^\pL\pN]', '', 'g') AS word FROM pieces),
good AS (
  SELECT * FROM words
  WHERE length(word) >= 4
    AND word NOT IN ('dan', 'yang', 'tidak', 'ada', 'dengan', 'untuk', 'tanpa', 'keluhan', 'perjalanan')),
wc AS (
  SELECT complaint_category, word, COUNT(*) AS n, MIN((operational_id, pos)) AS first FROM good GROUP BY ALL),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY complaint_category ORDER BY n DESC, first, word) AS r FROM wc),
kw AS (
  SELECT complaint_category, string_agg(CASE WHEN r <= 6 THEN word END, ', ' ORDER BY r) AS keywords,
         SUM(n)::BIGINT AS word_count
  FROM ranked GROUP BY ALL),
g AS (
  SELECT complaint_category, COUNT(*)::BIGINT AS feedback_count,
         round_even(AVG(passenger_rating) * 100, 0) / 100 AS avg_passenger_rating,
         arg_min(feedback_text_clean, operational_id) AS sample_feedback,
         MIN(operational_id) AS first_id
  FROM kept GROUP BY ALL),
rc AS (SELECT complaint_category, route_name, COUNT(*) AS c FROM kept WHERE route_name IS NOT NULL GROUP BY ALL),
md AS (SELECT complaint_category, arg_min(route_name, (-c, route_name)) AS dominant_route FROM rc GROUP BY ALL),
coded AS (
  SELECT g.*,
         CASE WHEN complaint_category IS NULL THEN -1
              ELSE ROW_NUMBER() OVER (PARTITION BY complaint_category IS NULL ORDER BY first_id, complaint_category) - 1
         END::BIGINT AS feedback_cluster
  FROM g)
SELECT feedback_cluster, feedback_count, avg_passenger_rating, c.complaint_category AS dominant_complaint_category,
       md.dominant_route, sample_feedback, COALESCE(kw.keywords, '') AS cluster_keywords
FROM coded c
LEFT JOIN md ON c.complaint_category IS NOT DISTINCT FROM md.complaint_category
LEFT JOIN kw ON c.complaint_category IS NOT DISTINCT FROM kw.complaint_category
