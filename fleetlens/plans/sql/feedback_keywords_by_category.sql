-- Six most frequent meaningful feedback words per complaint category.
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
cats AS (SELECT DISTINCT complaint_category FROM kept)
SELECT c.complaint_category, COALESCE(kw.keywords, '') AS keywords, COALESCE(kw.word_count, 0)::BIGINT AS word_count
FROM cats c LEFT JOIN kw ON c.complaint_category IS NOT DISTINCT FROM kw.complaint_category
