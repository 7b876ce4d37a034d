-- Rows read and rows with a null day, per input table.
SELECT 'trips' AS table_name, COUNT(*)::BIGINT AS row_count,
       COUNT_IF(date IS NULL)::BIGINT AS null_day_count FROM trips
UNION ALL
SELECT 'maintenance', COUNT(*)::BIGINT, COUNT_IF(date IS NULL)::BIGINT FROM maintenance
UNION ALL
SELECT 'finance', COUNT(*)::BIGINT,
       COUNT_IF(COALESCE(try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                         try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'),
                         try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y')) IS NULL)::BIGINT
FROM finance
