-- Lenient parse of the finance date text into a day; bad values become null.
SELECT finance_id, date AS date_text,
       COALESCE(try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'),
                try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y'))::DATE AS day
FROM finance
