-- Finance rows in export form: ISO day text and non-finite ratios blanked.
SELECT finance_id,
       strftime(COALESCE(try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                         try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'),
                         try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y'))::DATE,
                '%Y-%m-%d') AS date,
       CASE WHEN isfinite(profit_margin) THEN profit_margin END AS profit_margin,
       CASE WHEN isfinite(budget_usage_pct) THEN budget_usage_pct END AS budget_usage_pct,
       net_revenue, settlement_amount
FROM finance
