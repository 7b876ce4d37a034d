-- Settlement differences per sales channel and settlement status.
SELECT sales_channel, settlement_status,
       COUNT(*)::BIGINT AS transaction_count,
       COALESCE(SUM(tickets_sold), 0)::BIGINT AS tickets_sold,
       COALESCE(SUM(net_revenue), 0)::BIGINT AS net_revenue,
       COALESCE(SUM(settlement_amount), 0)::BIGINT AS settlement_amount,
       COALESCE(SUM(settlement_diff), 0)::BIGINT AS total_settlement_diff,
       AVG(ABS(settlement_diff))::DOUBLE AS avg_abs_settlement_diff,
       MAX(ABS(settlement_diff))::BIGINT AS max_abs_settlement_diff,
       CASE WHEN AVG(ABS(settlement_diff)) > -0.01 AND AVG(ABS(settlement_diff)) <= 10000 THEN 'Low'
            WHEN AVG(ABS(settlement_diff)) > 10000 AND AVG(ABS(settlement_diff)) <= 50000 THEN 'Medium'
            WHEN AVG(ABS(settlement_diff)) > 50000 THEN 'High' END AS reconciliation_priority
FROM finance
WHERE sales_channel IS NOT NULL AND settlement_status IS NOT NULL
GROUP BY sales_channel, settlement_status
