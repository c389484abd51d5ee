WITH failures AS (
    SELECT 'fpd' AS metric, loan_id, first_debit_at AS onset FROM (${first_debits}) WHERE defaulted
    UNION ALL
    SELECT 'spd', loan_id, min(effective_at) FROM (${debits_after_first}) WHERE failed GROUP BY loan_id, status
    UNION ALL
    SELECT 'tpd', loan_id, min(effective_at) FROM (${debits_after_second}) WHERE failed GROUP BY loan_id, status
)
SELECT loan_id, first_debit_at, count(*) FILTER (metric = 'fpd') AS fpd,
       count(*) FILTER (metric = 'spd') AS spd, count(*) FILTER (metric = 'tpd') AS tpd
FROM failures JOIN (${first_debits}) USING (loan_id)
WHERE onset BETWEEN TIMESTAMP '2021-12-03' AND TIMESTAMP '2022-03-03 23:59:59'
GROUP BY ALL
