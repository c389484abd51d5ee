SELECT 1 AS ord, 'SPD' AS label, sum(failed::INTEGER)::BIGINT AS value
FROM (SELECT loan_id, status, failed, min(effective_at) AS onset FROM (${debits_after_first}) GROUP BY ALL)
WHERE onset BETWEEN TIMESTAMP '2021-12-03' AND TIMESTAMP '2022-03-03 23:59:59'
