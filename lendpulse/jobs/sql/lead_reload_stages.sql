WITH stored (stage, loan_number, received_at) AS (
    SELECT 'before', loan_number, received_at FROM leads
    UNION ALL
    SELECT 'reloaded', loan_number, applied_at
    FROM loans
    WHERE applied_at BETWEEN TIMESTAMP '2022-02-24' AND TIMESTAMP '2022-03-03 23:59:59'
)
SELECT stages.stage, count(stored.stage) AS row_count, count(DISTINCT loan_number) AS loan_numbers,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (VALUES ('before'), ('cleared'), ('reloaded')) stages (stage)
LEFT JOIN stored ON stored.stage = stages.stage
GROUP BY stages.stage
