SELECT 1 AS ord, 'New customers count' AS label, count(*) AS value
FROM borrowers
WHERE created_at BETWEEN TIMESTAMP '2021-12-03' AND TIMESTAMP '2022-03-03 23:59:59'
