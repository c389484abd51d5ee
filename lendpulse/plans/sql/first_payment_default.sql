SELECT 1 AS ord, 'FPD' AS label, count(*) AS value
FROM (${first_debits})
WHERE defaulted AND first_debit_at BETWEEN TIMESTAMP '2021-12-03' AND TIMESTAMP '2022-03-03 23:59:59'
