SELECT n, count(loan_id) AS loans_due, count(*) FILTER (defaulted) AS loans_defaulted
FROM (VALUES (1), (2), (3)) positions (n)
LEFT JOIN (
    FROM (${leading_debits})
    WHERE debit_at BETWEEN TIMESTAMP '2021-12-03' AND TIMESTAMP '2022-03-03 23:59:59'
) USING (n)
GROUP BY n
