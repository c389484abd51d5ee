SELECT loan_id, position AS n, effective_at AS debit_at, bool_or(failed) AS defaulted
FROM (${debit_positions})
WHERE position <= 3
GROUP BY ALL
