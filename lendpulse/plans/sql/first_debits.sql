WITH debits AS (${debits})
SELECT loan_id, effective_at AS first_debit_at, bool_or(failed) AS defaulted
FROM debits
JOIN (SELECT loan_id, min(effective_at) AS effective_at FROM debits GROUP BY loan_id) USING (loan_id, effective_at)
GROUP BY ALL
