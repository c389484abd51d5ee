SELECT *
FROM loan_history
WHERE loan_id IS NOT NULL AND effective_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan_id, effective_at ORDER BY entry_id DESC) = 1
