SELECT DISTINCT *, coalesce(status <> 'Checked', false) AS failed
FROM payments
WHERE is_debit <> 0 AND loan_id IS NOT NULL AND effective_at IS NOT NULL
