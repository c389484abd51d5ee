WITH debits AS (${debits}), times AS (
    SELECT *, row_number() OVER loan::INTEGER AS position, lag(effective_at) OVER loan AS previous_debit_at
    FROM (SELECT DISTINCT loan_id, effective_at FROM debits)
    WINDOW loan AS (PARTITION BY loan_id ORDER BY effective_at)
)
SELECT payment_id, loan_id, effective_at, position, previous_debit_at, failed
FROM debits JOIN times USING (loan_id, effective_at)
