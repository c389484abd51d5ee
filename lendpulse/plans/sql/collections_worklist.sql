WITH signals AS (
    SELECT loan_id, collection_start_at AS seen_at FROM loans
    UNION ALL
    SELECT loan_id, effective_at FROM payments WHERE is_debit <> 0 AND status IN ('Rejected', 'None')
    UNION ALL
    SELECT loan_id, effective_at FROM loan_history WHERE status IN ('Pending Collection', 'Returned Item')
)
SELECT DISTINCT loan_id, loan_number, status
FROM signals LEFT JOIN loans USING (loan_id)
WHERE loan_id IS NOT NULL AND seen_at BETWEEN TIMESTAMP '2021-12-03' AND TIMESTAMP '2022-03-03 23:59:59'
