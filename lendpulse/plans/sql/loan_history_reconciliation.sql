SELECT *
FROM (
    SELECT coalesce(loans.loan_id, posted.loan_id) AS loan_id,
           CASE WHEN loans.loan_id IS NULL THEN 'unknown_loan'
                WHEN posted.loan_id IS NULL AND originated_at IS NOT NULL THEN 'no_history'
                WHEN posted.loan_id IS NOT NULL AND loans.status IS DISTINCT FROM posted.status
                    THEN 'status_differs' END AS finding,
           loans.status AS loan_status, posted.status AS history_status
    FROM loans FULL JOIN (${latest_entries}) posted ON loans.loan_id = posted.loan_id
)
WHERE finding IS NOT NULL
