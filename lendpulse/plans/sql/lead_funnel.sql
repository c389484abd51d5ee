WITH received AS (
    SELECT loan_number, min(received_at) AS received_at
    FROM leads
    WHERE loan_number <> '' AND received_at IS NOT NULL
    GROUP BY loan_number
), first_loans AS (
    SELECT * FROM loans QUALIFY row_number() OVER (PARTITION BY loan_number ORDER BY loan_id) = 1
)
SELECT coalesce(trim(store_name, ' '), '') AS store, date_trunc('month', received_at)::DATE AS month,
       count(DISTINCT loan_number) AS leads,
       count(DISTINCT loan_number) FILTER (call_at >= received_at) AS called,
       count(DISTINCT loan_number) FILTER (
           call_at >= received_at AND disposition = 'ANSWERED' AND peer_account NOT IN ('PowerDialer', 'Predictive')
       ) AS reached,
       count(DISTINCT loan_number) FILTER (originated_at IS NOT NULL) AS originated
FROM received LEFT JOIN first_loans USING (loan_number) LEFT JOIN (${numbered_calls}) USING (loan_number)
GROUP BY ALL
