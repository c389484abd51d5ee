WITH balances AS (
    SELECT * FROM loan_history WHERE effective_at < TIMESTAMP '2022-03-04'
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY effective_at DESC, entry_id DESC) = 1
), paid AS (
    SELECT loan_id, sum(amount) FILTER (status = 'Checked') AS collected,
           max(effective_at) FILTER (status = 'Checked') AS last_paid_at,
           count(*) FILTER (status IN ('Rejected', 'None')) AS returned_debits
    FROM (${debits})
    WHERE effective_at < TIMESTAMP '2022-03-04'
    GROUP BY loan_id
)
SELECT loan_id, client_id, store_name, amount, balances.status, outstanding_principal, outstanding_total,
       coalesce(collected, 0) AS collected, last_paid_at, coalesce(returned_debits, 0) AS returned_debits,
       CASE WHEN loans.collection_start_at < TIMESTAMP '2022-03-04'
            THEN DATE '2022-03-03' - loans.collection_start_at::DATE END::INTEGER AS collection_days
FROM loans LEFT JOIN balances USING (loan_id) LEFT JOIN paid USING (loan_id)
WHERE originated_at < TIMESTAMP '2022-03-04'
