SELECT *, 100 * charged_off // nullif(loans, 0) AS percent
FROM (
    SELECT month, count(loan_id) AS loans,
           count(*) FILTER (status IN ('Returned Item', 'Returned Item Paid Off', 'Charged Off')) AS charged_off
    FROM (${last_three_months})
    LEFT JOIN loans ON date_trunc('month', collection_start_at) = month AND trim(status, ' ') <> ''
    GROUP BY month
)
