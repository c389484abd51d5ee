SELECT *, 100 * returned // nullif(returned + cleared, 0) AS percent
FROM (
    SELECT month, count(*) FILTER (status IN ('Rejected', 'None')) AS returned,
           count(*) FILTER (status = 'Checked') AS cleared
    FROM (${last_three_months})
    LEFT JOIN payments ON date_trunc('month', effective_at) = month
    GROUP BY month
)
