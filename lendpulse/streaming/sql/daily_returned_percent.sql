SELECT *, 100 * returned // nullif(returned + cleared, 0) AS percent
FROM (
    SELECT effective_at::DATE AS day, count(*) AS payments,
           count(*) FILTER (status IN ('Rejected', 'None')) AS returned,
           count(*) FILTER (status = 'Checked') AS cleared
    FROM (SELECT DISTINCT * FROM payments)
    WHERE effective_at IS NOT NULL
    GROUP BY day
)
