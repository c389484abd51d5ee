SELECT *, payments - returned AS difference
FROM (
    SELECT month,
           (SELECT count(*) FROM payments WHERE date_trunc('month', effective_at) = month) AS payments,
           (SELECT count(*) FROM payments WHERE date_trunc('month', returned_at) = month) AS returned
    FROM (${last_three_months})
)
