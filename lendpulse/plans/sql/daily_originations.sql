SELECT row_number() OVER (ORDER BY dayofmonth(day))::INTEGER AS ord, strftime(day, '%B %-d') AS label, value
FROM (
    SELECT originated_at::DATE AS day, count(*) AS value
    FROM loans
    WHERE originated_at BETWEEN TIMESTAMP '2022-02-24' AND TIMESTAMP '2022-03-03 23:59:59'
    GROUP BY day
)
