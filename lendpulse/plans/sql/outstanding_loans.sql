SELECT row_number() OVER (ORDER BY day)::INTEGER AS ord, day::VARCHAR AS label, value
FROM (
    SELECT effective_at::DATE AS day, count(*) AS value
    FROM loans
    WHERE effective_at BETWEEN TIMESTAMP '2022-02-24' AND TIMESTAMP '2022-03-03 23:59:00'
      AND status IN (${outstanding_statuses})
    GROUP BY day
)
