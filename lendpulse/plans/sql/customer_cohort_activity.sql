WITH cohorts AS (
    SELECT client_id, date_trunc('month', created_at)::DATE AS cohort,
           count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS cohort_size
    FROM borrowers
)
SELECT cohort, date_diff('month', cohort, originated_at::DATE)::INTEGER AS months_since, cohort_size,
       count(DISTINCT client_id) AS customers, count(*) AS loans, coalesce(sum(amount), 0) AS amount
FROM loans JOIN cohorts USING (client_id)
WHERE originated_at >= cohort
GROUP BY ALL
