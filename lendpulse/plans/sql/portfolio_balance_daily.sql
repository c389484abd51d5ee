WITH days AS (
    SELECT DATE '2021-12-03' + unnest(range(91))::INTEGER AS day
), states AS (
    SELECT * FROM days JOIN (${standing_entries}) ON effective_at::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, loan_id ORDER BY effective_at DESC) = 1
)
SELECT day, count(loan_id) AS loans, coalesce(sum(outstanding_principal), 0) AS principal,
       coalesce(sum(outstanding_total), 0) AS total
FROM days LEFT JOIN (FROM states WHERE status IN (${outstanding_statuses})) USING (day)
GROUP BY day
