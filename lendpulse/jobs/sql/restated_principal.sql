SELECT effective_at::DATE AS day,
       nullif(count(*) FILTER (recorded_at < TIMESTAMP '2022-03-04'), 0) AS first_entries,
       sum(coalesce(outstanding_principal, 0)) FILTER (recorded_at < TIMESTAMP '2022-03-04') AS first_principal,
       count(*) AS entries,
       sum(coalesce(outstanding_principal, 0)) AS principal
FROM loan_history
WHERE effective_at IS NOT NULL AND status IN (${outstanding_statuses})
GROUP BY day
