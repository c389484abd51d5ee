SELECT received_at::DATE AS day, count(*) AS leads, count(wait_micros) AS contacted,
       avg(wait_micros) / 60000000 AS mean_minutes
FROM (${lead_waits})
WHERE received_at BETWEEN TIMESTAMP '2022-02-24' AND TIMESTAMP '2022-03-03 23:59:59'
GROUP BY day
