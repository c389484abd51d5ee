SELECT call_at::DATE AS day, count(*) AS calls, round_even(avg(reading), 0) AS value
FROM (SELECT DISTINCT * FROM (${contact_readings}))
WHERE call_at IS NOT NULL
GROUP BY day
