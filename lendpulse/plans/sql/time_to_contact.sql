SELECT row_number() OVER (ORDER BY day)::INTEGER AS ord, strftime(day, '%B %-d') AS label, value
FROM (
    SELECT call_at::DATE AS day, round_even(avg(reading), 0) AS value
    FROM (${contact_readings})
    WHERE call_at BETWEEN TIMESTAMP '2022-02-24' AND TIMESTAMP '2022-03-03'
    GROUP BY day
)
