WITH slots (screen, metric) AS (
    VALUES ('screen1', 'minutes_to_contact'), ('screen1', 'same_day_percent')
), merged AS (
    ${synced_leads}
), daily AS (
    WITH leads AS (FROM merged)
    SELECT received_at::DATE AS day, avg(wait_micros) / 60000000 AS mean_minutes,
           100 * count(*) FILTER ((received_at + to_microseconds(wait_micros))::DATE = received_at::DATE) / count(*)
               AS same_day_percent
    FROM (${lead_waits})
    WHERE received_at BETWEEN TIMESTAMP '2022-02-24' AND TIMESTAMP '2022-03-03 23:59:59'
    GROUP BY day
), fresh AS (
    SELECT unnest(['minutes_to_contact', 'same_day_percent']) AS metric, ord, strftime(day, '%B %-d') AS label,
           unnest([mean_minutes, same_day_percent]) AS value
    FROM (SELECT *, (row_number() OVER (ORDER BY day))::INTEGER AS ord FROM daily)
)
${dashboard_after_replacing}
