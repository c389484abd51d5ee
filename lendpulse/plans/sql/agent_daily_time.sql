SELECT agent, stat_at::DATE AS day,
       sum(logged) AS logged_seconds, coalesce(sum(occupation), 0) AS occupied_seconds
FROM (${agent_counters})
WHERE logged > 0 AND agent IS NOT NULL AND stat_at IS NOT NULL
GROUP BY ALL
