WITH times AS (
    SELECT DISTINCT agent, stat_at
    FROM (${agent_counters})
    WHERE logged > 0 AND agent IS NOT NULL AND stat_at IS NOT NULL
), breaks AS (
    SELECT *, stat_at > lag(stat_at) OVER (PARTITION BY agent ORDER BY stat_at) + INTERVAL 30 MINUTE AS after_break
    FROM times
)
SELECT agent, min(stat_at) AS first_at, max(stat_at) AS last_at, count(*) AS intervals
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY agent ORDER BY stat_at) AS shift FROM breaks)
GROUP BY agent, shift
