WITH distinct_calls AS (
    SELECT DISTINCT call_id, call_at, time_bucket(INTERVAL 15 MINUTE, call_at) AS first_slot,
           call_at + to_seconds(talk_seconds) AS ended_at
    FROM calls
    WHERE call_at IS NOT NULL
), facts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, stat_at) AS slot, agent, NULL AS call_id, 0 AS micros
    FROM (${agent_counters})
    WHERE logged > 0 AND agent IS NOT NULL AND stat_at IS NOT NULL
    UNION ALL
    SELECT first_slot, NULL, call_id, 0 FROM distinct_calls
    UNION ALL
    SELECT slot, NULL, NULL,
           epoch_us(least(ended_at, slot + INTERVAL 15 MINUTE)) - epoch_us(greatest(call_at, slot))
    FROM (
        SELECT *, unnest(range(first_slot, ended_at, INTERVAL 15 MINUTE)) AS slot
        FROM distinct_calls
        WHERE ended_at > call_at
    )
)
SELECT slot AS interval_start, count(DISTINCT agent) AS agents, count(call_id) AS calls,
       sum(micros)::DOUBLE / 1000000 AS talk_seconds
FROM facts
GROUP BY slot
