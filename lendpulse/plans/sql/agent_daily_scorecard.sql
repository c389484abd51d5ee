WITH handled AS (
    SELECT peer_account AS agent, call_at::DATE AS day, count(*) AS calls,
           count(*) FILTER (disposition = 'ANSWERED') AS answered,
           sum(talk_seconds) FILTER (talk_seconds > 0) AS talk_seconds
    FROM calls
    WHERE call_at IS NOT NULL AND peer_account NOT IN ('PowerDialer', 'Predictive')
    GROUP BY ALL
)
SELECT agent, day,
       coalesce(worked.logged_seconds, 0) AS logged_seconds,
       coalesce(worked.occupied_seconds, 0) AS occupied_seconds,
       coalesce(calls, 0) AS calls,
       coalesce(answered, 0) AS answered,
       coalesce(talk_seconds, 0)::BIGINT AS talk_seconds,
       100 * worked.occupied_seconds / worked.logged_seconds AS productivity
FROM (${agent_daily_time}) worked
FULL JOIN handled USING (agent, day)
