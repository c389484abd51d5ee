WITH entries AS (
    SELECT DISTINCT nullif(lower(trim(agent, ' ')), '') AS login, assigned_at, assignment_id, trim(site, ' ') AS spelling
    FROM agent_roster
), usual AS (
    SELECT spelling AS site FROM entries WHERE spelling != '' GROUP BY spelling
    QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) = 1
), activity AS (
    SELECT nullif(lower(trim(agent, ' ')), '') AS login, stat_at AS happened_at, logged, occupation
    FROM (${agent_counters})
    WHERE logged > 0
    UNION BY NAME
    SELECT nullif(lower(trim(peer_account, ' ')), '') AS login, call_at AS happened_at, call_id, disposition, talk_seconds
    FROM calls
    WHERE peer_account NOT IN ('PowerDialer', 'Predictive')
), seated AS (
    SELECT *, (
        SELECT spelling FROM entries WHERE entries.login = activity.login AND assigned_at <= happened_at
        ORDER BY assigned_at DESC, assignment_id DESC LIMIT 1
    ) AS spelling
    FROM activity
    WHERE happened_at BETWEEN TIMESTAMP '2022-02-24' AND TIMESTAMP '2022-03-03 23:59:59'
)
SELECT *, 100 * occupied_seconds / nullif(logged_seconds, 0) AS productivity,
       100 * answered / nullif(calls, 0) AS answer_percent,
       3600 * calls / nullif(logged_seconds, 0) AS calls_per_logged_hour
FROM (
    SELECT site, count(DISTINCT login) AS agents, coalesce(sum(logged), 0) AS logged_seconds,
           coalesce(sum(occupation), 0) AS occupied_seconds, count(call_id) AS calls,
           count(*) FILTER (disposition = 'ANSWERED') AS answered,
           coalesce(sum(talk_seconds) FILTER (talk_seconds > 0), 0)::BIGINT AS talk_seconds
    FROM seated LEFT JOIN usual ON lower(spelling) = lower(site)
    GROUP BY site
)
