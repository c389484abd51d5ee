SELECT *, round_even(100 * occupied_seconds / logged_seconds, 0) AS productivity
FROM (${agent_daily_time})
