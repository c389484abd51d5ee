SELECT row_number() OVER (ORDER BY value DESC, label NULLS FIRST)::INTEGER AS ord, label, value
FROM (
    SELECT agent AS label, round_even(coalesce(100 * sum(occupation) / sum(logged), 0), 0) AS value
    FROM (${agent_counters})
    WHERE logged > 0 AND stat_at BETWEEN TIMESTAMP '2022-02-24' AND TIMESTAMP '2022-03-03 23:59:59'
    GROUP BY agent
)
