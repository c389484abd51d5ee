WITH slots (screen, metric) AS (
    VALUES ('screen2', 'productivity'), ('screen2', 'production')
), fresh AS (
    SELECT 'productivity' AS metric, * FROM (${agent_productivity})
    UNION ALL SELECT 'production', * FROM (${daily_originations})
)
${dashboard_after_replacing}
