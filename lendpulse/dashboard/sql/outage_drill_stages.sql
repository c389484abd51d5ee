SELECT 'stopped' AS stage, *
FROM (
    WITH slots (screen, metric) AS (
        VALUES ('screen1', 'timeToContact'), ('screen2', 'productivity')
    ), fresh AS (
        SELECT 'timeToContact' AS metric, * FROM (${time_to_contact})
        UNION ALL SELECT 'productivity', * FROM (${agent_productivity})
    )
    ${dashboard_after_replacing}
)
UNION ALL
SELECT 'restarted', * FROM (${refreshed_dashboard})
