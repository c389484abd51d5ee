WITH slots (screen, metric) AS (
    VALUES ('screen1', 'timeToContact'), ('screen2', 'productivity'), ('screen2', 'production')
    UNION ALL SELECT 'screen4', unnest(${portfolio_metrics})
), fresh AS (
    SELECT 'timeToContact' AS metric, * FROM (${time_to_contact})
    UNION ALL SELECT 'productivity', * FROM (${agent_productivity})
    UNION ALL SELECT 'production', * FROM (${daily_originations})
    UNION ALL SELECT * FROM (${portfolio_points})
)
${dashboard_after_replacing}
