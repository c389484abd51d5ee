WITH slots (screen, metric) AS (
    SELECT 'screen4', unnest(${portfolio_metrics})
), fresh AS (${portfolio_points})
${dashboard_after_replacing}
