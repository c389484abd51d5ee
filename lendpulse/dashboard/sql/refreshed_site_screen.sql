WITH slots (screen, metric) AS (
    SELECT 'screen3', unnest(['agents', 'calls', 'answer_percent', 'productivity'])
), fresh AS (
    SELECT unnest(['agents', 'calls', 'answer_percent', 'productivity']) AS metric, ord, site AS label,
           unnest([agents, calls, answer_percent, productivity]) AS value
    FROM (SELECT *, (row_number() OVER (ORDER BY site NULLS FIRST))::INTEGER AS ord FROM (${call_center_site_performance}))
)
${dashboard_after_replacing}
