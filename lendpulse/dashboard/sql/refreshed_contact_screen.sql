WITH slots (screen, metric) AS (
    VALUES ('screen1', 'timeToContact')
), fresh AS (
    SELECT 'timeToContact' AS metric, ord,
           replace(replace(label, 'February', 'febrero'), 'March', 'marzo') AS label, value
    FROM (${time_to_contact})
)
${dashboard_after_replacing}
