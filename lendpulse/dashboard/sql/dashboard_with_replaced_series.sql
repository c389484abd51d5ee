WITH slots (screen, metric) AS (
    VALUES ('screen4', 'number_of_loans_outstanding'), ('screen2', 'productivity')
), fresh AS (
    SELECT 'number_of_loans_outstanding' AS metric, * FROM (${outstanding_loans})
)
${dashboard_after_replacing}
